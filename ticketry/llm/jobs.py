"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds Parquet tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding). The environment variable TOKENIZER_DIR names the folder of vocabulary files,
which every executor must be able to read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketry.llm import (fill_middle, hamming_search, merge_replay, mixing, packing, quality, simhash, token_alignment, token_counts,
                          token_files, toxicity)
from ticketry.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a machine trained on the labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    machine = toxicity.train(docs, _table(spark, data_dir, "labels"))
    scored = toxicity.with_toxicity(docs, machine, "score")
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token files and report where each document lies in them."""
    back = token_files.packed_corpus(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"), end_id=2)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by merge replay, decode it again, and digest both."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = merge_replay.encode(docs, ranks, decoded="decoded")
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one, by the Hamming distance of their sign codes."""
    codes = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(codes.where(F.col("id") % 100 == 0), codes)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """With what probability each document enters a training mix, and whether it does."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures, compression ratios and the resulting decision for every document."""
    measured = quality.with_quality(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "odd_chunks")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and how much of it fits into 1,024 tokens."""
    counted = token_counts.with_token_counts(_table(spark, data_dir, "documents").select("doc_id", "text"), _vocabulary("byte_bpe_50k.json"), budget=1024)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", "over_limit", "fitting_chars")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens and report where each part of a document lies."""
    sequences = packing.pack(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"), end_id=2, length=4096)
    return packing.pieces_of(sequences).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, restore it again, and digest both."""
    made = fill_middle.fill_in_middle(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("fim_text", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored(F.col("fim_text"), F.col("form")), 256).alias("restored_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document, and how well they match in the whole corpus."""
    aligned = token_alignment.align_texts(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
    digested = aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    return token_alignment.with_link_counts(digested)
