"""From raw documents to token ids for training: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written before the next
stage reads it. All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketry.llm import merge_replay, mixing, quality, simhash, toxicity
from ticketry.llm.columns import unused_name
from ticketry.session import materialize, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity machine, trained on the folder's labels, does not reject."""
    machine = toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    score = unused_name(docs, "_toxicity")
    return toxicity.with_toxicity(docs, machine, score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the basic text rules and the compression bands."""
    whole = unused_name(docs, "_doc")
    return quality.with_quality(docs.select("*", F.struct("*").alias(whole))).where("kept").select(f"{whole}.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=3)


def sample_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics come near their target shares."""
    whole = unused_name(docs, "_doc")
    return mixing.mix(docs.select("*", F.struct("*").alias(whole))).where("sampled").select(f"{whole}.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document: doc_id, token_ids (little-endian unsigned 32-bit) and n_tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = merge_replay.encode(docs.select("doc_id", "text"), ranks)
    return encoded.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", sample_mixture),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written to the shared work folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, name.replace(" ", "_"))
    return docs
