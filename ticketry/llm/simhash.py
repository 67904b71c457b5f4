"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints are linked when they differ in few bits. Copies share one fingerprint and are
grouped first. Distinct fingerprints meet in *cells*: the 64 bits are cut into two blocks more than
bits may differ, so two linked fingerprints agree in at least two whole blocks, and a cell is one
value of two blocks. Pivots alone could not bring them together: the distances of unrelated
fingerprints to any pivot all lie near 32.

Within a cell, a table of the distances to many reference fingerprints discards pairs: if two
fingerprints differ in at most ``d`` bits, no coordinate of the table differs by more than ``d``.
The first coordinate is sorted, which leaves a short range to look at. Survivors are verified by
their bits. A cell reports the links that hold it together, not all pairs, and a crowded cell is
dealt out over many tasks in blocks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketry.llm.components import connected_components
from ticketry.session import materialize

BITS = 64
#: Rows of a crowded cell that one task compares with as many others.
CELL_BLOCK = 4096
_RUN = 1 << 16
#: Reference fingerprints: fixed, and far from each other.
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {n}") for n in range(24)], np.uint64)


def fingerprint_of(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without any word.

    Only A-Z are lower-cased; words are separated by ASCII white space. A text with fewer words than
    a shingle has one shingle of all its words. A bit is 1 if it is 1 in more than half of the
    shingles' XXH64 hashes (seed 42).
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    ones = np.zeros(BITS, np.int64)
    last = len(words) - size + 1
    for at in range(0, last, _RUN):
        part = words[at:min(at + _RUN, last) + size - 1]
        shingles = map(b" ".join, zip(*(part[n:] for n in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += (np.ones(len(bits), np.float32) @ bits).astype(np.int64)
    return int.from_bytes(np.packbits(2 * ones > last, bitorder="little").tobytes(), "little", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, out: str = "simhash") -> DataFrame:
    """``docs`` with the signed 64-bit fingerprint of each whole text in ``out``; null text counts as empty."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t or "", shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(out, run(F.col("text")))


def links_within(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (larger, smaller) that join all fingerprints which differ in at most ``max_bits`` bits.

    Chains count: the links connect exactly the same fingerprints as all such pairs would.
    """
    bits = prints.astype(np.int64).view(np.uint64)
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int16)
    order = np.argsort(table[:, 0], kind="stable")
    bits, table = bits[order], table[order]
    free = np.ones(len(bits), bool)
    links = []
    for seed in range(len(bits)):
        if not free[seed]:
            continue
        free[seed] = False
        group, at = [seed], 0
        while at < len(group):
            row = group[at]
            at += 1
            low, high = np.searchsorted(table[:, 0], [table[row, 0] - max_bits, table[row, 0] + max_bits + 1])
            near = low + np.flatnonzero(free[low:high])
            near = near[np.abs(table[near] - table[row]).max(1, initial=0) <= max_bits]
            near = near[np.bitwise_count(bits[near] ^ bits[row]) <= max_bits]
            free[near] = False
            group += near.tolist()
        if len(group) > 1:
            members = bits[group].view(np.int64)
            lowest = int(members.min())
            links += [(int(m), lowest) for m in members if m != lowest]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect the distinct fingerprints in column ``simhash`` as described above."""
    blocks = max_bits + 2
    edges = [round(n * BITS / blocks) for n in range(blocks + 1)]
    masks = [sum(1 << b for n in pair for b in range(edges[n], edges[n + 1])) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    cells = prints.select("simhash", F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in signed])).alias("blocks", "cell"))
    crowds = cells.groupBy("blocks", "cell").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / CELL_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("simhash"), parts).cast("int")
    met = (cells.join(crowds, ["blocks", "cell"]).withColumn("parts", parts).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("blocks", "cell", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "simhash"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(links_within(rows["simhash"].to_numpy(), max_bits), columns=["a", "b"], dtype="int64")

    return met.groupBy("blocks", "cell", "left", "right").applyInPandas(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``simhash`` and ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints that differ in at
    most ``max_bits`` bits. Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows and doc_ids stay; rows without a doc_id never name a component. Other columns are
    ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    marked = materialize(with_fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "simhash"), spark, "simhash")
    rooted = _rooted(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), max_bits)
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("simhash", "component_id")
    return marked.join(materialize(named, spark, "simhash_components"), "simhash").select("doc_id", "simhash", "component_id")


def _rooted(classes: DataFrame, max_bits: int) -> DataFrame:
    """``classes``, one row per fingerprint in ``simhash``, with the ``root`` fingerprint that stands for their group."""
    spark = classes.sparkSession
    classes = materialize(classes, spark, "simhash_classes")
    nodes = connected_components(fingerprint_links(classes.select("simhash"), max_bits))
    rooted = classes.join(nodes, classes["simhash"] == nodes["node"], "left").select(*classes.columns, F.coalesce("component", "simhash").alias("root"))
    return materialize(rooted, spark, "simhash_roots")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row, one of the smallest doc_id, of each group of near duplicates.

    Groups follow from the texts alone: rows without a doc_id, or with the same one, are told apart. A row
    without a doc_id stays only if its whole group has none.
    """
    numbered = with_fingerprints(docs, shingle_words, "_simhash").withColumn("_row", F.monotonically_increasing_id())
    # Written before use, as the numbers could differ when computed again.
    marked = materialize(numbered, docs.sparkSession, "simhash_rows")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")).alias("first")
    rooted = _rooted(marked.groupBy(F.col("_simhash").alias("simhash")).agg(first), max_bits)
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first._row")
    return marked.join(kept, "_row", "left_semi").select(*docs.columns)
