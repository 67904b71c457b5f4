"""Pack documents into training sequences of one length by concatenating and cutting.

All documents form one long row of token ids. A first pass encodes them and writes their ids in the order
in which tasks read them, with the number of ids of each task. Running sums of these totals give every
id its place in the whole row. A second pass cuts the row into windows of equal length. Most windows lie
within what one task wrote; those that do not are put together from boundary records, one for each part.

Only the end of the row does not fill a window. It is cut into sequences whose lengths are falling powers
of two, so that no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketry.llm.token_files import WordEncoder
from ticketry.llm.words import LARGE_ROWS, small_batches, texts_of
from ticketry.session import new_run_dir

#: Ids in one written row; longer documents go on in the next row.
CHUNK_IDS = 1 << 18
_PIECES = ("doc_id", "start", "length", "doc_tokens")
_PIECE_ARRAYS = ", ".join(f"{name} array<long>" for name in _PIECES)
_CHUNKS = f"shard int, first_id long, n_ids long, {_PIECE_ARRAYS}, ids binary"
_PARTS = f"sequence_id long, at long, {_PIECE_ARRAYS}, offset array<long>, ids binary"


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_ids(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Write the ids of all whole texts, each closed by ``end_id``, to a new folder ``path``.

    ``tokenizer_file`` is a vocabulary that lower-cases and drops white space; no special tokens are added.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(tokenizer_file), TaskContext.get().partitionId()
        first = held = 0
        pieces: list[tuple] = []
        parts: list[np.ndarray] = []

        def chunk() -> pa.RecordBatch:
            row = {"shard": shard, "first_id": first, "n_ids": held, "ids": np.concatenate(parts).astype("<u4").tobytes()}
            return pa.RecordBatch.from_pylist([row | dict(zip(_PIECES, map(list, zip(*pieces))))], schema)

        for batch in small_batches(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts_of(batch, "text"))):
                ids = np.append(ids, end_id)
                start = 0
                while start < len(ids):
                    part = ids[start:start + CHUNK_IDS - held]
                    pieces.append((doc_id, start, len(part), len(ids)))
                    parts.append(part)
                    start, held = start + len(part), held + len(part)
                    if held == CHUNK_IDS:
                        yield chunk()
                        first, held, pieces, parts = first + held, 0, [], []
        if parts:
            yield chunk()

    arrays = [(name, pa.list_(pa.int64())) for name in _PIECES]
    schema = pa.schema([("shard", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), *arrays, ("ids", pa.binary())])
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _CHUNKS).write.options(compression="zstd", **LARGE_ROWS).parquet(path)


def window_edges(total: int, length: int) -> np.ndarray:
    """Where the sequences after the last full window begin and end: falling powers of two that add up to the rest."""
    rest = total % length
    sizes = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return total - rest + np.cumsum([0, *sizes])


def windows_between(begin: int, end: int, total: int, length: int) -> Iterator[tuple[int, int, int]]:
    """Number, begin and end of each sequence that has ids from ``begin`` up to, not including, ``end``."""
    full = total // length
    for number in range(begin // length, min(full, -(-end // length))):
        yield number, number * length, (number + 1) * length
    last = window_edges(total, length).tolist()
    for number, (low, high) in enumerate(zip(last, last[1:]), full):
        if low < end and high > begin:
            yield number, low, high


def _cut(chunks: DataFrame, length: int, whole: bool) -> DataFrame:
    """The windows that lie within one written row, or the boundary records of all others."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                begin = row.shard_start + row.first_id
                ends = np.cumsum(row.length)
                begins = ends - row.length
                found = []
                for number, low, high in windows_between(begin, begin + row.n_ids, row.total, length):
                    if (low >= begin and high <= begin + row.n_ids) != whole:
                        continue
                    left, right = max(low - begin, 0), min(high - begin, row.n_ids)
                    own = slice(np.searchsorted(ends, left, "right"), np.searchsorted(begins, right))
                    skipped = np.maximum(left - begins[own], 0)
                    lengths = np.minimum(ends[own], right) - begins[own] - skipped
                    at = begin + left - low
                    found.append((number, at, row.doc_id[own], row.start[own] + skipped, lengths, row.doc_tokens[own],
                                  at + np.cumsum(lengths) - lengths, row.ids[4 * left:4 * right]))
                yield pd.DataFrame(found, columns=["sequence_id", "at", *_PIECES, "offset", "ids"])

    return chunks.mapInPandas(run, _PARTS)


def read_sequences(spark: SparkSession, path: str, length: int) -> DataFrame:
    """Cut the ids written to ``path`` into sequences, described at ``pack``."""
    files = spark.read.schema(_CHUNKS).parquet(path)
    everything = Window.partitionBy()
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote ids.
    starts = files.groupBy("shard").agg(F.sum("n_ids").alias("own")).select(
        "shard", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("shard_start"), F.sum("own").over(everything).alias("total"))
    chunks = files.join(F.broadcast(starts), "shard")
    pieces = [*_PIECES, "offset"]
    parts = F.sort_array(F.collect_list(F.struct("at", "ids", F.arrays_zip(*pieces).alias("pieces"))))
    joined = _cut(chunks, length, whole=False).groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
        F.flatten("parts.pieces").alias("pieces"))
    return _cut(chunks, length, whole=True).select("sequence_id", "ids", F.arrays_zip(*pieces).alias("pieces")).unionByName(joined)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` are little-endian unsigned 32-bit integers. ``pieces`` lists the parts of documents in the sequence in
    their order: doc_id, ``start`` (ids of the document before it), ``length``, ``doc_tokens`` (ids of the whole
    document) and ``offset`` in the sequence. Every id of every document lies in one piece; a document can have several
    pieces side by side.

    A null or empty text is only ``end_id``. Repeated rows and rows without a doc_id are packed like any other; other
    columns are ignored. An empty table gives no sequence. Documents follow each other as they are read: shuffle
    the table first, or the sequences afterwards, where their order matters.
    """
    path = new_run_dir(docs.sparkSession, "packed_ids")
    write_ids(docs, tokenizer_file, end_id, path)
    return read_sequences(docs.sparkSession, path, length)


def pieces_of(sequences: DataFrame) -> DataFrame:
    """One row per piece of the result of ``pack``, with its own ``ids``."""
    own = F.transform("pieces", lambda p: F.struct(*[p[name].alias(name) for name in (*_PIECES, "offset")],
                                                   F.substring("ids", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int")).alias("ids")))
    return sequences.select("sequence_id", F.inline(own))
