"""Token ids in files of patched frame-of-reference blocks.

A corpus becomes one long row of token ids, document after document in ascending ``doc_id`` order.
It is cut into shards (one per write task) and chunks of whole documents. A chunk's ids are packed
in blocks of 128: the block's minimum is subtracted, the differences are packed at the bit width
that fits most of them, and the few larger ones go to an exception list. Block starts are indexed,
so a reader can unpack any block alone.

Chunk layout (little-endian)::

    magic "PFR1" | n_ids u32 | n_blocks u32 | n_exceptions u32
    minimum u32 per block | width u8 per block | start of packed bytes u32 per block
    packed bytes | exception positions u32 | exception differences u32
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticketry.llm.words import LARGE_ROWS, MARKS, WordTable, small_batches, texts_of
from ticketry.session import new_run_dir

BLOCK = 128
CHUNK_IDS = 1 << 18
_HEAD = struct.Struct("<4sIII")


def pack(ids: np.ndarray, percentile: float = 90.0) -> bytes:
    """Pack unsigned 32-bit ids; ``percentile`` of a block's differences fit its bit width."""
    n_blocks = -(-len(ids) // BLOCK)
    blocks = np.zeros((n_blocks, BLOCK), np.int64)
    blocks.reshape(-1)[: len(ids)] = ids
    if len(ids) % BLOCK:
        blocks[-1, len(ids) % BLOCK:] = ids[-1]
    lowest = blocks.min(1) if n_blocks else np.zeros(0, np.int64)
    rest = blocks - lowest[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    common = np.partition(rest, rank, axis=1)[:, rank] if n_blocks else lowest
    width = np.ceil(np.log2(common + 1)).astype(np.uint8)
    large = rest >= (1 << width.astype(np.int64))[:, None]
    positions = np.flatnonzero(large)
    exceptions = rest.reshape(-1)[positions]
    rest[large] = 0
    sizes = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(rest[own].astype(">u4").view(np.uint8).reshape(len(own), BLOCK, 4), axis=2)[:, :, 32 - w:]
        packed[starts[own][:, None] + np.arange(w * BLOCK // 8)] = np.packbits(bits.reshape(len(own), -1), axis=1)
    return b"".join([
        _HEAD.pack(b"PFR1", len(ids), n_blocks, len(positions)), lowest.astype("<u4").tobytes(), width.tobytes(),
        starts.astype("<u4").tobytes(), packed.tobytes(), positions.astype("<u4").tobytes(),
        exceptions.astype("<u4").tobytes()])


def unpack(chunk: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a packed chunk, or of its blocks ``first_block`` up to, not including, ``last_block``."""
    magic, n_ids, n_blocks, n_exceptions = _HEAD.unpack_from(chunk)
    if magic != b"PFR1":
        raise ValueError("not a chunk of packed token ids")
    at = _HEAD.size
    lowest = np.frombuffer(chunk, "<u4", n_blocks, at).astype(np.int64)
    width = np.frombuffer(chunk, np.uint8, n_blocks, at + 4 * n_blocks)
    starts = np.frombuffer(chunk, "<u4", n_blocks, at + 5 * n_blocks).astype(np.int64)
    packed = np.frombuffer(chunk, np.uint8, len(chunk) - 8 * n_exceptions - at - 9 * n_blocks, at + 9 * n_blocks)
    positions = np.frombuffer(chunk, "<u4", n_exceptions, len(chunk) - 8 * n_exceptions)
    exceptions = np.frombuffer(chunk, "<u4", n_exceptions, len(chunk) - 4 * n_exceptions)
    end = n_blocks if last_block is None else min(last_block, n_blocks)
    values = np.zeros((max(0, end - first_block), BLOCK), np.int64)
    for w in np.unique(width[first_block:end]).tolist():
        own = first_block + np.flatnonzero(width[first_block:end] == w)
        if w:
            bits = np.zeros((len(own), BLOCK, 32), np.uint8)
            bits[:, :, 32 - w:] = np.unpackbits(packed[starts[own][:, None] + np.arange(w * BLOCK // 8)], axis=1).reshape(len(own), BLOCK, w)
            values[own - first_block] = np.packbits(bits, axis=2).view(">u4")[:, :, 0]
    inside = (positions >= first_block * BLOCK) & (positions < end * BLOCK)
    values.reshape(-1)[positions[inside].astype(np.int64) - first_block * BLOCK] = exceptions[inside]
    values += lowest[first_block:end, None]
    return values.reshape(-1)[: n_ids - first_block * BLOCK].astype(np.uint32)


class WordEncoder:
    """A tokenizer that drops white space, so that each word is encoded by itself, and once."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.parts, self.words = WordTable(self._encode), WordTable(self._encode_words)

    def _encode_words(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of words from those of the stem and the marks after it, which repeat even where words do not."""
        parts = []
        for word in words:
            stem = word.rstrip(MARKS)
            # Normalized, a few letters end in a combining mark, which belongs to the marks after it.
            if not normalize("NFC", stem[-1:].lower())[-1:].isalnum():
                stem = word
            parts += [stem.lower() if stem.isascii() and stem.isalpha() else stem, word[len(stem):]]
        codes = self.parts.codes([parts])[0]
        yield self.parts.values(codes), self.parts.sizes[codes].reshape(-1, 2).sum(1)

    def _encode(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and their number per word. Words are encoded as one text, and its ids dealt out by their offsets."""
        for at in range(0, len(words), 20_000):
            part = words[at:at + 20_000]
            found = self._tokenizer.encode(" ".join(part), add_special_tokens=False)
            starts = np.cumsum([0, *[len(word) + 1 for word in part]])
            begins = np.fromiter((begin for begin, _ in found.offsets), np.int64)
            yield np.array(found.ids, np.int32), np.diff(np.searchsorted(begins, starts))

    def encode(self, texts: Iterator[str]) -> Iterator[np.ndarray]:
        for codes in self.words.codes(text.replace("\n", " ").split(" ") for text in texts):
            yield self.words.values(codes)


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


_CHUNKS = ("shard int, chunk int, first_id long, n_ids long, doc_ids array<long>, doc_sizes array<long>, "
           "ids binary")


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode every whole text and write the packed ids to a new folder ``path``.

    ``tokenizer_file`` is a vocabulary that lower-cases and drops white space; special tokens are
    not added. ``end_id`` closes each document. A null text is empty: only ``end_id``. Repeated
    rows are written as often as they occur; rows of equal ``doc_id`` stay together. Other columns
    are ignored. An empty table gives an empty folder.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(tokenizer_file), TaskContext.get().partitionId()
        chunk = first = held = 0
        doc_ids: list[int] = []
        parts: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            sizes = list(map(len, parts))
            row = {"shard": shard, "chunk": chunk, "first_id": first, "n_ids": held, "doc_ids": doc_ids,
                   "doc_sizes": sizes, "ids": pack(np.concatenate(parts))}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in small_batches(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts_of(batch, "text"))):
                doc_ids.append(doc_id)
                parts.append(np.append(ids, end_id))
                held += len(parts[-1])
                if held >= CHUNK_IDS:
                    yield packed()
                    chunk, first, held, doc_ids, parts = chunk + 1, first + held, 0, [], []
        if parts:
            yield packed()

    schema = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())), ("ids", pa.binary())])
    in_order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(run, _CHUNKS).write.options(compression="none", **LARGE_ROWS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document from the files: doc_id, start (ids before it), n_tokens and packed ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(_CHUNKS).parquet(path)
    sizes = files.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard: as many as there were write tasks.
    starts = sizes.select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("shard_start"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = unpack(row.ids).astype("<u4")
                ends = np.cumsum(row.doc_sizes)
                yield pd.DataFrame({
                    "doc_id": row.doc_ids, "start": row.shard_start + row.first_id + ends - row.doc_sizes,
                    "n_tokens": row.doc_sizes, "ids": [x.tobytes() for x in np.split(ids, ends[:-1])]})

    # Sent to the files, whose ids would otherwise be shuffled.
    return files.join(F.broadcast(starts), "shard").mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")


def packed_corpus(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token files in a fresh shared folder and read them back."""
    path = new_run_dir(docs.sparkSession, "token_files")
    write_token_files(docs, tokenizer_file, end_id, path)
    return read_token_files(docs.sparkSession, path)
