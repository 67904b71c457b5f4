"""Byte-level BPE by replaying all merges over the distinct words of a slice of the corpus.

Instead of encoding one word after another, the merges are applied in rank order to all words at
once. An inverted index leads from a merge to the positions of its token pair, so that each merge
touches only these positions and their neighbours. A slice is what one task holds at a time: the
words of a whole corpus would have to be joined back to every text, which moves more data than
the texts themselves.

Ids are stored as little-endian unsigned 32-bit integers in one binary value per document.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketry.llm.words import PIECE, WordTable, append_column, small_batches, spaced_words, texts_of

_NONE = np.int64(1) << 40
_REPLAY_BYTES = 2_000_000


class Tokens:
    """The bytes of all tokens of a rank file, in a row and in the order of their ranks."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.by_rank = {int(rank): base64.b64decode(token) for token, rank in (x.split() for x in lines if x.strip())}
        ranks = range(max(self.by_rank, default=-1) + 1)
        self._sizes = np.array([len(self.by_rank.get(rank, b"")) for rank in ranks], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(self.by_rank.get(rank, b"") for rank in ranks), np.uint8)

    def decode(self, packed: bytes, run: int = 1 << 20) -> bytes:
        """The bytes that ids stand for, which are little-endian unsigned 32-bit integers; ``run`` of them at a time."""
        ids = np.frombuffer(packed, "<u4")
        return b"".join(self._bytes[places(self._starts[part], self._sizes[part])].tobytes()
                        for part in (ids[at:at + run] for at in range(0, len(ids), run)))


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1`` ... of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@lru_cache(maxsize=2)
def tokens_of(rank_file: str) -> Tokens:
    return Tokens(rank_file)


class MergeReplay:
    """Encoder over a rank file of base64 tokens and their ranks."""

    def __init__(self, rank_file: str):
        self.tokens = tokens_of(rank_file)
        ranks = {token: rank for rank, token in self.tokens.by_rank.items()}
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs, merged = array("q"), array("q")
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(rank)
        order = np.argsort(np.array(pairs))
        self._pairs, self._merged = np.array(pairs)[order], np.array(merged)[order]
        self.pieces, self.words = WordTable(self._encode_pieces), WordTable(self._encode_words)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into; ``_NONE`` where it does not merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._merged[at], _NONE)

    def _encode_words(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of words from those of their pieces, which repeat even where words do not."""
        pieces = [PIECE.findall(word) for word in words]
        codes = self.pieces.codes([chain.from_iterable(pieces)])[0]
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        before = np.append(0, np.cumsum(self.pieces.sizes[codes]))
        yield self.pieces.values(codes), np.diff(before[ends], prepend=0)

    def _encode_pieces(self, pieces: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and their number per piece; a replay takes as many as its arrays should hold at a time."""
        held: list[bytes] = []
        n_bytes = 0
        for n, piece in enumerate(pieces, 1):
            held.append(piece.encode())
            n_bytes += len(held[-1])
            if n_bytes >= _REPLAY_BYTES or n == len(pieces):
                ids, starts = self.replay(np.frombuffer(b"".join(held), np.uint8), np.fromiter(map(len, held), np.int64, len(held)))
                yield ids, np.diff(starts)
                held, n_bytes = [], 0

    def replay(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, and the position of each piece's first id (one more at the end).

        ``data`` holds the pieces' bytes in a row, ``sizes`` their lengths.
        """
        n = len(data)
        ends = np.cumsum(sizes)
        if not n:
            return np.zeros(0, np.int32), np.zeros(len(sizes) + 1, np.int64)
        token = self._byte_ids[data]
        # One slot more, at n, stands for "no neighbour"; -1 reaches it too.
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends[sizes > 0] - 1] = n
        before[(ends - sizes)[sizes > 0]] = n
        before[n] = n
        token = np.append(token, _NONE >> 9)
        merge = np.append(self._merge_of(token[:-1], token[after[:-1]]), _NONE)

        found = np.flatnonzero(merge < _NONE)
        found = found[np.argsort(merge[found], kind="stable")]
        ranks, first = np.unique(merge[found], return_index=True)
        initial = dict(zip(ranks.tolist(), np.split(found, first[1:])))
        index: dict[int, list[int]] = {rank: [] for rank in initial}
        queue = sorted(index)
        seen = np.zeros(n, np.int64)
        while queue:
            rank = heapq.heappop(queue)
            live = np.array(index.pop(rank), np.int64)
            if rank in initial:
                live = np.concatenate([initial.pop(rank), live])
            live = live[merge[live] == rank]
            # A position can be listed twice: the last mention counts.
            seen[live] = order = np.arange(len(live))
            live = live[seen[live] == order]
            while len(live):
                # In a run such as "aaa" the pairs overlap: the leftmost goes first.
                heads = live[merge[before[live]] != rank]
                second = after[heads]
                third = after[second]
                token[heads], token[second], merge[second] = rank, -1, _NONE
                after[heads] = third
                before[third] = heads
                before[n], after[n] = n, n
                touched = np.concatenate([heads, before[heads]])
                touched = touched[touched < n]
                merge[touched] = self._merge_of(token[touched], token[after[touched]])
                for new, position in zip(merge[touched].tolist(), touched.tolist()):
                    if new in index:
                        index[new].append(position)
                    elif new < _NONE:
                        index[new] = [position]
                        heapq.heappush(queue, new)
                live = live[merge[live] == rank]
        left = token[:n] >= 0
        counts = np.append(0, np.cumsum(left))
        return token[:n][left].astype(np.int32), counts[np.append(0, ends)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for codes in self.words.codes(map(spaced_words, texts)):
            yield self.words.values(codes)


@lru_cache(maxsize=2)
def _replay(rank_file: str) -> MergeReplay:
    return MergeReplay(rank_file)


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of every whole text in the binary column ``ids``.

    Special tokens are never made. A null or empty text gets an empty value. With a name in ``decoded``, that
    column gets the bytes that the ids stand for, to check or store next to them. Existing columns
    of these names are replaced; all other columns and repeated rows stay. ``rank_file`` must be readable
    on every executor.
    """
    added = [ids] if decoded is None else [ids, decoded]
    kept = [f for f in docs.schema.fields if f.name not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = _replay(rank_file)
        for batch in small_batches(batches, rows=1000):
            packed = [x.astype("<u4").tobytes() for x in replay.encode(list(texts_of(batch, text)))]
            coded = append_column(batch, ids, pa.array(packed, pa.binary()))
            yield coded if decoded is None else append_column(coded, decoded, pa.array(map(replay.tokens.decode, packed), pa.binary()))

    return docs.mapInArrow(run, T.StructType([*kept, *[T.StructField(name, T.BinaryType()) for name in added]]))


def decode(encoded: DataFrame, rank_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that the ids stand for in the binary column ``out``; null stays null."""

    @F.pandas_udf(T.BinaryType())
    def run(values: pd.Series) -> pd.Series:
        tokens = tokens_of(rank_file)
        return values.map(lambda x: None if x is None else tokens.decode(x))

    return encoded.withColumn(out, run(F.col(ids)))
