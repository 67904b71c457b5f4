"""Per-task reuse of results for repeated words.

Subword tokenizers work on each space-separated word by itself, and words repeat. A task
therefore computes each distinct word once and assembles whole texts by look-up.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex

#: The split pattern of the byte-level vocabularies.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space as Unicode has it: "re" counts four control characters too.
_SPACED = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


#: Parquet options for rows of about a megabyte. Spark reads up to 4,096 rows of a row group at once, so groups must be small.
LARGE_ROWS = {"parquet.block.size": str(4 << 20), "parquet.page.size.row.check.min": "4", "parquet.page.size.row.check.max": "4"}

#: Marks that end a sentence or clause. After a letter or digit they begin a piece of their own.
MARKS = ".,;:!?"


def spaced_words(text: str) -> list[str]:
    """Cut ``text`` before white space, so that no piece of the split pattern is cut in two.

    The words joined together are the text. Each keeps the white space before it.
    """
    return _SPACED.findall(text)


class WordTable:
    """Integer arrays for words, such as their token ids.

    ``compute`` gets new words and yields, for one run of them after the other, all values in a row
    and the number of values of each word.
    Between batches, a table of more than ``max_words`` words forgets all but the most frequent half of that number.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[tuple[np.ndarray, np.ndarray]]], max_words: int = 300_000):
        self.compute, self.max_words = compute, max_words
        self._set([], np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _set(self, words: list[str], flat: np.ndarray, sizes: np.ndarray, uses: np.ndarray) -> None:
        self._index: defaultdict[str, int] = defaultdict(None, zip(words, range(len(words))))
        self._index.default_factory = self._index.__len__
        self._flat, self.sizes, self._uses = flat, sizes, uses
        self._starts = np.cumsum(sizes) - sizes

    def _forget(self) -> None:
        kept = np.argsort(-self._uses, kind="stable")[:self.max_words // 2]
        words = list(self._index)
        self._set([words[n] for n in kept.tolist()], self.values(kept), self.sizes[kept], self._uses[kept])

    def codes(self, texts: Iterable[Iterable[str]]) -> list[np.ndarray]:
        """The word numbers of each text, valid until the next call."""
        if len(self._index) > self.max_words:
            self._forget()
        known = len(self.sizes)
        number = self._index.__getitem__
        coded = [np.fromiter(map(number, words), np.int32) for words in texts]
        if len(self._index) > known:
            values, sizes = zip(*self.compute(list(islice(self._index, known, None))))
            self._flat = np.concatenate([self._flat, *values]).astype(np.int32, copy=False)
            self.sizes = np.concatenate([self.sizes, *sizes])
            self._starts = np.cumsum(self.sizes) - self.sizes
        uses = np.zeros(len(self.sizes), np.int64)
        uses[:known] = self._uses
        for at in range(0, len(coded), 500):
            uses += np.bincount(np.concatenate(coded[at:at + 500]), minlength=len(uses))
        self._uses = uses
        return coded

    def values(self, codes: np.ndarray) -> np.ndarray:
        """The arrays of the given words, one after the other."""
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self._flat[np.arange(total) + np.repeat(self._starts[codes] - ends + sizes, sizes)]


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose words and results take little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def append_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with the column put last; a column of that name is replaced."""
    kept = [(c, batch.column(i)) for i, c in enumerate(batch.schema.names) if c != name]
    return pa.RecordBatch.from_arrays([a for _, a in kept] + [values], [c for c, _ in kept] + [name])


def texts_of(batch: pa.RecordBatch, column: str) -> Iterator[str]:
    """The texts of a batch; null counts as empty."""
    return (text or "" for text in batch.column(batch.schema.get_field_index(column)).to_pylist())
