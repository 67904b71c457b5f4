"""Which tokens of two vocabularies cover the same text.

A byte-level tokenizer reports where its tokens lie in a text by characters, a piece tokenizer by bytes.
Both are coarse where a character takes several tokens: those all claim the whole character, or nothing. There the
tokens are decoded, and the lengths of their bytes tell where each ends. Between two places where
tokens of both vocabularies end lies a group; tokens that overlap are linked.

Neither tokenizer joins text across the space before a word. A task therefore aligns each distinct word once
and builds documents from words. How often two tokens are linked in the whole corpus is counted by Spark.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ticketry.llm.token_counts import byte_symbols
from ticketry.llm.words import WordTable, small_batches, texts_of
from ticketry.session import materialize

_BYTE = re.compile("<0x([0-9A-F]{2})>")
_WIDE_SPACE = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<=\S)(?= )")
_HEAD = 3
#: Most pairs of tokens whose counts are broadcast.
FREQUENT_PAIRS = 2_000_000


def words_of(text: str) -> list[str]:
    """Cut a text that begins with a space before each space that follows something else than white space."""
    return _WORD_START.split(text) if _WIDE_SPACE.search(text) else [f" {word}" for word in text[1:].split(" ")]


def _ends(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end, in bytes: as their spans say, or as their decoded bytes do where a span has another length."""
    return np.where(spans[:, 1] - spans[:, 0] == sizes, spans[:, 1], np.cumsum(sizes))


class WordAligner(WordTable):
    """Alignments of words that begin with a space.

    The values of a word are its numbers of tokens in the first and second vocabulary and of groups, then both ids of
    each link. A word whose tokens do not decode to itself has three zeros. ``groups`` holds each word's
    groups as text, by word number.
    """

    def __init__(self, byte_level_file: str, piece_model: str):
        super().__init__(self._align, max_words=200_000)
        self.groups: list[str] = []
        self._first = Tokenizer.from_file(byte_level_file)
        self._first.encode_special_tokens = True
        self._second = SentencePieceProcessor(model_file=piece_model)
        with open(byte_level_file, encoding="utf-8") as file:
            content = json.load(file)
        symbols = byte_symbols()
        tokens = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
        self._first_bytes = {i: bytes(map(symbols.__getitem__, token)) for token, i in tokens.items()}
        pieces = map(self._second.id_to_piece, range(self._second.get_piece_size()))
        self._second_bytes = dict(enumerate(
            bytes.fromhex(found[1]) if (found := _BYTE.fullmatch(piece)) else piece.replace("▁", " ").encode() for piece in pieces))
        self._first_sizes, self._second_sizes = (np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
                                                 for tokens in (self._first_bytes, self._second_bytes))

    def _forget(self) -> None:
        groups = dict(zip(self._index, self.groups))
        super()._forget()
        self.groups = [groups[word] for word in self._index]

    def _align(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        run: list[str] = []
        for word in words:
            run.append(word)
            # White space at the end of a text would join the space of the next word.
            if len(run) == 2000 or word[-1].isspace():
                yield from self._align_run(run)
                run = []
        if run:
            yield from self._align_run(run)

    def _align_run(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Align words as one text; where the tokens do not decode to it, halves of it, down to single words."""
        text = "".join(words)
        data = text.encode()
        first = self._first.encode(text, add_special_tokens=False)
        first_ids = first.ids
        second = np.array([(piece.id, piece.begin, piece.end) for piece in self._second.encode(text[1:], return_type="proto").pieces], np.int64)
        second_ids = second[:, 0].tolist()
        if not (data == b"".join(map(self._first_bytes.__getitem__, first_ids)) == b"".join(map(self._second_bytes.__getitem__, second_ids))):
            if len(words) > 1:
                yield from self._align_run(words[:len(words) // 2])
                yield from self._align_run(words[len(words) // 2:])
            else:
                self.groups.append("")
                yield np.zeros(_HEAD, np.int64), np.array([_HEAD])
            return
        spans = np.fromiter(chain.from_iterable(first.offsets), np.int64, 2 * len(first_ids)).reshape(-1, 2)
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        if len(data) > len(text):
            characters = np.frombuffer(text.encode("utf-32-le"), "<u4")
            places = np.append(0, np.cumsum(1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF)))
            spans, word_ends = places[spans], places[word_ends]
        a, b = np.array(first_ids), second[:, 0]
        # The second tokenizer adds the space before the first word itself.
        yield self._linked(word_ends, a, _ends(spans, self._first_sizes[a]), b, _ends(1 + second[:, 1:], self._second_sizes[b]))

    def _linked(self, word_ends: np.ndarray, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all words, and their number for each; adds the words' groups."""
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_begins, b_begins = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
        low = np.searchsorted(b_ends, a_begins, "right")
        linked = np.searchsorted(b_begins, a_ends) - low
        left = np.repeat(np.arange(len(a)), linked)
        right = np.arange(len(left)) - np.repeat(np.cumsum(linked) - linked - low, linked)
        # Tokens, groups and links before the end of each word.
        a_words, b_words = np.searchsorted(a_ends, word_ends, "right"), np.searchsorted(b_ends, word_ends, "right")
        links = np.append(0, np.cumsum(linked))[a_words]
        heads = np.diff(np.stack([a_words, b_words, np.searchsorted(common, word_ends, "right")], 1), axis=0, prepend=0)
        sizes = _HEAD + 2 * np.diff(links, prepend=0)
        values = np.zeros(int(sizes.sum()), np.int64)
        at = (np.cumsum(sizes) - sizes)[:, None] + np.arange(_HEAD)
        values[at] = heads
        rest = np.ones(len(values), bool)
        rest[at] = False
        values[rest] = np.stack([a[left], b[right]], 1).reshape(-1)

        # Tokens in the order of groups, those of the first vocabulary before those of the second.
        a_groups, b_groups = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        order = np.argsort(np.append(2 * a_groups, 2 * b_groups + 1), kind="stable")
        after = np.append(np.where(np.append(np.diff(a_groups), 1) > 0, 1, 0), np.where(np.append(np.diff(b_groups), 1) > 0, 2, 0))[order]
        texts = [f"{i}{',|;'[mark]}" for i, mark in zip(np.append(a, b)[order].tolist(), after.tolist())]
        begin = 0
        for end in (a_words + b_words).tolist():
            self.groups.append("".join(texts[begin:end])[:-1])
            begin = end
        return values, sizes

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text its tokens, groups, links, groups as text, linked pairs and how often it has each pair."""
        words = [words_of(f" {text}") if text else [] for text in texts]
        for codes in self.codes(words):
            sizes = self.sizes[codes]
            values = self.values(codes).astype(np.int64)
            at = (np.cumsum(sizes) - sizes)[:, None] + np.arange(_HEAD)
            heads = values[at]
            if not len(codes) or not heads[:, 0].all():
                yield 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            rest = np.ones(len(values), bool)
            rest[at] = False
            links = values[rest]
            pairs, times = np.unique(links[::2] << 32 | links[1::2], return_counts=True)
            yield *heads.sum(0).tolist(), len(links) // 2, ";".join(map(self.groups.__getitem__, codes.tolist())), pairs, times


@lru_cache(maxsize=1)
def _aligner(byte_level_file: str, piece_model: str) -> WordAligner:
    return WordAligner(byte_level_file, piece_model)


def align_texts(docs: DataFrame, byte_level_file: str, piece_model: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, ``groups``, ``pairs`` and ``times``.

    Whole texts are encoded with a space before them and without special tokens. ``groups`` lists the ids of both
    vocabularies as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each pair of linked ids once (the first one times 2**32 and
    the second), ``times`` how many links of the document join them. Null and empty texts, and those that a
    vocabulary cannot render exactly, have no tokens: zeros and empty values. Repeated rows and rows without a doc_id
    are treated like any other; other columns are ignored.
    """

    def lists(values: list[np.ndarray]) -> pa.Array:
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)]).astype(np.int32), np.concatenate(values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_file, piece_model)
        for batch in small_batches(batches, rows=1000):
            *columns, pairs, times = zip(*aligner.align(list(texts_of(batch, "text"))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns), lists(pairs), lists(times)], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all documents join each pair (``pair``, ``count``), and whether no other first id has more with the second (``best``)."""
    counts = materialize(aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
                         .agg(F.sum("times").alias("count")), aligned.sparkSession, "pair_counts")
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("second")
    highest = counts.groupBy(second).agg(F.max("count").alias("highest"))
    return counts.withColumn("second", second).join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def with_link_counts(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """The rows of ``align_texts`` (without pairs and times) with ``n_best`` and ``count_sum``.

    ``n_best`` is the number of links to the first id that the second id is most often linked to in all documents, ties
    included; ``count_sum`` adds up, over the links, how often their pair is linked in all documents.

    At most ``frequent_pairs`` counts are broadcast. If there are more pairs, these are the ones with at least that part
    of all links, so there cannot be more of them; rare pairs are shuffled, none of which has many rows.
    """
    spark = aligned.sparkSession
    # Written before use, as the numbers could differ when computed again.
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), spark, "aligned_texts")
    counts = materialize(pair_counts(aligned), spark, "best_pairs")
    n_pairs, n_links = counts.agg(F.count("*"), F.sum("count")).first()
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times")))
    least = 0 if n_pairs <= frequent_pairs else n_links / frequent_pairs
    counted = links.join(F.broadcast(counts.where(F.col("count") > least)), "pair", "left")
    if least:
        rare = counted.where("count is null").select("row", "pair", "times").join(counts.where(F.col("count") <= least), "pair")
        counted = counted.where("count is not null").unionByName(rare)
    sums = counted.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                      F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
