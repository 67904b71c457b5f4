"""Exact byte-level BPE token counts for every prefix of a text.

For a piece of text, the encoding of a prefix is the encoding of a shorter prefix and one last
token. Which token is last follows from the tokens that end there: exactly one of them stands next
to the shorter prefix's own last token without merging differently. Going through the prefixes once
therefore gives all their counts, and questions such as "how much of this text fits in 1,024
tokens?" are answered from the stored counts, without encoding again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketry.llm.words import MARKS, PIECE, WordTable, spaced_words

_SPACE_RUN = regex.compile(r"\s+")
_REMEMBERED_PAIRS = 1_000_000
_CONTRACTION = regex.compile(r"'(?:re|ve|ll)")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself where it prints."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class PrefixCounter:
    """Token counts of prefixes by a byte-level BPE vocabulary in a tokenizer file (JSON)."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        symbols = byte_symbols()
        to_bytes = lambda token: bytes(symbols[c] for c in token)
        self.specials = [t["content"] for t in content["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, self.specials))) if self.specials else None
        vocabulary = {t: i for t, i in content["model"]["vocab"].items() if t not in self.specials}
        self._ids = {to_bytes(token): i for token, i in vocabulary.items()}
        self._bytes = {i: token for token, i in self._ids.items()}
        self._longest = max(map(len, self._ids))
        self._merges = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self._stands: dict[tuple[int, int], bool] = {}
        self._piece, self._last, self._counts = b"", [-1], [0]
        self._short: dict[bytes, list[int]] = {}
        self.words = WordTable(self._count_words)

    def _stand_together(self, left: int, right: int) -> bool:
        """Whether the two tokens are how their joined bytes are encoded."""
        tokens = [self._ids[bytes([b])] for b in self._bytes[left] + self._bytes[right]]
        while len(tokens) > 1:
            found = [(self._merges[pair], n) for n, pair in enumerate(zip(tokens, tokens[1:])) if pair in self._merges]
            if not found:
                break
            (_, merged), at = min(found)
            tokens[at:at + 2] = [merged]
        if len(self._stands) > _REMEMBERED_PAIRS:
            self._stands.clear()
        self._stands[left, right] = tokens == [left, right]
        return self._stands[left, right]

    def piece_counts(self, piece: bytes) -> list[int]:
        """The number of tokens of each prefix of a piece that the split pattern does not cut."""
        if piece in self._short:
            return self._short[piece]
        # What the piece has in common with the long one before is known: words come sorted.
        shared = len(commonprefix((piece, self._piece)))
        last, counts = self._last[:shared + 1], self._counts[:shared + 1]
        ids, stands = self._ids.get, self._stands.get
        for end in range(shared + 1, len(piece) + 1):
            for start in range(max(0, end - self._longest), end):
                token = ids(piece[start:end])
                if token is not None:
                    known = not start or stands((last[start], token))
                    if known is None:
                        known = self._stand_together(last[start], token)
                    if known:
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
            else:
                raise ValueError("the vocabulary lacks single bytes")
        if len(piece) <= 2:
            self._short[piece] = counts[1:]
        else:
            self._piece, self._last, self._counts = piece, last, counts
        return counts[1:]

    def _text_piece_counts(self, piece: str) -> list[int]:
        data = piece.encode()
        counts = self.piece_counts(data)
        if len(data) == len(piece):
            return counts
        # A character ends where the next byte does not continue it.
        return [count for count, following in zip(counts, data[1:] + b" ") if following & 0xC0 != 0x80]

    def word_counts(self, word: str) -> list[int]:
        """The number of tokens of every prefix of ``word``, by characters."""
        stem = word.rstrip(MARKS)
        if stem.isalpha() or stem[:1] == " " and stem[1:].isalpha():
            own = self._text_piece_counts(stem)
            return own + [own[-1] + n for n in self.piece_counts(word[len(stem):].encode())] if len(stem) < len(word) else own
        counts: list[int] = []
        before = 0
        for match in PIECE.finditer(word):
            piece = match[0]
            own = self._text_piece_counts(piece)
            if _CONTRACTION.fullmatch(piece):
                own = [1, 2, *own[2:]]  # "'l" is not yet a contraction: the quote and the letter are two pieces
            if piece[0].isspace() and len(counts) == match.start() and (run := _SPACE_RUN.match(word, match.start())):
                # White space is one piece as long as nothing follows it.
                counts += [before + n for n in self._text_piece_counts(run[0])]
            counts += [before + n for n in own[len(counts) - match.start():]]
            before += own[-1]
            if len(counts) == len(word) and match.end() == len(word):
                counts[-1] = before
        return counts

    def _count_words(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for at in range(0, len(words), 100_000):
            by_word = {word: self.word_counts(word) for word in sorted(words[at:at + 100_000])}
            counts = [by_word[word] for word in words[at:at + 100_000]]
            sizes = np.fromiter(map(len, counts), np.int64, len(counts))
            yield np.fromiter(chain.from_iterable(counts), np.int32, int(sizes.sum())), sizes

    def prefixes(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, the number of tokens of all its prefixes, by characters.

        A vocabulary's special strings inside a text count as one token once they are complete.
        """
        parts = [self._parts(text) for text in texts]
        coded = iter(self.words.codes(spaced_words(p) for own in parts for p in own[::2]))
        for own in parts:
            found, base = [], 0
            for n, part in enumerate(own):
                if n % 2:
                    # Until it is complete, it continues the word before it as ordinary text.
                    word = spaced_words(own[n - 1])[-1] if own[n - 1] else ""
                    ahead = (self.word_counts(word) or [0])[-1]
                    partial = self.word_counts(word + part[:-1])[len(word):]
                    found.append(base + np.array([*(count - ahead for count in partial), 1], np.int32))
                    base += 1
                else:
                    codes = next(coded)
                    codes = codes[self.words.sizes[codes] > 0]
                    if len(codes):
                        counts, sizes = self.words.values(codes), self.words.sizes[codes]
                        totals = counts[np.cumsum(sizes) - 1]
                        found.append(base + counts + np.repeat(np.cumsum(totals) - totals, sizes))
                        base += int(totals.sum())
            yield np.concatenate(found) if found else np.zeros(0, np.int32)

    def _parts(self, text: str) -> list[str]:
        """Ordinary text and special strings in turn, beginning and ending with ordinary text."""
        if self._special is None or not any(s in text for s in self.specials):
            return [text]
        parts, at = [], 0
        for match in self._special.finditer(text):
            parts += [text[at:match.start()], match[0]]
            at = match.end()
        return [*parts, text[at:]]


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_file)


def with_prefix_counts(docs: DataFrame, tokenizer_file: str, out: str = "prefix_tokens") -> DataFrame:
    """``docs`` with an array of the exact token count of every prefix, by characters, in ``out``.

    A null or empty text has an empty array. An existing column ``out`` is replaced.
    """

    @F.pandas_udf("array<int>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_counter(tokenizer_file).prefixes(texts.fillna("").tolist())), dtype=object)

    return docs.withColumn(out, run(F.col("text")))


def fitting_prefix(prefix_tokens: np.ndarray, budget: int) -> int:
    """Length of the longest prefix with at most ``budget`` tokens."""
    fits = np.flatnonzero(prefix_tokens <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def with_token_counts(docs: DataFrame, tokenizer_file: str, budget: int) -> DataFrame:
    """``docs`` with ``n_tokens`` (long), ``over_limit`` and ``fitting_chars`` (long).

    ``over_limit`` says whether the whole text has more than ``budget`` tokens; ``fitting_chars`` is
    the number of characters of the longest prefix within it. A null text is empty: 0 tokens.
    Existing columns of these names are replaced.
    """

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def run(texts: pd.Series) -> pd.DataFrame:
        found = [(int(p[-1]) if len(p) else 0, fitting_prefix(p, budget))
                 for p in _counter(tokenizer_file).prefixes(texts.fillna("").tolist())]
        return pd.DataFrame(found, columns=["n_tokens", "fitting_chars"])

    counted = docs.withColumn("_counts", run(F.col("text")))
    return (counted.withColumn("n_tokens", F.col("_counts.n_tokens"))
            .withColumn("fitting_chars", F.col("_counts.fitting_chars"))
            .withColumn("over_limit", F.col("_counts.n_tokens") > budget).drop("_counts"))
