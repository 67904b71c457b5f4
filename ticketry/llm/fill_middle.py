"""Fill-in-the-middle training texts: prefix, suffix and middle of a document change places.

Where a text is cut is drawn as a number of units: words of Latin letters, or single other characters. To find
these places, a rolling hash cuts the text into chunks that depend on content alone, so that passages
which documents share give the same chunks. A task keeps what it knows of each chunk by the chunk's own
text: how many units it has, and whether it begins and ends with a letter. The units of a document follow
from its chunks, less one wherever a word goes on from one chunk to the next, and only the two chunks
that hold a cut are looked at again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketry.llm.columns import unused_name
from ticketry.llm.words import WordTable

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
#: Fewest and most characters of a chunk, but for the last of a text. Chunks have about 300.
SHORTEST, LONGEST = 64, 4096
_WINDOW = 32
_SLAB = 1 << 20
MARKERS = ("<P>", "<S>", "<M>")


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def rolling_hash(characters: np.ndarray) -> np.ndarray:
    """For each place a hash of the 32 characters that end there, or of all if there are fewer.

    The sum of the characters' values, each doubled once for every character after it, found for 1, 2, 4 ... of them in turn.
    """
    values = characters * np.uint32(0x9E3779B1)
    values ^= values >> np.uint32(15)
    values *= np.uint32(0x85EBCA77)
    size = 1
    while size < _WINDOW:
        longer = values.copy()
        longer[size:] += values[:-size] << np.uint32(size)
        values, size = longer, 2 * size
    return values


def chunks_of(text: str) -> list[str]:
    """Cut a text after each place where the upper 8 bits of the rolling hash are 0, within the limits of size."""
    places: list[int] = []
    for at in range(0, len(text), _SLAB):
        before = min(at, _WINDOW - 1)
        hashes = rolling_hash(_characters(text[at - before:at + _SLAB]))[before:]
        places += (at + 1 + np.flatnonzero(hashes >> np.uint32(24) == 0)).tolist()
    chunks, begin, n = [], 0, 0
    while begin < len(text):
        n = bisect_left(places, begin + SHORTEST, n)
        end = min(places[n] if n < len(places) else len(text), begin + LONGEST)
        chunks.append(text[begin:end])
        begin = end
    return chunks


def _summaries(chunks: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk four times its units, and 2 if it begins and 1 if it ends with a letter."""
    for at in range(0, len(chunks), 2000):
        part = chunks[at:at + 2000]
        sizes = np.fromiter(map(len, part), np.int64, len(part))
        letter = (_characters("".join(part)) | np.uint32(32)) - np.uint32(97) < 26
        starts = np.cumsum(sizes) - sizes
        begins = np.append(True, ~(letter[1:] & letter[:-1]))
        begins[starts] = True
        units = np.add.reduceat(begins, starts, dtype=np.int32)
        yield 4 * units + 2 * letter[starts] + letter[starts + sizes - 1], np.ones(len(part), np.int64)


class UnitIndex:
    """Counts the units of texts and finds the character at which a unit begins."""

    def __init__(self, max_chunks: int = 100_000):
        self._table = WordTable(_summaries, max_words=max_chunks)

    def cuts(self, texts: list[str], draws: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
        """For each text its number of units, and the ends of its prefix and middle in characters.

        Each of the two draws, modulo the number of units and one, is the number of units before a cut.
        """
        chunked = [chunks_of(text) for text in texts]
        for text, chunks, codes, (first, second) in zip(texts, chunked, self._table.codes(chunked), draws):
            found = self._table.values(codes)
            goes_on = np.append(False, (found[1:] & 2 > 0) & (found[:-1] & 1 > 0))[:len(found)]
            totals = np.cumsum((found >> 2) - goes_on)
            n = int(totals[-1]) if len(totals) else 0
            ends = []
            for units in sorted((first % (n + 1), second % (n + 1))):
                if units == n:
                    ends.append(len(text))
                    continue
                at = int(np.searchsorted(totals, units, "right"))
                inside = units - (int(totals[at - 1]) if at else 0) + int(goes_on[at])
                ends.append(sum(map(len, chunks[:at])) + next(islice(UNIT.finditer(chunks[at]), inside, None)).start())
            yield n, *ends


@lru_cache(maxsize=1)
def _index() -> UnitIndex:
    return UnitIndex()


def _draw(doc_id: Column, seed: int, number: int) -> Column:
    """An unsigned 32-bit number for a document: one of the eight that its seeded SHA-256 consists of."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with n_units, ``form``, prefix_chars, middle_chars and the rearranged ``fim_text``.

    ``form`` is "psm" (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), "spm" (``<S>`` suffix ``<P>`` prefix ``<M>``
    middle) for ``suffix_first_percent`` of those rearranged, or "plain": the text as it is. This
    holds for ``plain_percent`` of the documents, for empty texts and for texts that contain a marker already.
    Prefix and middle of a plain text are null. Cuts and forms depend on doc_id and ``seed`` alone; a
    null doc_id counts as an empty one. A null text is empty. Existing columns of these names are replaced; all
    other columns and repeated rows stay.
    """

    @F.pandas_udf("n_units long, first long, second long")
    def cut(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        found = [row for at in range(0, len(texts), 2000)
                 for row in _index().cuts(texts[at:at + 2000].fillna("").tolist(), list(zip(first[at:at + 2000].tolist(), second[at:at + 2000].tolist())))]
        return pd.DataFrame(found, columns=["n_units", "first", "second"])

    text, doc_id = F.coalesce("text", F.lit("")), F.col("doc_id")
    plain = (text == "") | (_draw(doc_id, seed, 2) % 100 >= 100 - plain_percent)
    for marker in MARKERS:
        plain |= F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(_draw(doc_id, seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    name = unused_name(docs, "_made")
    made = docs.withColumn(name, F.struct(text.alias("text"), form.alias("form"), cut(text, _draw(doc_id, seed, 0), _draw(doc_id, seed, 1)).alias("cut")))
    whole, first, second = F.col(f"{name}.text"), F.col(f"{name}.cut.first").cast("int"), F.col(f"{name}.cut.second").cast("int")
    prefix, middle = F.substring(whole, F.lit(1), first), F.substring(whole, first + 1, second - first)
    suffix = F.substring(whole, second + 1, F.length(whole))
    mark = dict(zip("PSM", map(F.lit, MARKERS)))
    form = F.col(f"{name}.form")
    return made.withColumns({
        "n_units": F.col(f"{name}.cut.n_units"), "form": form,
        "prefix_chars": F.when(form != "plain", first.cast("long")), "middle_chars": F.when(form != "plain", (second - first).cast("long")),
        "fim_text": F.when(form == "psm", F.concat(mark["P"], prefix, mark["S"], suffix, mark["M"], middle))
                     .when(form == "spm", F.concat(mark["S"], suffix, mark["P"], prefix, mark["M"], middle)).otherwise(whole),
    }).drop(name)


def restored(fim_text: Column, form: Column) -> Column:
    """The original text, from the rearranged one and its form."""
    parts = F.split(fim_text, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(fim_text))
