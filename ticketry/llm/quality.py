"""Quality rules: basic text measures and compression bands.

Text that repeats itself compresses far better than prose, random characters far worse. A document
is compressed with zstandard as a whole and in fixed chunks, so that neither a repetitive passage
in a long text nor repetition over long distances escapes. What counts as usual depends on length:
short texts compress badly, long ones find more to refer back to. Encoded data stands out from a few
hundred bytes on, random letters only from about 2,000: below that they compress like prose.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS = "#*$%&|<>"
CHUNK_BYTES = 4096
LEVEL = 3
#: Length in bytes from which a band holds, lowest and highest ratio of original to compressed size. The limits are
#: the extremes of prose labelled good, whole and in chunks: the lowest less 4%, for random characters come close to
#: it, and the highest doubled, for documents larger or plainer than those compress better without being repetitive.
BANDS = (
    (0, 0.0, 3.4), (150, 1.0, 3.9), (200, 1.12, 4.0), (300, 1.19, 3.9), (400, 1.29, 3.9), (500, 1.32, 3.9), (700, 1.42, 4.0),
    (1000, 1.58, 4.2), (1500, 1.69, 4.3), (2000, 1.72, 4.4), (3000, 1.8, 4.5), (4096, 1.86, 4.7), (8000, 2.05, 4.9), (20_000, 2.18, 5.1),
)
#: Highest share of chunks that may lie outside the band of their own length.
MAX_ODD_CHUNKS = 0.3

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
            "ratio double, odd_chunks double, kept boolean")


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of three words found at least twice in the text, first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, total = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if found[window] > 1:
            total += at + 3 - max(covered, at)
            covered = at + 3
    return total


def _outside(size: int, ratio: float) -> bool:
    _, low, high = next(band for band in reversed(BANDS) if size >= band[0])
    return not low <= ratio <= high


def measure(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``MEASURES`` for one text."""
    words = _WORD.findall(text)
    seen: set[str] = set()
    n_dup_lines = 0
    for line in text.split("\n"):
        if line in seen:
            n_dup_lines += 1
        elif _WORD.search(line):
            seen.add(line)
    n_repeat_words = repeated_words(words)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    data = text.encode()
    ratio = len(data) / len(compressor.compress(data)) if data else 0.0
    chunks = [data[at:at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)]
    odd = sum(_outside(len(c), len(c) / len(compressor.compress(c))) for c in chunks) / len(chunks) if chunks else 0.0
    kept = not base_failed and not _outside(len(data), ratio) and odd <= MAX_ODD_CHUNKS
    return (len(words), sum(map(len, words)), sum(map(text.count, _SYMBOLS)), n_dup_lines, n_repeat_words, base_failed, ratio, odd, kept)


def with_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` for each whole text.

    ``ratio`` is the compression ratio of the whole document and ``odd_chunks`` the share of its
    chunks outside their band. ``kept`` is false if the basic rules fail (under 50 words, or over
    half of them in repeated passages) or a compression band is left. A null text has no words and is not
    kept. Existing columns of these names are replaced; all rows stay.
    """

    @F.pandas_udf(MEASURES)
    def run(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        return pd.DataFrame([measure(t or "", compressor) for t in texts], columns=[m.split()[0] for m in MEASURES.split(", ")])

    measured = docs.withColumn("_quality", run(F.col("text")))
    names = [m.split()[0] for m in MEASURES.split(", ")]
    return measured.withColumns({name: F.col(f"_quality.{name}") for name in names}).drop("_quality")
