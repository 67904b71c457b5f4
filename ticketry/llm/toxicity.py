"""Toxicity by a string-kernel support vector machine.

Insults are disguised: letters are left out, doubled or set apart by other characters. The kernel
therefore compares strings by the triples of characters that they share in order, with gaps allowed
and counted less the wider they are (a gap-weighted subsequence kernel). A Nyström approximation on a
few landmark strings turns it into a short feature vector, on which a linear machine is trained.

The machine learns from labelled texts. A toxic text is mostly harmless, so which of its strings is
the toxic one is learnt too: at first the strings that account for most toxic texts and are rare in
clean ones, then those that the machine itself finds strongest. A sentence is as toxic as its
strongest string, a text as toxic as its strongest sentence.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketry.llm.words import WordTable
from ticketry.session import materialize

_EDGES = " .,;:!?\"'()[]{}<>|/\\*#$%&-_=+~`\n\t\r"
_SPELLED = re.compile(r"(?<!\S)\S(?:[ \t]\S){2,}(?!\S)")
_INSERTED = re.compile(r"[\W_]+")
_GAPS = [(a, b) for a in range(3) for b in range(3 - a)]
_DECAY = 0.6
_POWER = 3
_LONGEST = 24


def strings_of(text: str) -> set[str]:
    """The distinct lower-case words of a text, and what words spell without characters set between.

    Long strings are cut into overlapping parts.
    """
    text = text.lower()
    found = {word.strip(_EDGES) for word in text.split()}
    found.update([_INSERTED.sub("", word) for word in found if not word.isalpha()])
    found.update(match[0].replace(" ", "").replace("\t", "") for match in _SPELLED.finditer(text))
    for word in [w for w in found if len(w) > _LONGEST]:
        found.remove(word)
        found.update(word[at:at + _LONGEST] for at in range(0, len(word) - _LONGEST // 2, _LONGEST // 2))
    found.discard("")
    return found


class SubsequenceKernel:
    """Similarities of any strings to fixed landmark strings, from 0 to about 1.

    Letters are told apart if they are among the 62 most frequent of the landmarks; all others count as one.
    """

    def __init__(self, landmarks: list[str]):
        letters = [c for c, _ in Counter("".join(landmarks)).most_common(62)]
        self._letters = {c: n for n, c in enumerate([" ", *letters], 1)}
        self._rows = np.zeros(1 << 18, np.int32)
        self._weights = np.zeros((1, len(landmarks)), np.float32)
        triples, owners, weights = self._triples(landmarks)
        known, rows = np.unique(triples, return_inverse=True)
        table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
        np.add.at(table, (rows + 1, owners), weights)
        self._rows[known] = np.arange(1, len(known) + 1)
        self._weights = table

    def _triples(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every triple of letters in order, the number of its string, and its weight there."""
        joined = "".join(f" {s} " for s in strings)
        codes = np.fromiter(map(lambda c: self._letters.get(c, 0), joined), np.int32, len(joined))
        sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
        owner = np.repeat(np.arange(len(strings)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(joined))
        squares = sum(_DECAY ** (2 * (a + b)) * np.maximum(sizes - 2 - a - b, 0) for a, b in _GAPS)
        scale = 1 / np.sqrt(np.maximum(squares, 1e-9))
        triples, owners, weights = [], [], []
        for a, b in _GAPS:
            at = np.flatnonzero(left > 2 + a + b)
            triple = codes[at] << 12 | codes[at + 1 + a] << 6 | codes[at + 2 + a + b]
            triples.append(triple)
            owners.append(owner[at])
            weights.append(_DECAY ** (a + b) * scale[owner[at]])
        return np.concatenate(triples), np.concatenate(owners), np.concatenate(weights).astype(np.float32)

    def __call__(self, strings: list[str]) -> np.ndarray:
        out = np.zeros((len(strings), self._weights.shape[1]), np.float32)
        for at in range(0, len(strings), 1000):
            triples, owners, weights = self._triples(strings[at:at + 1000])
            rows = self._rows[triples]
            hit = np.flatnonzero(rows)
            held = np.zeros((min(1000, len(strings) - at), len(self._weights)), np.float32)
            np.add.at(held.reshape(-1), owners[hit] * len(self._weights) + rows[hit], weights[hit])
            out[at:at + 1000] = held @ self._weights
        return out ** _POWER


class StringMachine:
    """Decision values of strings: positive is toxic. ``weights`` belong to the landmarks."""

    def __init__(self, landmarks: list[str], weights: np.ndarray, bias: float):
        self.landmarks, self.weights, self.bias = landmarks, weights, bias
        self._kernel: SubsequenceKernel | None = None
        self._table: WordTable | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_kernel": None, "_table": None}

    def decide(self, strings: list[str]) -> np.ndarray:
        if self._kernel is None:
            self._kernel = SubsequenceKernel(self.landmarks)
        return self._kernel(strings) @ self.weights + self.bias

    def _parts_per_million(self, strings: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Decision values as whole numbers; few strings at a time, as each has a value for every landmark."""
        for at in range(0, len(strings), 10_000):
            values = self.decide(strings[at:at + 10_000])
            yield (1e6 * values).astype(np.int32), np.ones(len(values), np.int64)

    def score(self, texts: Iterable[str]) -> np.ndarray:
        """For each text the probability-like score of its strongest string; 0 if it has none."""
        if self._table is None:
            self._table = WordTable(self._parts_per_million, max_words=300_000)
        strongest = [self._table.values(codes).max(initial=-(1 << 30)) / 1e6 for codes in self._table.codes(map(strings_of, texts))]
        return 1 / (1 + np.exp(-4 * np.maximum(np.array(strongest), -100)))


def _originals(bags: list[set[str]]) -> list[set[str]]:
    """``bags`` without near copies of earlier ones, which would make chance strings look frequent."""
    seen: defaultdict[int, set[int]] = defaultdict(set)
    kept = []
    for n, bag in enumerate(bags):
        sketch = sorted(zlib.crc32(s.encode()) for s in bag)[:8]
        shared = Counter(m for h in sketch for m in seen[h])
        if not shared or max(shared.values()) < max(1, len(sketch) // 3):
            kept.append(bag)
        for h in sketch:
            seen[h].add(n)
    return kept


def _witnesses(bags: list[set[str]], clean_texts: int) -> set[str]:
    """The strings that most likely make texts toxic; ``bags`` hold the suspicious strings of each.

    These are the strings that occur in so many toxic texts that chance would have put them into
    clean ones too. Texts without any are covered by as few further strings as possible.
    """
    held = Counter(s for bag in _originals(bags) for s in bag)
    telling = {s for s, n in held.items() if n > 3 and n * clean_texts >= 10 * len(bags)}
    left = [bag for bag in bags if not bag & telling]
    while left:
        best = max(sorted(held := Counter(s for bag in left for s in bag)), key=held.__getitem__)
        telling.add(best)
        left = [bag for bag in left if best not in bag]
    return telling


def _separate(features: np.ndarray, labels: np.ndarray, costs: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last one is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    penalty = np.diag([ridge] * features.shape[1] + [1e-6])
    w = np.zeros(x.shape[1])
    active = np.ones(len(x), bool)
    for _ in range(30):
        own = x[active] * costs[active, None]
        w = np.linalg.solve(own.T @ x[active] + penalty, own.T @ labels[active])
        now = labels * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def fit(bags: list[set[str]], n_clean: int, nearest: Callable[[list[str], int], dict[str, int]], landmarks: int = 160, rounds: int = 3,
        most_harmless: int = 20_000) -> StringMachine | None:
    """Train on the suspicious strings of each toxic text, and on harmless strings.

    ``n_clean`` is the number of clean texts. ``nearest(marks, most)`` returns the harmless strings that are most
    similar to any of the marks, and in how many clean texts each occurs; the machine sees ``most_harmless``, as the
    others are far from every landmark. None if no toxic text has a suspicious string.
    """
    bags = [bag for bag in bags if bag]
    if not bags:
        return None
    rng = np.random.default_rng(0)
    witnesses = sorted(_witnesses(bags, n_clean))
    machine = None
    for _ in range(rounds):
        chosen = set(witnesses)
        held = Counter(s for bag in bags for s in bag & chosen)
        marks = [s for s, _ in held.most_common(landmarks // 2)]
        clean = nearest(marks, most_harmless) or {" ": 1}
        harmless = list(clean)
        hard = harmless[:landmarks // 4]
        marks = list(dict.fromkeys([*marks, *hard, *rng.choice(harmless, min(len(harmless), landmarks // 4), replace=False).tolist()]))
        kernel = SubsequenceKernel(marks)
        values, vectors = np.linalg.eigh((lambda k: (k + k.T) / 2)(kernel(marks).astype(np.float64)))
        usable = values > 1e-4 * values.max()
        nystroem = vectors[:, usable] / np.sqrt(values[usable])
        good, bad = kernel(harmless) @ nystroem, kernel(witnesses) @ nystroem
        labels = np.r_[-np.ones(len(good)), np.ones(len(bad))]
        # A mistake costs as many texts as have the string; all toxic ones together count as much as a tenth of the clean.
        costs = np.r_[[float(n) for n in clean.values()], [1.0 + held[s] for s in witnesses]]
        costs[len(good):] *= 0.1 * len(good) / costs[len(good):].sum()
        w = _separate(np.vstack([good, bad]), labels, costs)
        machine = StringMachine(marks, (nystroem @ w[:-1]).astype(np.float32), float(w[-1]))
        strings = sorted(set().union(*bags))
        values = dict(zip(strings, machine.decide(strings)))
        again = sorted({max(sorted(bag), key=values.__getitem__) for bag in bags} | {s for s in witnesses if values[s] > 0})
        if again == witnesses:
            break
        witnesses = again
    return machine


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by the CRC-32 of the doc_id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _strings_by_text(docs: DataFrame, labels: DataFrame, most: dict[int, int]) -> DataFrame:
    """``doc_id``, ``toxic`` and each distinct ``string`` of the training texts: at most ``most`` of each label.

    They are chosen by a hash of their ids before any text is read. Rows that share a doc_id count as one text.
    """
    known = labels.select("doc_id", "toxic").dropna().distinct().where(~held_out(F.col("doc_id"))).join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for label, n in most.items()]

    @F.pandas_udf("array<string>")
    def strings(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(strings_of(t)))

    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(reduce(DataFrame.unionByName, chosen)), "doc_id")
    return texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("doc_id", "toxic", F.explode(strings("text")).alias("string"))


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = 2000, max_clean: int = 4000) -> StringMachine | None:
    """Train on labelled documents that are not held out.

    At most ``max_toxic`` toxic and ``max_clean`` clean ones are taken, in the order of a hash of their
    doc_id; more would hardly change the machine. Only texts are learnt from. A string of a toxic text is suspicious if it is over
    ten times as frequent in toxic texts as in clean ones, so that a few wrong labels do no harm. Null labels and
    texts do not count. None if nothing can be learnt.
    """
    spark = docs.sparkSession
    held = materialize(_strings_by_text(docs, labels, {1: max_toxic, 0: max_clean}), spark, "toxicity_strings")
    sizes = {r["toxic"]: r["n"] for r in held.groupBy("toxic").agg(F.countDistinct("doc_id").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    suspicious = F.col("in_toxic") * n_clean > 10 * F.col("in_clean") * n_toxic
    counts = materialize(held.groupBy("string").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
                         .withColumn("suspicious", F.when(F.col("in_clean") == 0, True).otherwise(suspicious)), spark, "toxicity_counts")
    own = held.where("toxic = 1").join(counts.where("suspicious"), "string").groupBy("doc_id").agg(F.sort_array(F.collect_set("string")).alias("strings"))
    harmless = counts.where("not suspicious")

    def nearest(marks: list[str], most: int) -> dict[str, int]:
        kernel = SubsequenceKernel(marks)

        @F.pandas_udf("float")
        def similarity(strings: pd.Series) -> pd.Series:
            found = [kernel(strings[at:at + 10_000].tolist()).max(1) for at in range(0, len(strings), 10_000)]
            return pd.Series(np.concatenate(found) if found else [], dtype="float32")

        ranked = harmless.select("string", "in_clean", similarity("string").alias("near")).orderBy(F.desc("near"), "string").limit(most)
        return {r["string"]: r["in_clean"] for r in ranked.collect()}

    return fit([set(r["strings"]) for r in own.orderBy("doc_id").collect()], n_clean, nearest)


def with_toxicity(docs: DataFrame, machine: StringMachine | None, out: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; from 0.5 it counts as toxic.

    Null and empty texts, and all texts if there is no machine, score 0. An existing column ``out`` is replaced.
    """
    if machine is None:
        return docs.withColumn(out, F.lit(0.0))

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(machine.score(t or "" for t in texts))

    return docs.withColumn(out, run(F.col("text")))
