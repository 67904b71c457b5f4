"""Score tickets with linear models that fit into a task's memory.

A ticket carries its words as one array per field, so each text is cleaned once and no row arises per term or
label. A model keeps one run of weights per term, for the labels of all folds that have one. Tasks form the
terms, look them up, count those that the model knows and add their runs; see ``ticketry.operators.linear`` for what
margins and probabilities mean, and for models of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketry import config
from ticketry.functions.text import tokens
from ticketry.operators.features import CODED_FIELDS, OTHER_SENDER, UNKNOWN_CONTEXT
from ticketry.session import ship_package
from ticketry.sources.models import ModelSet

#: Most weights and terms that are sent to all tasks, at about 12 bytes for a weight and 150 for a term.
MAX_WEIGHTS = 10_000_000
MAX_TERMS = 1_000_000
#: Tickets scored at a time, to bound the memory for the margins of all their labels.
SCORED_AT_ONCE = 2_000

SCORE = ("struct<has_model:boolean,label:string,margin:double,confidence:double,top_label:string,top_probability:double,"
         "margins:array<struct<label:string,margin:double>>,probabilities:array<struct<label:string,probability:double>>>")
_LABELLED = {name: pa.struct([("label", pa.string()), (name, pa.float64())]) for name in ("margin", "probability")}
_SCORE = pa.struct([("has_model", pa.bool_()), ("label", pa.string()), ("margin", pa.float64()), ("confidence", pa.float64()),
                    ("top_label", pa.string()), ("top_probability", pa.float64()),
                    ("margins", pa.list_(_LABELLED["margin"])), ("probabilities", pa.list_(_LABELLED["probability"]))])


def term_column(field: str) -> str:
    return f"{field}_terms"


def with_terms(tickets: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """``tickets`` with the words of each text in ``fields``, in a column ``<field>_terms``: its terms are these and neighbouring pairs."""
    return tickets.withColumns({term_column(field): tokens(text) for field, text in fields.items()})


class TermLookup:
    """Finds terms by the numbers of their words, so that only words are compared as texts and no pair is joined."""

    def __init__(self, terms: list[str]):
        parts = [term.split(" ") for term in terms]
        words = sorted({word for own in parts for word in own})
        number = {word: n for n, word in enumerate(words)}
        self.words, self.base = pa.array(words, pa.string()), len(words) + 1
        keys = np.array([number[own[0]] * self.base + (number[own[1]] + 1 if len(own) == 2 else 0) if len(own) < 3 else -1 for own in parts], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def find(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of tickets with the given words: which ticket each belongs to, and its number."""
        codes = pc.index_in(words.flatten(), value_set=self.words).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        owners = np.repeat(np.arange(len(words)), words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        single = np.flatnonzero(codes >= 0)
        first = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0) & (owners[1:] == owners[:-1]))
        wanted = np.concatenate([codes[single] * self.base, codes[first] * self.base + codes[first + 1] + 1])
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = self.keys[at] == wanted
        return np.concatenate([owners[single], owners[first]])[known], self.order[at[known]]


class GroupModel:
    """The model of one group: its terms, their weights, and its labels in all folds."""

    def __init__(self, vocabulary: pd.DataFrame, weights: pd.DataFrame, classes: pd.DataFrame):
        classes = classes.sort_values(["fold", "label"])
        self.folds, self.labels = classes["fold"].to_numpy(), classes["label"].tolist()
        self.intercepts, self.a, self.b = (classes[c].to_numpy(np.float64) for c in ("intercept", "platt_a", "platt_b"))
        self.final = np.flatnonzero(self.folds == config.FINAL_FOLD)
        self.names = sorted({label for fold, label in zip(self.folds, self.labels) if fold >= 0})
        vocabulary = vocabulary.sort_values("term_index")
        self.terms = {field: pa.array(own["term"], pa.string()) for field, own in vocabulary.groupby("field")}
        self.lookups = {field: TermLookup(own.to_pylist()) for field, own in self.terms.items()}
        self.rows = {field: np.flatnonzero(vocabulary["field"] == field) for field in self.terms}
        self.idf = vocabulary["idf"].to_numpy(np.float64)
        column = {key: n for n, key in enumerate(zip(self.folds.tolist(), self.labels))}
        indexes, wanted = vocabulary["term_index"].to_numpy(), weights["term_index"].to_numpy()
        at = np.searchsorted(indexes, wanted)
        known = np.append(indexes, -1)[at] == wanted
        columns = np.fromiter((column.get(key, -1) for key in zip(weights["fold"].tolist(), weights["label"])), np.int32, len(weights))
        order = np.lexsort((columns, at))
        order = order[(known & (columns >= 0))[order]]
        self.columns, self.weights = columns[order], weights["weight"].to_numpy(np.float64)[order]
        self.starts = np.searchsorted(at[order], np.arange(len(indexes) + 1))

    def _counted(self, field: str, given: pa.ListArray | tuple) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of each ticket as ticket x number of terms + term, in order, and how often they occur."""
        size = len(self.terms[field])
        if isinstance(given, pa.ListArray):
            owners, found = self.lookups[field].find(given)
            return np.unique(owners * size + found, return_counts=True)
        owners, terms, counts = given
        terms = terms if isinstance(terms, pa.Array) else pa.array(terms, pa.string())
        found = pc.index_in(terms, value_set=self.terms[field]).fill_null(-1).to_numpy(zero_copy_only=False)
        known = found >= 0
        pairs, of_pair = np.unique(owners[known] * size + found[known], return_inverse=True)
        return pairs, np.bincount(of_pair, counts[known], len(pairs))

    def margins(self, fields: dict[str, pa.ListArray | tuple[np.ndarray, pa.Array | list[str], np.ndarray]], n: int) -> np.ndarray:
        """Margins of ``n`` tickets for every fold and label.

        ``fields`` holds, for each field, the words of each ticket; or the ticket that each term belongs to, the terms and
        their counts. Counts of a ticket's equal terms are added up.
        """
        width = len(self.labels)
        total = np.zeros(n * width)
        for field, given in fields.items():
            if field not in self.terms:
                continue
            pairs, counts = self._counted(field, given)
            size = len(self.terms[field])
            owners, rows = pairs // size, self.rows[field][pairs % size]
            values = (1 + np.log(counts)) * self.idf[rows]
            values /= np.sqrt(np.bincount(owners, values * values, n))[owners]
            sizes = self.starts[rows + 1] - self.starts[rows]
            ends = np.cumsum(sizes)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - ends + sizes, sizes)
            total += np.bincount(np.repeat(owners * width, sizes) + self.columns[places], np.repeat(values, sizes) * self.weights[places], n * width)
        return total.reshape(n, width) + self.intercepts

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of ``names``: the mean over the folds, each of which adds up to 1."""
        found = np.zeros((len(margins), len(self.names)))
        place = {name: n for n, name in enumerate(self.names)}
        folds = [f for f in np.unique(self.folds) if f >= 0]
        for fold in folds:
            own = np.flatnonzero(self.folds == fold)
            with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
                sigmoid = 1 / (1 + np.exp(self.a[own] * margins[:, own] + self.b[own]))
                found[:, [place[self.labels[n]] for n in own]] += np.nan_to_num(sigmoid / sigmoid.sum(1, keepdims=True)) / len(folds)
        return found


def _labelled(names: list[str], values: np.ndarray, kind: str) -> pa.Array:
    """One list of (label, value) per row of ``values``."""
    rows, width = values.shape
    labels = pa.DictionaryArray.from_arrays(np.tile(np.arange(width, dtype=np.int32), rows), pa.array(names, pa.string())).cast(pa.string())
    pairs = pa.StructArray.from_arrays([labels, pa.array(values.reshape(-1))], fields=list(_LABELLED[kind]))
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, pairs)


def score_group(model: GroupModel | None, fields: dict[str, tuple], n: int, detail: bool) -> pa.Array:
    """Scores of ``n`` tickets as structs of the type ``SCORE``; ties go to the smaller label."""
    if model is None or not len(model.final):
        return pa.array([{"has_model": False, "margins": [], "probabilities": []}] * n, _SCORE)
    margins = model.margins(fields, n)
    final = margins[:, model.final]
    best, rows = final.argmax(1), np.arange(n)
    names = [model.labels[i] for i in model.final]
    labels = [names[i] for i in best]
    chances = model.probabilities(margins)
    place = {name: i for i, name in enumerate(model.names)}
    of_best = np.array([place.get(name, -1) for name in names])[best]
    confidence = np.where(of_best >= 0, chances[rows, of_best], 0.0) if model.names else np.zeros(n)
    top = chances.argmax(1) if model.names else None
    empty = pa.array([[]] * n, pa.list_(_LABELLED["margin"])), pa.array([[]] * n, pa.list_(_LABELLED["probability"]))
    return pa.StructArray.from_arrays([
        pa.array(np.ones(n, bool)), pa.array(labels, pa.string()), pa.array(final[rows, best]), pa.array(confidence),
        pa.array([model.names[i] for i in top] if model.names else [None] * n, pa.string()),
        pa.array(chances[rows, top] if model.names else [None] * n, pa.float64()),
        _labelled(names, final, "margin") if detail else empty[0],
        _labelled(model.names, chances, "probability") if detail and model.names else empty[1]], fields=list(_SCORE))


def _models_by_group(models: ModelSet, stage: str, calibrated: bool) -> dict[str, GroupModel] | None:
    """The groups' models of one stage, or None if they are too large to send to all tasks."""
    own = models.stage(stage)
    folds = F.lit(True) if calibrated else F.col("fold") == config.FINAL_FOLD
    bounded = ((own.vocabulary.select("model_group", "field", "term", "term_index", "idf"), MAX_TERMS),
               (own.weights.where(folds).select("model_group", "fold", "label", "term_index", "weight"), MAX_WEIGHTS))
    frames = []
    for table, most in bounded:
        frames.append(table.limit(most + 1).toPandas())
        if len(frames[-1]) > most:
            return None
    frames.append(own.classes.where(folds).select("model_group", "fold", "label", "intercept", "platt_a", "platt_b").toPandas())
    parts = [dict(list(frame.groupby("model_group"))) for frame in frames]
    return {group: GroupModel(parts[0].get(group, frames[0][:0]), parts[1].get(group, frames[1][:0]), classes) for group, classes in parts[2].items()}


def stage_scorer(models: ModelSet, stage: str, calibrated: bool = True, detail: bool = False) -> Callable[[Column], Column] | None:
    """A function from a group column to a ticket's score by that group's model, or None if the models are too large.

    The tickets need the columns of ``with_terms``. Without ``calibrated``, only labels and margins are computed; with
    ``detail``, the margins and probabilities of all labels are returned. Null and unknown groups have no model.
    """
    by_group = _models_by_group(models, stage, calibrated)
    if by_group is None:
        return None
    spark = models.classes.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(by_group)

    def score(groups: pa.Array, *terms: pa.Array) -> pa.Array:
        def of_group(group: str | None, *own: pa.Array) -> pa.Array:
            model = shared.value.get(group)
            fields = {} if model is None else dict(zip(config.FIELDS, own))
            return score_group(model, fields, len(own[0]), detail)

        return _by_group(groups, terms, _SCORE, of_group)

    udf = F.arrow_udf(score, SCORE).asNondeterministic()  # so that filters on a score do not compute it again
    return lambda group: udf(group, *[F.col(term_column(field)) for field in config.FIELDS])


def _by_group(groups: pa.Array, columns: Sequence[pa.Array], kind: pa.DataType, score: Callable[..., pa.Array]) -> pa.Array:
    """The results of ``score`` for each group and its rows of ``columns``, in the order of all rows."""
    if not len(groups):
        return pa.array([], kind)
    coded = groups.dictionary_encode()
    codes = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    order = np.argsort(codes, kind="stable")
    sorted_already = bool((np.diff(order) == 1).all())
    if not sorted_already:
        columns = [column.take(pa.array(order)) for column in columns]
    sorted_codes = codes[order]
    starts = np.flatnonzero(np.diff(sorted_codes, prepend=-2)).tolist()
    found = []
    for begin, end in zip(starts, [*starts[1:], len(order)]):
        code = sorted_codes[begin]
        group = coded.dictionary[code].as_py() if code >= 0 else None
        for at in range(begin, end, SCORED_AT_ONCE):
            found.append(score(group, *[column.slice(at, min(SCORED_AT_ONCE, end - at)) for column in columns]))
    joined = pa.concat_arrays(found)
    return joined if sorted_already else joined.take(pa.array(np.argsort(order)))


FULL_SCORE = "struct<has_model:boolean,label:string,probability:double>"
_FULL_SCORE = pa.struct([("has_model", pa.bool_()), ("label", pa.string()), ("probability", pa.float64())])


class FullModel:
    """A model on the combined text of a ticket and codes for its sender, service and category."""

    def __init__(self, vocabulary: pd.DataFrame, encoders: pd.DataFrame, weights: pd.DataFrame, classes: pd.DataFrame):
        one = {"fold": config.FINAL_FOLD}
        text = weights["field"] == "text"
        self.text = GroupModel(vocabulary.assign(field="text"), weights[text].assign(**one), classes.assign(**one, platt_a=None, platt_b=None))
        self.codes = {field: dict(zip(own["value"], own["code"])) for field, own in encoders.groupby("field")}
        place = {label: n for n, label in enumerate(self.text.labels)}
        self.weights = {field: np.zeros(len(place)) for field in CODED_FIELDS}
        for row in weights[~text].itertuples():
            self.weights[row.field][place[row.label]] = row.weight

    def score(self, words: pa.ListArray, values: dict[str, list[str | None]], n: int) -> pa.Array:
        """The label of the highest margin (ties to the smaller one) and its probability, for ``n`` tickets."""
        margins = self.text.margins({"text": words}, n)
        for field, own in values.items():
            codes, spare = self.codes.get(field, {}), OTHER_SENDER if field == "sender" else UNKNOWN_CONTEXT
            found = np.array([codes.get("" if value is None and field == "sender" else value, codes.get(spare, 0)) for value in own], np.float64)
            margins += found[:, None] * self.weights[field]
        best = margins.argmax(1)
        chance = 1 / np.exp(margins - margins.max(1, keepdims=True)).sum(1)
        return pa.StructArray.from_arrays([pa.array(np.ones(n, bool)), pa.array([self.text.labels[i] for i in best], pa.string()), pa.array(chance)], fields=list(_FULL_SCORE))


def full_scorer(tables: Mapping[str, DataFrame]) -> Callable[..., Column]:
    """A function from group, sender, service and category columns to a ticket's score by the group's full model.

    ``tables`` are full_vocabulary, full_encoders, full_weights and full_classes. The tickets need a column ``text_terms``.
    """
    frames = {}
    for name, table in tables.items():
        frames[name] = table.dropDuplicates().limit(MAX_WEIGHTS + 1).toPandas()
        if len(frames[name]) > MAX_WEIGHTS:
            raise ValueError(f"{name} has over {MAX_WEIGHTS} rows, too many to send to all tasks")
    order = ("full_vocabulary", "full_encoders", "full_weights", "full_classes")
    parts = [dict(list(frames[name].groupby("model_group"))) for name in order]
    models = {group: FullModel(*[part.get(group, frames[name][:0]) for part, name in zip(parts, order)]) for group in parts[-1]}
    spark = tables["full_classes"].sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(models)

    def score(groups: pa.Array, terms: pa.Array, *coded: pa.Array) -> pa.Array:
        def of_group(group: str | None, words: pa.Array, *values: pa.Array) -> pa.Array:
            model = shared.value.get(group)
            if model is None:
                return pa.array([{"has_model": False}] * len(words), _FULL_SCORE)
            return model.score(words, {field: own.to_pylist() for field, own in zip(CODED_FIELDS, values)}, len(words))

        return _by_group(groups, [terms, *coded], _FULL_SCORE, of_group)

    udf = F.arrow_udf(score, FULL_SCORE).asNondeterministic()
    return lambda group, sender, service, category: udf(group, F.col("text_terms"), sender, service, category)
