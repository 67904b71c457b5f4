"""Scoring with stored linear models: margins, argmax labels and calibrated probabilities.

A label's margin is its intercept plus the sum of feature value x weight. In a calibration fold
a label's probability is 1 / (1 + exp(a * margin + b)) divided by the fold's sum over labels;
the model's probability is the mean over the calibration folds.

Plan: term counts are hash-partitioned by row id once. Joining them with the (size-checked,
broadcast) vocabulary and weights keeps that partitioning, so the per-field norms, the dot
products and the per-row packing need no further exchange. Each row then carries one map of
dot products; margins and probabilities are computed per row from the small packed class table
with higher-order functions, so rows without any known term still score from intercepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketry import config
from ticketry.session import broadcast_if_small
from ticketry.sources.models import ModelSet


def stage_models(models: ModelSet, stage: str) -> ModelSet:
    """Tables of one stage, projected to what scoring needs."""
    s = models.stage(stage)
    return ModelSet(
        s.vocabulary.select("model_group", "field", "term", "term_index", "idf"),
        s.weights.select("model_group", "fold", "label", "term_index", "weight"),
        s.classes.select("model_group", "fold", "label", "intercept", "platt_a", "platt_b"),
        s.groups.select("model_group", "status", "excluded_labels", "holdout_macro_f1"),
    )


def term_values(counts: DataFrame, vocab: DataFrame, id_col: str = "row_id") -> DataFrame:
    """(id, model_group, term_index, value) from (id, model_group, field, term, count).

    Value is (1 + ln count) * idf over the L2 norm of the row's known terms in that field.
    ``counts`` should already be hash-partitioned by ``id_col``.
    """
    joined = counts.join(broadcast_if_small(vocab), ["model_group", "field", "term"])
    raw = (F.lit(1.0) + F.log(F.col("count"))) * F.col("idf")
    w = Window.partitionBy(id_col, "model_group", "field")
    return joined.withColumn("__raw", raw).select(
        id_col, "model_group", "term_index",
        (F.col("__raw") / F.sqrt(F.sum(F.col("__raw") * F.col("__raw")).over(w))).alias("value"),
    )


def packed_dots(values: DataFrame, weights: DataFrame, id_col: str = "row_id") -> DataFrame:
    """(id, dots): a map from 'fold:label' to the row's sum of value x weight."""
    joined = values.join(broadcast_if_small(weights), ["model_group", "term_index"])
    per_label = joined.groupBy(id_col, "model_group", "fold", "label").agg(
        F.sum(F.col("value") * F.col("weight")).alias("dot"))
    key = F.concat(F.col("fold").cast("string"), F.lit(":"), F.col("label"))
    return per_label.groupBy(id_col, "model_group").agg(
        F.map_from_entries(F.collect_list(F.struct(key, F.col("dot")))).alias("dots"))


def packed_classes(classes: DataFrame) -> DataFrame:
    """(model_group, classes): every (fold, label) of a group with its intercept and sigmoid."""
    return classes.groupBy("model_group").agg(
        F.array_sort(F.collect_list(F.struct("fold", "label", "intercept", "platt_a", "platt_b"))).alias("classes"))


def _margin(c: Column, dots: Column) -> Column:
    key = F.concat(c["fold"].cast("string"), F.lit(":"), c["label"])
    return c["intercept"] + F.coalesce(F.element_at(dots, key), F.lit(0.0))


def best_of(items: Column, value: str) -> Column:
    """The element with the highest ``value``, ties to the smaller label; null if empty."""
    def better(acc: Column, x: Column) -> Column:
        xv, av = x[value], acc[value]
        return F.when(acc.isNull() | (xv > av) | ((xv == av) & (x["label"] < acc["label"])), x).otherwise(acc)
    return F.aggregate(items, F.lit(None).cast(items_type(value)), better)


def items_type(value: str) -> str:
    return f"struct<label:string,{value}:double>"


def score_rows(rows: DataFrame, values: DataFrame, models: ModelSet, id_col: str = "row_id") -> DataFrame:
    """Score ``rows`` (id, model_group, ...) with one stage's models.

    Adds: ``has_model`` (fold -1 classes exist for the group), ``margins`` (fold -1 labels and
    margins), ``label`` and ``margin`` (highest margin, ties to the smaller label),
    ``probabilities`` (calibrated, mean over folds; empty without calibration folds).
    ``rows`` and ``values`` should be hash-partitioned by ``id_col``.
    """
    dots = packed_dots(values, models.weights, id_col)
    cls = broadcast_if_small(packed_classes(models.classes))
    df = rows.join(dots, [id_col, "model_group"], "left").join(cls, "model_group", "left")
    df = df.withColumn("__dots", F.coalesce(F.col("dots"), F.create_map().cast("map<string,double>"))).drop("dots")
    df = df.withColumn("__cls", F.coalesce(F.col("classes"), F.array().cast(
        "array<struct<fold:int,label:string,intercept:double,platt_a:double,platt_b:double>>"))).drop("classes")
    final = F.filter(F.col("__cls"), lambda c: c["fold"] == config.FINAL_FOLD)
    df = df.withColumn("margins", F.transform(final, lambda c: F.struct(
        c["label"].alias("label"), _margin(c, F.col("__dots")).alias("margin"))))
    cal = F.filter(F.col("__cls"), lambda c: c["fold"] >= 0)
    df = df.withColumn("__sig", F.transform(cal, lambda c: F.struct(
        c["fold"].alias("fold"), c["label"].alias("label"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(c["platt_a"] * _margin(c, F.col("__dots")) + c["platt_b"]))).alias("p"))))
    df = df.withColumn("__folds", F.array_distinct(F.transform(F.col("__sig"), lambda s: s["fold"])))
    df = df.withColumn("__fold_sums", F.map_from_arrays(F.col("__folds"), F.transform(
        F.col("__folds"), lambda f: F.aggregate(F.filter(F.col("__sig"), lambda s: s["fold"] == f),
                                                F.lit(0.0), lambda a, s: a + s["p"]))))
    # Each (fold, label) probability is normalized within its fold, then sorted by label so
    # each label's values form one run; a label's probability is its run's sum over the number
    # of folds (a fold without the label contributes 0). Linear in the number of entries.
    df = df.withColumn("__q", F.sort_array(F.transform(F.col("__sig"), lambda s: F.struct(
        s["label"].alias("label"), s["fold"].alias("fold"),
        F.coalesce(F.try_divide(s["p"], F.element_at(F.col("__fold_sums"), s["fold"])), F.lit(0.0)).alias("q")))))
    nq = F.size(F.col("__q"))
    idx = F.when(nq > 0, F.sequence(F.lit(0), nq - 1)).otherwise(F.array().cast("array<int>"))
    df = df.withColumn("__runs", F.filter(idx, lambda i: (i == 0) | (
        F.get(F.col("__q"), i)["label"] != F.get(F.col("__q"), i - 1)["label"])))
    df = df.withColumn("probabilities", F.transform(F.col("__runs"), lambda st, j: F.struct(
        F.get(F.col("__q"), st)["label"].alias("label"),
        (F.aggregate(F.slice(F.col("__q"), st + 1, F.coalesce(F.get(F.col("__runs"), j + 1), nq) - st),
                     F.lit(0.0), lambda a, x: a + x["q"]) / F.size(F.col("__folds"))).alias("probability"))))
    best = best_of(F.col("margins"), "margin")
    return df.withColumn("has_model", F.size(F.col("margins")) > 0).withColumn(
        "label", best["label"]).withColumn("margin", best["margin"]).drop(
        "__dots", "__cls", "__sig", "__folds", "__fold_sums", "__q", "__runs")


def probability_of(probabilities: Column, label: Column) -> Column:
    """The probability of ``label`` in a probabilities array, 0 when absent."""
    return F.coalesce(
        F.aggregate(F.filter(probabilities, lambda p: p["label"] == label), F.lit(None).cast("double"),
                    lambda a, p: F.coalesce(a, F.lit(0.0)) + p["probability"]),
        F.lit(0.0))


def top_probability(probabilities: Column) -> Column:
    """struct(label, probability) with the highest probability, ties to the smaller label."""
    return best_of(probabilities, "probability")
