"""Classification metrics from (truth, prediction) tables.

Everything derives from one aggregation: counts per (groups, truth, prediction). Those cells are
small (labels squared at most), so the per-label and averaged metrics are cheap afterwards.
Macro F1 averages over the union of true and predicted labels; a zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_counts(pairs: DataFrame, truth: str = "truth", pred: str = "pred",
                     groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., true_label, predicted_label, count) over all rows."""
    return pairs.groupBy(*groups, F.col(truth).alias("true_label"), F.col(pred).alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("count"))


def _div0(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))


def per_label(cells: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., label, tp, support, predicted, precision, recall, f1) from confusion cells."""
    g = list(groups)
    contrib = cells.select(*g, F.explode(F.array(
        F.struct(F.col("true_label").alias("label"), F.col("count").alias("support"),
                 F.when(F.col("true_label") == F.col("predicted_label"), F.col("count")).otherwise(0).alias("tp"),
                 F.lit(0).cast("long").alias("predicted")),
        F.struct(F.col("predicted_label").alias("label"), F.lit(0).cast("long").alias("support"),
                 F.lit(0).cast("long").alias("tp"), F.col("count").alias("predicted")),
    )).alias("c")).select(*g, "c.*")
    stats = contrib.groupBy(*g, "label").agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("support"), F.sum("predicted").alias("predicted"))
    return stats.select(
        *g, "label", "tp", "support", "predicted",
        _div0(F.col("tp"), F.col("predicted")).alias("precision"),
        _div0(F.col("tp"), F.col("support")).alias("recall"),
        _div0(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"),
    )


def metrics(pairs: DataFrame, truth: str = "truth", pred: str = "pred", groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., rows, accuracy, macro_f1, weighted_f1)."""
    labels = per_label(confusion_counts(pairs, truth, pred, groups), groups)
    return labels.groupBy(*groups).agg(
        F.sum("support").cast("long").alias("rows"),
        _div0(F.sum("tp"), F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        _div0(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"),
    )


def cascade_levels(scored: DataFrame) -> DataFrame:
    """(level, rows, answered, accuracy, macro_f1) for scored tickets with ``true_service``, ``true_category`` and ``true_subcategory``.

    The last level, ``full_path``, asks for all three; an abstained ticket is wrong there and for the subcategory.
    """
    levels = ("service", "category", "subcategory")
    right = ~F.col("abstained")
    for level in levels:
        right &= F.col(level) == F.col(f"true_{level}")
    totals = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("abstained")).alias("answered"), F.avg(right.cast("double")).alias("accuracy"))
    rows = [metrics(scored, f"true_{level}", level).join(F.broadcast(totals.select("answered"))).select(
        F.lit(level).alias("level"), "rows", F.col("answered" if level == "subcategory" else "rows").alias("answered"), "accuracy", "macro_f1") for level in levels]
    rows.append(totals.select(F.lit("full_path").alias("level"), "rows", "answered", "accuracy", F.lit(None).cast("double").alias("macro_f1")))
    return reduce(DataFrame.unionByName, rows)


def classification_report(pairs: DataFrame, truth: str = "truth", pred: str = "pred") -> DataFrame:
    """Per label precision, recall, f1 and support, plus 'macro avg' and 'weighted avg' rows."""
    labels = per_label(confusion_counts(pairs, truth, pred))
    rows = labels.select("label", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))
    avgs = labels.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _div0(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        _div0(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        _div0(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
        F.sum("support").cast("long").alias("n"),
    )
    summary = avgs.select(F.explode(F.array(
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("n").alias("support")),
    )).alias("s")).select("s.*")
    return rows.unionByName(summary)


def confusion_matrix(pairs: DataFrame, truth: str = "truth", pred: str = "pred") -> DataFrame:
    """Non-zero (true_label, predicted_label, count), predictions limited to labels in the truth."""
    cells = confusion_counts(pairs, truth, pred)
    true_labels = cells.select(F.col("true_label").alias("predicted_label")).distinct()
    return cells.join(true_labels, "predicted_label", "left_semi").select("true_label", "predicted_label", "count")


def class_scorecard(report: DataFrame) -> DataFrame:
    """Labels per F1 tier; tier 4 (F1 = 0) is also counted in tier 3."""
    labels = report.where(~F.col("label").isin("macro avg", "weighted avg"))
    counts = labels.agg(
        F.count_if(F.col("f1") >= 0.8).alias("t1"),
        F.count_if((F.col("f1") >= 0.5) & (F.col("f1") < 0.8)).alias("t2"),
        F.count_if(F.col("f1") < 0.5).alias("t3"),
        F.count_if(F.col("f1") == 0).alias("t4"),
    )
    tiers = [("f1 >= 0.80", 1, "t1"), ("0.50 <= f1 < 0.80", 2, "t2"), ("f1 < 0.50", 3, "t3"), ("f1 = 0", 4, "t4")]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("tier"), F.lit(order).alias("tier_order"), F.col(c).cast("long").alias("classes"))
        for name, order, c in tiers])).alias("s")).select("s.*")


CONFIDENCE_BINS = ((0.0, 0.4, "<0.40 (abstain)"), (0.4, 0.6, "0.40–0.60"), (0.6, 0.8, "0.60–0.80"),
                   (0.8, 0.9, "0.80–0.90"), (0.9, 1.01, "≥0.90"))


def calibration_table(rows: DataFrame, decimals: int = 3) -> DataFrame:
    """Answered rows binned by confidence (closed on the left): n, accuracy, mean confidence."""
    answered = rows.where(~F.col("abstained"))
    order = F.lit(None).cast("int")
    name = F.lit(None).cast("string")
    for i, (lo, hi, label) in reversed(list(enumerate(CONFIDENCE_BINS, start=1))):
        inside = (F.col("confidence") >= lo) & (F.col("confidence") < hi)
        order = F.when(inside, F.lit(i)).otherwise(order)
        name = F.when(inside, F.lit(label)).otherwise(name)
    return (answered.withColumn("bin_order", order).withColumn("bin", name).where(F.col("bin").isNotNull())
            .groupBy("bin", "bin_order").agg(
                F.count(F.lit(1)).alias("n"),
                F.round(F.avg(F.col("correct").cast("double")), decimals).alias("accuracy"),
                F.round(F.avg("confidence"), decimals).alias("avg_confidence")))


def confidence_by_label(rows: DataFrame) -> DataFrame:
    """Per true label: answered support, accuracy, confidence when right and wrong, abstain rate."""
    answered = ~F.col("abstained")
    stats = rows.groupBy("true_subcat").agg(
        F.count_if(answered).alias("support"),
        F.avg(F.when(answered, F.col("correct").cast("double"))).alias("accuracy"),
        F.avg(F.when(answered & F.col("correct"), F.col("confidence"))).alias("conf_correct"),
        F.avg(F.when(answered & ~F.col("correct"), F.col("confidence"))).alias("conf_wrong"),
        F.avg(F.col("abstained").cast("double")).alias("abstain_rate"),
    )
    return stats.where(F.col("support") > 0)


def coverage_summary(rows: DataFrame) -> DataFrame:
    """Total, abstained, coverage, answered accuracy and confidence, in-model accuracy."""
    answered = ~F.col("abstained")
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("abstained").alias("abstained"),
        F.try_divide(F.count_if(answered).cast("double"), F.count(F.lit(1))).alias("coverage"),
        F.avg(F.when(answered, F.col("correct").cast("double"))).alias("answered_accuracy"),
        F.avg(F.when(answered, F.col("confidence"))).alias("mean_confidence"),
        F.avg(F.when(answered & F.col("in_model"), F.col("correct").cast("double"))).alias("in_model_accuracy"),
    )


def variant_summary(rows: DataFrame, variant: str) -> DataFrame:
    """rows, abstained, abstain_rate, answered_accuracy, mean_confidence for one model variant."""
    answered = ~F.col("abstained")
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("abstained").alias("abstained"),
        F.try_divide(F.count_if("abstained").cast("double"), F.count(F.lit(1))).alias("abstain_rate"),
        F.avg(F.when(answered, F.col("correct").cast("double"))).alias("answered_accuracy"),
        F.avg(F.when(answered, F.col("confidence"))).alias("mean_confidence"),
    ).select(F.lit(variant).alias("variant"), "*")

