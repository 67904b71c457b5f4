"""Seeded, exact and partition-independent stratified splits and folds.

Rows of a label are ordered by the MD5 of '<seed>:<row_id>' (ties by row id). The test quota of
each label comes from integer arithmetic on the label counts (largest remainder), so results do
not depend on partitioning or floating point.

Scale: one label may hold most rows, so ranking a whole label in one window would serialize. Rows are bucketed by the
first hex digits of their key (an ordered range of the key space), and bucket counts tell in which bucket a label's
quota ends. Only the rows of that bucket are ranked, to find the label's last test row. All of this reads ids and labels
alone; the rows themselves are then split by comparing each key with the last one of its label.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketry import config
from ticketry.functions.order import seeded_key
from ticketry.session import materialize

KEY_PREFIX = 3  # 16**3 = 4096 ordered buckets per label


def _fraction(p: float | Fraction) -> Fraction:
    """``p`` as an exact fraction; parts finer than a billionth are rounded."""
    return Fraction(str(p)).limit_denominator(1_000_000_000)


def _whole(product: Column, divisor: Column) -> Column:
    """The whole part of product / divisor, as a long."""
    return F.call_function("div", product, divisor)


def floor_share(n: Column, p: float | Fraction) -> Column:
    """floor(p * n) in exact integer arithmetic."""
    f = _fraction(p)
    # n is divided before it is multiplied, so that large tables do not overflow.
    parts = F.lit(f.denominator).cast("long")
    return _whole(n, parts) * f.numerator + _whole(F.pmod(n, parts) * f.numerator, parts)


def ceil_share(n: Column, p: float) -> Column:
    """ceil(p * n) in exact integer arithmetic."""
    return n - floor_share(n, 1 - _fraction(p))


def _keyed(df: DataFrame, id_col: str, seed: int, prefix: int) -> DataFrame:
    key = seeded_key(F.col(id_col), seed)
    return df.withColumn("__key", key).withColumn("__bucket", F.substring("__key", 1, prefix))


def split_quotas(counts: DataFrame, groups: Sequence[str], label: str,
                test_fraction: float = config.TEST_FRACTION) -> DataFrame:
    """Per (groups, label): test quota. n_test = ceil(p * n) shared by largest remainder.

    ``counts`` has (groups..., label, n_label); it is small (one row per label).
    """
    g = list(groups)
    wg = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(1))
    df = counts.withColumn("__n", F.sum("n_label").over(wg))
    df = df.withColumn("__n_test", ceil_share(F.col("__n"), test_fraction))
    # The product of two row counts can exceed a long.
    product = F.col("__n_test").cast("decimal(19,0)") * F.col("n_label").cast("decimal(19,0)")
    df = df.withColumn("__base", _whole(product, F.col("__n"))).withColumn("__rem", F.pmod(product, F.col("__n")))
    df = df.withColumn("__extra", F.col("__n_test") - F.sum("__base").over(wg))
    ranked = df.withColumn(
        "__rank", F.row_number().over(wg.orderBy(F.desc("__rem"), F.asc(label)))
    )
    quota = F.col("__base") + F.when(F.col("__rank") <= F.col("__extra"), 1).otherwise(0)
    return ranked.select(*g, label, "n_label", quota.cast("long").alias("quota"))


def _bucket_offsets(narrow: DataFrame, groups: Sequence[str], label: str) -> DataFrame:
    buckets = narrow.groupBy(*groups, label, "__bucket").agg(F.count(F.lit(1)).alias("__cnt"))
    w = Window.partitionBy(*groups, label).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    return buckets.withColumn("__offset", F.coalesce(F.sum("__cnt").over(w), F.lit(0)).cast("long"))


def assign_split(df: DataFrame, label: str, id_col: str = "row_id", groups: Sequence[str] = (),
                 seed: int = config.SEED, test_fraction: float = config.TEST_FRACTION,
                 eligible: Column | None = None, prefix: int = KEY_PREFIX) -> DataFrame:
    """Add boolean ``is_test`` to ``df``: a stratified split of each (groups, label).

    Rows where ``eligible`` is false (it must be constant within a (groups, label)) take no
    part in the counts and are never test rows. Neither are rows without a label. Copies of one id stay together.
    """
    g, spark = list(groups), df.sparkSession
    narrow = _keyed((df if eligible is None else df.where(eligible)).select(*g, label, id_col), id_col, seed, prefix)
    buckets = _bucket_offsets(narrow, g, label)
    quotas = split_quotas(buckets.groupBy(*g, label).agg(F.sum("__cnt").alias("n_label")), g, label, test_fraction)
    holds_end = (F.col("__offset") < F.col("quota")) & (F.col("__offset") + F.col("__cnt") >= F.col("quota"))
    # Stored tables have a known size: small ones are sent to all tasks, and the rows stay where they are.
    ends = materialize(buckets.join(quotas.select(*g, label, "quota"), [*g, label]).where(holds_end).drop("__cnt"), spark, "split-ends")
    position = F.col("__offset") + F.row_number().over(Window.partitionBy(*g, label, "__bucket").orderBy("__key", id_col))
    last = (
        narrow.join(ends, [*g, label, "__bucket"]).withColumn("__position", position)
        .where(F.col("__position") == F.col("quota"))
        .select(*g, label, F.struct("__key", id_col).alias("__last"))
    )
    is_test = F.struct(seeded_key(F.col(id_col), seed).alias("__key"), id_col) <= F.col("__last")
    return df.join(materialize(last, spark, "split-last"), [*g, label], "left").select(
        *df.columns, F.coalesce(is_test, F.lit(False)).alias("is_test"))


def stratified_split(df: DataFrame, label: str, id_col: str = "row_id", groups: Sequence[str] = (),
                     seed: int = config.SEED, test_fraction: float = config.TEST_FRACTION) -> DataFrame:
    """(groups..., row_id, label, is_test) for every row of ``df``."""
    narrow = df.select(*groups, id_col, label)
    return assign_split(narrow, label, id_col, groups, seed, test_fraction).select(
        *groups, id_col, F.col(label).alias("label"), "is_test")


def assign_folds(df: DataFrame, label: str, id_col: str = "row_id", groups: Sequence[str] = (),
                 seed: int = config.SEED, k: int = config.CALIBRATION_FOLDS,
                 prefix: int = KEY_PREFIX) -> DataFrame:
    """Add ``fold``: the i-th row of a label in key order gets (i - 1) mod k.

    k drops to 2 in a group where some label has fewer than 3 rows.
    """
    g = list(groups)
    keyed = _keyed(df, id_col, seed, prefix)
    buckets = _bucket_offsets(keyed.select(*g, label, "__bucket"), g, label)
    per_label = buckets.groupBy(*g, label).agg(F.sum("__cnt").alias("__n"))
    wg = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(1))
    kk = per_label.withColumn(
        "__k", F.when(F.min("__n").over(wg) >= k, F.lit(k)).otherwise(F.lit(2))
    ).select(*g, label, "__k")
    w = Window.partitionBy(*g, label, "__bucket").orderBy("__key", id_col)
    return (
        keyed.join(buckets.select(*g, label, "__bucket", "__offset"), [*g, label, "__bucket"])
        .join(kk, [*g, label])
        .withColumn("fold", F.pmod(F.col("__offset") + F.row_number().over(w) - 1, F.col("__k")).cast("int"))
        .drop("__key", "__bucket", "__offset", "__k")
    )


def stratified_folds(df: DataFrame, label: str, id_col: str = "row_id", groups: Sequence[str] = (),
                     seed: int = config.SEED, k: int = config.CALIBRATION_FOLDS) -> DataFrame:
    narrow = df.select(*groups, id_col, label)
    return assign_folds(narrow, label, id_col, groups, seed, k).select(
        *groups, id_col, F.col(label).alias("label"), "fold")


def split_with_singletons(df: DataFrame, group: str = "category", label: str = "subcategory",
                          id_col: str = "row_id", seed: int = config.SEED,
                          test_fraction: float = config.TEST_FRACTION) -> DataFrame:
    """Per-group split where one-row classes train and too-small groups become train-only.

    A group is train-only with under 2 splittable classes (2+ rows) or when
    max(1, floor(p * splittable rows)) is below their number. Adds ``is_test``, ``train_only``.
    """
    classes = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("__n_label"))
    per_group = classes.where(F.col("__n_label") >= 2).groupBy(group).agg(
        F.count(F.lit(1)).alias("__split_classes"), F.sum("__n_label").alias("__split_rows"))
    train_only = (
        (F.coalesce(F.col("__split_classes"), F.lit(0)) < 2)
        | (F.greatest(F.lit(1), floor_share(F.coalesce(F.col("__split_rows"), F.lit(0)), test_fraction))
           < F.col("__split_classes"))
    )
    info = classes.join(per_group, group, "left").select(
        group, label, "__n_label", train_only.alias("train_only"))
    marked = df.join(materialize(info, df.sparkSession, "split-classes"), [group, label])
    eligible = (~F.col("train_only")) & (F.col("__n_label") >= 2)
    return assign_split(marked, label, id_col, [group], seed, test_fraction, eligible=eligible).drop("__n_label")


# Reference SQL (DuckDB, over ``tickets`` and ``label_decisions``): the category split and folds.
def _category_set_sql() -> str:
    from ticketry.operators.prepare import _rules_sql
    return f"""{_rules_sql()},
cs0 AS (
  SELECT t.row_id, t.category FROM t LEFT JOIN cat c ON t.category = c.category AND c.category_tag = 'TRASHBIN'
  WHERE c.category IS NULL
    AND NOT coalesce(regexp_matches(t.category, 'cms|altro|other|z-other', 'i'), false)
    AND NOT coalesce(regexp_matches(t.subcategory, 'cms|altro|other|z-other', 'i'), false)),
cs AS (SELECT * FROM cs0 WHERE category IN (SELECT category FROM cs0 GROUP BY category HAVING count(*) >= 5)),
ordered AS (
  SELECT row_id, category AS label,
         row_number() OVER (PARTITION BY category ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS rk
  FROM cs)"""


STRATIFIED_SPLIT_SQL = f"""
WITH {_category_set_sql()},
counts AS (SELECT label, count(*) AS cnt FROM ordered GROUP BY label),
tot AS (SELECT sum(cnt) AS n, (sum(cnt) + 4) // 5 AS n_test FROM counts),
base AS (SELECT label, cnt, (n_test * cnt) // n AS q, (n_test * cnt) % n AS rem, n_test FROM counts, tot),
extra AS (SELECT label, q, row_number() OVER (ORDER BY rem DESC, label) AS rr,
                 any_value(n_test) OVER () - sum(q) OVER () AS ex FROM base),
quota AS (SELECT label, q + CASE WHEN rr <= ex THEN 1 ELSE 0 END AS quota FROM extra)
SELECT row_id, r.label, rk <= quota AS is_test FROM ordered r JOIN quota USING (label)
"""

STRATIFIED_FOLDS_SQL = f"""
WITH {_category_set_sql()},
k AS (SELECT CASE WHEN min(cnt) >= 3 THEN 3 ELSE 2 END AS k FROM (SELECT count(*) AS cnt FROM ordered GROUP BY label))
SELECT row_id, label, CAST((rk - 1) % k AS INTEGER) AS fold FROM ordered, k
"""
