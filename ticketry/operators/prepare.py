"""Preparation of training sets: label requirements, decision drops, noise and support filters.

All rules decide about whole (category, subcategory) pairs. One pass over the label columns counts the tickets of each
pair, the rules run on that small table, and the tickets are then filtered by a join with it. The same table holds
what a reviewer wants to know: rows lost at each step, rare categories, subcategories under the floor.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketry import config
from ticketry.functions.text import combine_text, trim_ws
from ticketry.operators.decisions import categories_tagged, pairs_tagged

PREPARED_COLUMNS = (
    "row_id", "opened_at", "subject", "symptom", "sender", "service", "category", "subcategory", "text",
)

PAIR = ("category", "subcategory")

# Rules that drop tickets.
RULE_LABELS = "require_labels"
RULE_TRASHBIN = "trashbin"
RULE_NOISE = "noise_label"
RULE_RARE = "rare_category"
RULE_DEFAULT = "default_pair"
RULE_FLAT = "flat"
RULE_FLOOR = "floor"
RULE_GROUP = "group_skipped"

# Steps of each preparation after loading, in order, and their rules.
LABELLED_STEPS = {"require_labels": RULE_LABELS}
SERVICE_STEPS = {**LABELLED_STEPS, "drop_noise": RULE_NOISE}
CATEGORY_STEPS = {**LABELLED_STEPS, "drop_trashbin": RULE_TRASHBIN, "drop_noise": RULE_NOISE, "drop_rare": RULE_RARE}
SUBCATEGORY_STEPS = {
    **LABELLED_STEPS, "drop_trashbin": RULE_TRASHBIN, "drop_default": RULE_DEFAULT, "drop_flat": RULE_FLAT,
    "support_floor": RULE_FLOOR, "trainable_groups": RULE_GROUP,
}


def drop_fields(df: DataFrame, columns: Sequence[str] = config.SIDE_COLUMNS) -> DataFrame:
    """Drop the listed columns; absent ones are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def labelled(df: DataFrame, labels: Sequence[str] = config.LABEL_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in labels:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_labels(df: DataFrame, labels: Sequence[str] = config.LABEL_COLUMNS) -> DataFrame:
    """Drop rows with a null label, then trim labels of Unicode white space."""
    out = df.where(labelled(df, labels))
    for c in labels:
        out = out.withColumn(c, trim_ws(F.col(c)))
    return out


def prepare_all(tickets: DataFrame, org_address: str = config.ORG_ADDRESS) -> DataFrame:
    """Labelled tickets with trimmed labels, text fields filled and the combined cleaned ``text``."""
    df = require_labels(drop_fields(tickets))
    return df.select(
        "row_id",
        "opened_at",
        F.coalesce("subject", F.lit("")).alias("subject"),
        F.coalesce("symptom", F.lit("")).alias("symptom"),
        "sender",
        "service",
        "category",
        "subcategory",
        combine_text(F.col("subject"), F.col("symptom"), org_address).alias("text"),
    )


def noise_label(columns: Sequence[str] = PAIR,
                words: Sequence[str] = config.NOISE_LABEL_WORDS) -> Column:
    """True when a label contains a noise word (case ignored); null labels never match."""
    pattern = "(?iu)" + "|".join(re.escape(w).replace("\\-", "-") for w in words)
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c).rlike(pattern), F.lit(False))
    return cond


def drop_noise_labels(df: DataFrame, columns: Sequence[str] = PAIR,
                      words: Sequence[str] = config.NOISE_LABEL_WORDS) -> DataFrame:
    return df.where(~noise_label(columns, words))


def min_class_rows(test_fraction: float = config.TEST_FRACTION) -> int:
    """Smallest class a stratified split can serve: max(2, ceil(1 / test_fraction))."""
    return max(2, math.ceil(1 / test_fraction))


# ---------------------------------------------------------------- rules on label pairs

def label_pairs(tickets: DataFrame) -> DataFrame:
    """(category, subcategory, rows): labelled tickets per trimmed pair, and one row of nulls for all other tickets.

    Every preparation rule decides about whole pairs, so this pass over the label columns is all it needs to see.
    """
    complete = labelled(tickets)
    keys = [F.when(complete, trim_ws(F.col(c))).alias(c) for c in PAIR]
    return tickets.select(*keys).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("rows"))


def _with_decisions(pairs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add ``category_tag`` and ``is_default`` to the pairs."""
    categories = resolved.where(F.col("category").isNotNull()).select("category", "category_tag").distinct()
    default = pairs_tagged(resolved, config.TAG_DEFAULT).distinct().withColumn("is_default", F.lit(True))
    return pairs.join(categories, "category", "left").join(default, list(PAIR), "left")


def service_rules(pairs: DataFrame) -> DataFrame:
    """Add ``rule``, the first rule of the service preparation that drops the pair; null if it stays."""
    return pairs.withColumn("rule", F.when(F.col("category").isNull(), RULE_LABELS).when(noise_label(), RULE_NOISE))


def category_rules(pairs: DataFrame, resolved: DataFrame, test_fraction: float = config.TEST_FRACTION) -> DataFrame:
    """Add ``rule``, the first rule of the category preparation that drops the pair; null if it stays.

    In order: a null label, a TRASHBIN category, a noise label, a category with too few rows left for a split.
    """
    early = (
        F.when(F.col("category").isNull(), RULE_LABELS)
        .when(F.col("category_tag") == config.TAG_TRASHBIN, RULE_TRASHBIN)
        .when(noise_label(), RULE_NOISE)
    )
    ruled = _with_decisions(pairs, resolved).withColumn("rule", early)
    left = F.sum(F.when(F.col("rule").isNull(), F.col("rows"))).over(Window.partitionBy("category"))
    return ruled.withColumn("left", left).select(
        *PAIR, "rows", F.coalesce("rule", F.when(F.col("left") < min_class_rows(test_fraction), RULE_RARE)).alias("rule"))


def subcategory_rules(pairs: DataFrame, resolved: DataFrame, floor: int = config.SUBCATEGORY_FLOOR) -> DataFrame:
    """Add ``category_tag`` and ``rule``, the first rule of the subcategory preparation that drops the pair.

    In order: a null label, a TRASHBIN category, a DEFAULT pair, a FLAT category, a subcategory under ``floor`` rows,
    a category left with fewer than two subcategories. The rule is null for pairs that stay.
    """
    early = (
        F.when(F.col("category").isNull(), RULE_LABELS)
        .when(F.col("category_tag") == config.TAG_TRASHBIN, RULE_TRASHBIN)
        .when(F.col("is_default"), RULE_DEFAULT)
        .when(F.col("category_tag") == config.TAG_FLAT, RULE_FLAT)
        .when(F.col("rows") < floor, RULE_FLOOR)
    )
    ruled = _with_decisions(pairs, resolved).withColumn("rule", early)
    classes = F.count(F.when(F.col("rule").isNull(), 1)).over(Window.partitionBy("category"))
    return ruled.withColumn("classes", classes).select(
        *PAIR, "rows", "category_tag", F.coalesce("rule", F.when(F.col("classes") < 2, RULE_GROUP)).alias("rule"))


def keep_pairs(prepared: DataFrame, rules: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The rows of ``prepare_all`` whose pair no rule drops; pairs dropped by the rules in ``also`` stay too.

    ``rules`` should be a stored table: Spark then knows its size in bytes and sends it to all tasks if it is small,
    so that no ticket text is shuffled by category.
    """
    kept = rules.where(F.col("rule").isNull() | F.col("rule").isin(*also)).select(*PAIR)
    return prepared.join(kept, list(PAIR), "left_semi").select(*prepared.columns)


# ---------------------------------------------------------------- records of a preparation

def rare_categories(rules: DataFrame) -> DataFrame:
    """Categories that ``category_rules`` drops for having too few rows, with the rows they had left."""
    return rules.where(F.col("rule") == RULE_RARE).groupBy("category").agg(F.sum("rows").alias("rows"))


def support_floor(rules: DataFrame) -> DataFrame:
    """Support per (category, subcategory) after the decision drops, and whether it meets the floor."""
    return rules.where(F.col("rule").isNull() | F.col("rule").isin(RULE_FLOOR, RULE_GROUP)).select(
        *PAIR, F.col("rows").alias("support"), (~F.col("rule").eqNullSafe(RULE_FLOOR)).alias("kept"))


def excluded_labels(rules: DataFrame) -> DataFrame:
    """Per category, the sorted subcategories removed by the floor."""
    return support_floor(rules).groupBy("category").agg(
        F.array_sort(F.collect_list(F.when(~F.col("kept"), F.col("subcategory")))).alias("excluded_labels")
    )


def trainable_groups(rules: DataFrame) -> DataFrame:
    """Status per category: 'flat', 'trained' (2+ subcategories at the floor) or 'skipped'.

    Categories of which the TRASHBIN and DEFAULT decisions leave no row are left out, unless they are FLAT.
    """
    is_flat = F.col("category_tag").eqNullSafe(config.TAG_FLAT)
    supported = F.col("rule").isNull() | (F.col("rule") == RULE_GROUP)
    decided = F.col("rule").isin(RULE_TRASHBIN, RULE_DEFAULT) & ~is_flat
    return (
        rules.where(F.col("category").isNotNull() & ~F.coalesce(decided, F.lit(False)))
        .groupBy("category")
        .agg(F.bool_or(is_flat).alias("flat"), F.count_if(supported).alias("classes_left"))
        .select("category", "classes_left", F.when(F.col("flat"), "flat").when(F.col("classes_left") >= 2, "trained")
                .otherwise("skipped").alias("status"))
    )


def row_ledger(rules: DataFrame, steps: Mapping[str, str]) -> DataFrame:
    """Rows left and removed after each step; ``steps`` maps the steps' names to their rules, in order."""
    removed = [F.sum(F.when(F.col("rule") == rule, F.col("rows")).otherwise(0)) for rule in steps.values()]
    counts = rules.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("load"),
                       *[F.coalesce(c, F.lit(0)).alias(step) for step, c in zip(steps, removed)])
    rows = [F.struct(F.lit(1).alias("step_no"), F.lit("load").alias("step"), F.col("load").alias("rows_left"),
                     F.lit(0).cast("long").alias("rows_removed"))]
    left = F.col("load")
    for number, step in enumerate(steps, start=2):
        left = left - F.col(step)
        rows.append(F.struct(F.lit(number).alias("step_no"), F.lit(step).alias("step"), left.alias("rows_left"),
                             F.col(step).alias("rows_removed")))
    return counts.select(F.inline(F.array(*rows)))


def filter_attribution(rules: DataFrame) -> DataFrame:
    """Per trimmed category: raw rows, rows charged to each rule, and rows kept."""
    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    charged = [rows(F.col("rule").eqNullSafe(r)).alias(r) for r in SUBCATEGORY_STEPS.values() if r != RULE_LABELS]
    return rules.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.sum("rows").alias("raw"), *charged, rows(F.col("rule").isNull()).alias("remaining"))


def flat_rule_check(pairs: DataFrame, resolved: DataFrame) -> DataFrame:
    """For FLAT categories: rows per recorded subcategory and whether it equals the category."""
    return pairs.join(categories_tagged(resolved, config.TAG_FLAT), "category", "left_semi").select(
        *PAIR, "rows", (F.col("subcategory") == F.col("category")).alias("matches_rule"))


# Reference SQL (DuckDB, over ``tickets`` and ``label_decisions``) for the subcategory rules.
def _rules_sql(floor: int = config.SUBCATEGORY_FLOOR) -> str:
    from ticketry.operators.decisions import RESOLVED_TAGS_CTE, _WS

    def trim(c: str) -> str:
        return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"

    return f"""
{RESOLVED_TAGS_CTE},
t AS (
  SELECT row_id, {trim('service')} AS service, {trim('category')} AS category,
         {trim('subcategory')} AS subcategory
  FROM tickets WHERE service IS NOT NULL AND category IS NOT NULL AND subcategory IS NOT NULL),
r1 AS (
  SELECT t.*, CASE WHEN tc.category_tag = 'TRASHBIN' THEN 'trashbin'
                   WHEN dp.pair_tag = 'DEFAULT' THEN 'default_pair'
                   WHEN tc.category_tag = 'FLAT' THEN 'flat' END AS early
  FROM t LEFT JOIN cat tc ON t.category = tc.category
         LEFT JOIN pairs dp ON t.category = dp.category AND t.subcategory = dp.subcategory),
sup AS (SELECT category, subcategory, count(*) AS support FROM r1 WHERE early IS NULL GROUP BY ALL),
cls AS (SELECT category, count(*) AS classes FROM sup WHERE support >= {floor} GROUP BY ALL),
r AS (
  SELECT r1.*, CASE WHEN early IS NOT NULL THEN early
                    WHEN coalesce(sup.support, 0) < {floor} THEN 'floor'
                    WHEN coalesce(cls.classes, 0) < 2 THEN 'group_skipped' END AS rule
  FROM r1 LEFT JOIN sup USING (category, subcategory) LEFT JOIN cls USING (category))
"""


SUPPORT_FLOOR_SQL = f"""
WITH {_rules_sql()}
SELECT category, subcategory, count(*) AS support, count(*) >= {config.SUBCATEGORY_FLOOR} AS kept
FROM r1 WHERE early IS NULL GROUP BY category, subcategory
"""

FILTER_ATTRIBUTION_SQL = f"""
WITH {_rules_sql()}
SELECT category, count(*) AS raw,
       count(*) FILTER (WHERE rule = 'trashbin') AS trashbin,
       count(*) FILTER (WHERE rule = 'default_pair') AS default_pair,
       count(*) FILTER (WHERE rule = 'flat') AS flat,
       count(*) FILTER (WHERE rule = 'floor') AS floor,
       count(*) FILTER (WHERE rule = 'group_skipped') AS group_skipped,
       count(*) FILTER (WHERE rule IS NULL) AS remaining
FROM r GROUP BY category
"""

ROW_LEDGER_SQL = f"""
WITH {_rules_sql()},
c AS (
  SELECT (SELECT count(*) FROM tickets) AS n,
         (SELECT count(*) FROM tickets) - (SELECT count(*) FROM t) AS labels,
         count(*) FILTER (WHERE rule = 'trashbin') AS trashbin,
         count(*) FILTER (WHERE rule = 'default_pair') AS default_pair,
         count(*) FILTER (WHERE rule = 'flat') AS flat,
         count(*) FILTER (WHERE rule = 'floor') AS floor,
         count(*) FILTER (WHERE rule = 'group_skipped') AS grp
  FROM r)
SELECT * FROM (
  SELECT 1 AS step_no, 'load' AS step, n AS rows_left, 0 AS rows_removed FROM c
  UNION ALL SELECT 2, 'require_labels', n - labels, labels FROM c
  UNION ALL SELECT 3, 'drop_trashbin', n - labels - trashbin, trashbin FROM c
  UNION ALL SELECT 4, 'drop_default', n - labels - trashbin - default_pair, default_pair FROM c
  UNION ALL SELECT 5, 'drop_flat', n - labels - trashbin - default_pair - flat, flat FROM c
  UNION ALL SELECT 6, 'support_floor', n - labels - trashbin - default_pair - flat - floor, floor FROM c
  UNION ALL SELECT 7, 'trainable_groups', n - labels - trashbin - default_pair - flat - floor - grp, grp FROM c)
"""

TRAINABLE_GROUPS_SQL = f"""
WITH {_rules_sql()},
flat AS (SELECT category FROM cat WHERE category_tag = 'FLAT'),
present AS (
  SELECT DISTINCT category FROM r1 WHERE early IS NULL OR early = 'flat'
  UNION SELECT DISTINCT t.category FROM t JOIN flat USING (category))
SELECT p.category,
       CASE WHEN f.category IS NOT NULL THEN 0 ELSE coalesce(cls.classes, 0) END AS classes_left,
       CASE WHEN f.category IS NOT NULL THEN 'flat'
            WHEN coalesce(cls.classes, 0) >= 2 THEN 'trained' ELSE 'skipped' END AS status
FROM present p LEFT JOIN flat f USING (category) LEFT JOIN cls USING (category)
"""

FLAT_RULE_CHECK_SQL = f"""
WITH {_rules_sql()}
SELECT t.category, t.subcategory, count(*) AS rows, t.subcategory = t.category AS matches_rule
FROM t JOIN cat c ON t.category = c.category AND c.category_tag = 'FLAT'
GROUP BY t.category, t.subcategory
"""
