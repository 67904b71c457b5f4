"""Resolution of the reviewer's decision file into pair and category tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketry import config


def resolve_tags(decisions: DataFrame) -> DataFrame:
    """One row per distinct (category, subcategory) as written, with pair_tag and category_tag.

    pair_tag is the tag of the pair's last line. A pair resolved to TRASHBIN or FLAT tags its
    whole category; among several, the pair whose first line comes latest wins. Null keys are
    kept as values (they never match a labelled ticket).
    """
    pairs = decisions.groupBy("category", "subcategory").agg(
        F.max(F.struct("line_no", "tag")).getField("tag").alias("pair_tag"),
        F.min("line_no").alias("first_line"),
    )
    marking = F.when(
        F.col("pair_tag").isin(config.TAG_TRASHBIN, config.TAG_FLAT), F.struct("first_line", "pair_tag")
    )
    per_category = pairs.groupBy(F.col("category").alias("__cat")).agg(
        F.max(marking).getField("pair_tag").alias("category_tag"))
    return (
        pairs.join(per_category, F.col("category").eqNullSafe(F.col("__cat")), "left")
        .select("category", "subcategory", "pair_tag", "category_tag")
    )


def categories_tagged(resolved: DataFrame, tag: str) -> DataFrame:
    """Distinct non-null categories whose category_tag is ``tag``."""
    return resolved.where((F.col("category_tag") == tag) & F.col("category").isNotNull()).select("category").distinct()


def pairs_tagged(resolved: DataFrame, tag: str) -> DataFrame:
    """Non-null (category, subcategory) pairs whose pair_tag is ``tag``."""
    return resolved.where(
        (F.col("pair_tag") == tag) & F.col("category").isNotNull() & F.col("subcategory").isNotNull()
    ).select("category", "subcategory")


# Reference SQL (DuckDB, over ``label_decisions``): normalized decisions and resolved tags.
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]"

LOAD_LABEL_DECISIONS_SQL = f"""
SELECT line_no, category, subcategory, CAST(count AS BIGINT) AS count,
       nullif(upper(regexp_replace(tag, '^{_WS}+|{_WS}+$', '', 'g')), '') AS tag
FROM label_decisions
"""

RESOLVED_TAGS_CTE = f"""
d AS ({LOAD_LABEL_DECISIONS_SQL}),
ranked AS (
  SELECT category, subcategory, tag,
         row_number() OVER (PARTITION BY category, subcategory ORDER BY line_no DESC) AS rn,
         min(line_no) OVER (PARTITION BY category, subcategory) AS first_line
  FROM d),
pairs AS (SELECT category, subcategory, tag AS pair_tag, first_line FROM ranked WHERE rn = 1),
cat AS (
  SELECT category, pair_tag AS category_tag FROM (
    SELECT category, pair_tag, row_number() OVER (PARTITION BY category ORDER BY first_line DESC) AS rn
    FROM pairs WHERE pair_tag IN ('TRASHBIN', 'FLAT')) WHERE rn = 1)
"""

RESOLVE_TAGS_SQL = f"""
WITH {RESOLVED_TAGS_CTE}
SELECT p.category, p.subcategory, p.pair_tag, c.category_tag
FROM pairs p LEFT JOIN cat c ON p.category IS NOT DISTINCT FROM c.category
"""
