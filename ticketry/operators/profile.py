"""Profiling of a raw export: nulls, label frequencies, imbalance, text statistics, associations.

Values are raw: not trimmed and case-sensitive. Each profile is one or two aggregations; wide
per-column profiles stack the columns into rows first so one shuffle serves all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketry import config
from ticketry.functions.text import word_count


def _stack(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (input row, column): (column_name, value as string)."""
    items = [F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns]
    return df.select(F.explode(F.array(*items)).alias("__s")).select("__s.*")


def _one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``."""
    return df.withColumn("__one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("__one", F.lit(1))), "__one").drop("__one")


def missing_values(tickets: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count and percent for every column."""
    columns = list(columns or tickets.columns)
    counts = tickets.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns]
    return counts.select("__rows", F.explode(F.array(*rows)).alias("s")).select(
        "s.column_name",
        "s.null_count",
        F.try_divide(F.col("s.null_count") * 100.0, F.col("__rows")).alias("null_percent"),
    )


def table_summary(tickets: DataFrame, labels: Sequence[str] = config.LABEL_COLUMNS) -> DataFrame:
    """One row: size, label nulls and classes, and the column with most nulls."""
    columns = tickets.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)]
    aggs += [F.count_distinct(c).alias(f"{c}_classes") for c in labels]
    counts = tickets.agg(*aggs)
    # Worst column: most nulls, ties to the earlier column (larger negative position loses).
    worst = F.greatest(*[F.struct(F.col(f"__n{i}").alias("n"), F.lit(-i).alias("p"), F.lit(c).alias("c"))
                         for i, c in enumerate(columns)])
    return counts.select(
        "rows",
        F.lit(len(columns)).alias("columns"),
        *[F.col(f"__n{columns.index(c)}").alias(f"{c}_nulls") for c in labels],
        *[F.col(f"{c}_classes") for c in labels],
        worst.getField("c").alias("worst_null_column"),
        F.try_divide(worst.getField("n") * 100.0, F.col("rows")).alias("worst_null_percent"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value: (label, count)."""
    return df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("label")).agg(
        F.count(F.lit(1)).alias("count"))


def top_labels(tickets: DataFrame, column: str = "category", k: int = 20) -> DataFrame:
    """The k most frequent non-null values; rank by count descending, ties by value."""
    counts = value_counts(tickets, column)
    top = counts.orderBy(F.desc("count"), F.asc("label")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("label"))
    # ``top`` holds at most k rows, so this unpartitioned window is over a bounded table.
    return top.withColumn("rank", F.row_number().over(w))


def class_imbalance(tickets: DataFrame, column: str = "category") -> DataFrame:
    """Shares of the top 1/5/10/20 values and numbers of small classes."""
    counts = value_counts(tickets, column)
    total = tickets.agg(F.count(F.lit(1)).alias("__all"), F.count(column).alias("__nonnull"))
    w = Window.orderBy(F.desc("count"), F.asc("label"))
    ranked = counts.withColumn("__rank", F.row_number().over(w))
    stats = ranked.agg(
        F.max(F.when(F.col("__rank") == 1, F.col("count"))).alias("__top1"),
        *[F.sum(F.when(F.col("__rank") <= k, F.col("count"))).alias(f"__top{k}") for k in (5, 10, 20)],
        F.count(F.lit(1)).alias("__classes"),
        *[F.count_if(F.col("count") < n).alias(f"classes_under_{n}") for n in (10, 50, 100)],
    )
    def share(k: int) -> Column:
        return F.when(F.col("__classes") < k, F.lit(100.0)).otherwise(
            F.try_divide(F.col(f"__top{k}") * 100.0, F.col("__nonnull")))

    return _one_row_join(stats, total).select(
        F.try_divide(F.coalesce(F.col("__top1"), F.lit(0)) * 100.0, F.col("__all")).alias("top1_percent"),
        share(5).alias("top5_percent"),
        share(10).alias("top10_percent"),
        share(20).alias("top20_percent"),
        "classes_under_10", "classes_under_50", "classes_under_100",
    )


def categorical_profile(tickets: DataFrame,
                        columns: Sequence[str] = ("category", "service", "request_type", "location")) -> DataFrame:
    """Per column: nulls, distinct non-null values, mode (ties to the smallest) and its share."""
    stacked = _stack(tickets, columns)
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    total = tickets.agg(F.count(F.lit(1)).alias("__rows"))
    prof = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct"),
        # max over (n, negated order) is not expressible for strings; take min over (-n, value).
        F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))))
        .alias("__mode"),
    )
    return _one_row_join(prof, total).select(
        "column_name",
        F.col("nulls").cast("long").alias("nulls"),
        F.col("distinct").cast("long").alias("distinct"),
        F.col("__mode.v").alias("mode"),
        F.coalesce(F.try_divide(-F.col("__mode.neg") * 100.0, F.col("__rows")), F.lit(0.0)).alias("mode_percent"),
    )


def text_profile(tickets: DataFrame,
                 columns: Sequence[str] = ("subject", "symptom", "title", "sender", "email", "incident_number")
                 ) -> DataFrame:
    """Per text column: nulls, distinct values, character and word statistics of non-null values."""
    stacked = _stack(tickets, columns)
    stacked = stacked.withColumn("__chars", F.length("value")).withColumn("__words", word_count(F.col("value")))
    return stacked.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_distinct("value").alias("distinct"),
        F.avg("__chars").alias("chars_mean"),
        F.stddev_samp("__chars").alias("chars_std"),
        F.min("__chars").cast("int").alias("chars_min"),
        F.max("__chars").cast("int").alias("chars_max"),
        F.avg("__words").alias("words_mean"),
        F.stddev_samp("__words").alias("words_std"),
        F.min("__words").cast("int").alias("words_min"),
        F.max("__words").cast("int").alias("words_max"),
    )


def _cramers_v_from_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """V per key from contingency cells (keys..., a, b, o); null-safe on the levels a and b.

    chi2 = n * (sum(O^2 / (row * col)) - 1) needs only observed cells. A 2 x 2 table uses
    Yates' correction: every cell has the same |O - E| = d, so chi2 = (d - min(0.5, d))^2 * sum(1/E).
    """
    keys = list(keys)
    ka = Window.partitionBy(*keys, "a")
    kb = Window.partitionBy(*keys, "b")
    cells = cells.withColumn("__ra", F.sum("o").over(ka)).withColumn("__cb", F.sum("o").over(kb))
    rows = cells.select(*keys, "a", "__ra").distinct()
    cols = cells.select(*keys, "b", "__cb").distinct()
    row_stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("r"), F.sum(F.lit(1.0) / F.col("__ra")).alias("__inv_r"),
        F.min(F.struct("a", "__ra")).alias("__a1"),
    )
    col_stats = cols.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"), F.sum(F.lit(1.0) / F.col("__cb")).alias("__inv_c"),
        F.min(F.struct("b", "__cb")).alias("__b1"),
    )
    cell_stats = cells.groupBy(*keys).agg(
        F.sum("o").alias("n"),
        F.sum(F.col("o") * F.col("o") / (F.col("__ra") * F.col("__cb"))).alias("__s"),
    )
    joined = cell_stats.join(row_stats, keys).join(col_stats, keys)
    # Observed count of the first cell (a1, b1), 0 when that cell is empty.
    first = cells.join(joined.select(*keys, "__a1", "__b1"), keys).where(
        F.col("a").eqNullSafe(F.col("__a1.a")) & F.col("b").eqNullSafe(F.col("__b1.b"))
    ).select(*keys, F.col("o").alias("__o11"))
    joined = joined.join(first, keys, "left")
    n = F.col("n").cast("double")
    plain = n * (F.col("__s") - 1.0)
    e11 = F.col("__a1.__ra") * F.col("__b1.__cb") / n
    d = F.abs(F.coalesce(F.col("__o11"), F.lit(0)) - e11)
    yates = F.pow(d - F.least(F.lit(0.5), d), 2) * F.col("__inv_r") * F.col("__inv_c") * n
    chi2 = F.when((F.col("r") == 2) & (F.col("k") == 2), yates).otherwise(plain)
    dof = F.least(F.col("r"), F.col("k")) - 1
    v = F.when((n > 0) & (dof > 0), F.sqrt(F.greatest(chi2, F.lit(0.0)) / n / dof))
    # least() skips nulls, so clip only defined values
    return joined.select(*keys, F.when(v.isNotNull(), F.least(v, F.lit(1.0))).alias("v"))


def cramers_v(tickets: DataFrame, a: str = "service", b: str = "category") -> DataFrame:
    """Cramér's V of two columns; rows with a null in either are left out."""
    cells = (
        tickets.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b"))
        .agg(F.count(F.lit(1)).alias("o"))
        .withColumn("__k", F.lit(1))
    )
    v = _cramers_v_from_cells(cells, ["__k"])
    one = tickets.sparkSession.range(1).select(F.lit(1).alias("__k"))
    return one.join(v, "__k", "left").select(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), "v")


def association_matrix(tickets: DataFrame,
                       columns: Sequence[str] = ("category", "service", "request_type", "location", "subcategory"),
                       decimals: int = 3) -> DataFrame:
    """V for every ordered pair of columns, null counted as a level; 1 on the diagonal."""
    columns = list(columns)
    pairs = [(x, y) for i, x in enumerate(columns) for y in columns[i + 1:]]
    items = [F.struct(F.lit(x).alias("column_a"), F.lit(y).alias("column_b"),
                      F.col(x).cast("string").alias("a"), F.col(y).cast("string").alias("b")) for x, y in pairs]
    cells = (
        tickets.select(F.explode(F.array(*items)).alias("s")).select("s.*")
        .groupBy("column_a", "column_b", "a", "b").agg(F.count(F.lit(1)).alias("o"))
    )
    v = _cramers_v_from_cells(cells, ["column_a", "column_b"])
    spark = tickets.sparkSession
    grid = spark.createDataFrame([(x, y) for x in columns for y in columns], "column_a string, column_b string")
    undirected = v.unionByName(v.select(F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "v"))
    return grid.join(undirected, ["column_a", "column_b"], "left").select(
        "column_a", "column_b",
        F.when(F.col("column_a") == F.col("column_b"), F.lit(1.0)).otherwise(F.round("v", decimals)).alias("v"),
    )


def hierarchy_fanout(tickets: DataFrame, child: str = "subcategory",
                     parents: Sequence[str] = ("category", "service")) -> DataFrame:
    """Distinct non-null children per non-null parent value, for each parent level."""
    items = [F.struct(F.lit(p).alias("level"), F.col(p).alias("parent"), F.col(child).alias("child")) for p in parents]
    stacked = tickets.select(F.explode(F.array(*items)).alias("s")).select("s.*")
    return stacked.where(F.col("parent").isNotNull()).groupBy("level", "parent").agg(
        F.count_distinct("child").alias("children"))


def top_children(tickets: DataFrame, parent: str = "category", child: str = "subcategory", k: int = 15) -> DataFrame:
    """The k most frequent non-null children of the largest parent (ties to the smallest name)."""
    largest = value_counts(tickets, parent).orderBy(F.desc("count"), F.asc("label")).limit(1)
    rows = tickets.join(largest.select(F.col("label").alias(parent)), parent, "left_semi")
    counts = rows.where(F.col(child).isNotNull()).groupBy(parent, child).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc(child)).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc(child))
    return top.withColumn("rank", F.row_number().over(w)).select(
        F.col(parent).alias("category"), F.col(child).alias("subcategory"), "count", "rank")


def duplicate_counts(tickets: DataFrame, key: str = "incident_number", id_col: str = "row_id") -> DataFrame:
    """Rows beyond the first per key value (null is one value) and per whole row minus the id."""
    others = [c for c in tickets.columns if c != id_col]
    by_key = tickets.groupBy(key).count().agg(F.sum(F.col("count") - 1).alias("duplicate_incidents"))
    by_row = tickets.groupBy(*others).count().agg(F.sum(F.col("count") - 1).alias("duplicate_rows"))
    return _one_row_join(by_key, by_row).select(
        F.coalesce("duplicate_incidents", F.lit(0)).cast("long").alias("duplicate_incidents"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def approx_categorical_profile(
    tickets: DataFrame,
    columns: Sequence[str] = ("incident_number", "subject", "sender", "category", "subcategory", "location"),
    rsd: float = 0.01,
) -> DataFrame:
    """Exact null counts and HyperLogLog++ distinct estimates (relative standard deviation ``rsd``)."""
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"{c}__ndv"))
    counts = tickets.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                     F.col(f"{c}__ndv").cast("double").alias("distinct_estimate")) for c in columns]
    return counts.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


# Reference SQL (DuckDB, over a view named ``tickets``) stating what the profiles hold.
def _missing_values_sql(columns=config.TICKET_COLUMNS) -> str:
    parts = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
             f"count(*) FILTER (WHERE \"{c}\" IS NULL) * 100.0 / count(*) AS null_percent FROM tickets"
             for c in columns]
    return "\nUNION ALL ".join(parts)


def _categorical_profile_sql(columns=("category", "service", "request_type", "location")) -> str:
    parts = []
    for c in columns:
        parts.append(f"""SELECT '{c}' AS column_name,
  (SELECT count(*) FROM tickets WHERE {c} IS NULL) AS nulls,
  (SELECT count(DISTINCT {c}) FROM tickets) AS "distinct",
  (SELECT {c} FROM tickets WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS mode,
  coalesce((SELECT count(*) FROM tickets WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)
           * 100.0 / (SELECT count(*) FROM tickets), 0.0) AS mode_percent""")
    return "\nUNION ALL ".join(parts)


def _table_summary_sql(columns=config.TICKET_COLUMNS) -> str:
    nulls = ", ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS n{i}" for i, c in enumerate(columns))
    worst = " UNION ALL ".join(f"SELECT '{c}' AS c, n{i} AS n, {i} AS pos FROM s" for i, c in enumerate(columns))
    return f"""
WITH s AS (SELECT count(*) AS rows, {nulls},
                  count(DISTINCT service) AS service_classes, count(DISTINCT category) AS category_classes,
                  count(DISTINCT subcategory) AS subcategory_classes FROM tickets),
w AS (SELECT c, n FROM ({worst}) ORDER BY n DESC, pos LIMIT 1)
SELECT rows, {len(columns)} AS columns, n{columns.index('service')} AS service_nulls,
       n{columns.index('category')} AS category_nulls, n{columns.index('subcategory')} AS subcategory_nulls,
       service_classes, category_classes, subcategory_classes,
       w.c AS worst_null_column, w.n * 100.0 / rows AS worst_null_percent
FROM s, w
"""


MISSING_VALUES_SQL = _missing_values_sql()
CATEGORICAL_PROFILE_SQL = _categorical_profile_sql()
TABLE_SUMMARY_SQL = _table_summary_sql()

TOP_LABELS_SQL = """
SELECT category AS label, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, category) AS rank
FROM tickets WHERE category IS NOT NULL GROUP BY category QUALIFY rank <= 20
"""

CLASS_IMBALANCE_SQL = """
WITH c AS (SELECT category AS label, count(*) AS n FROM tickets WHERE category IS NOT NULL GROUP BY category),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, label) AS rk FROM c),
tot AS (SELECT count(*) AS n_all, count(category) AS n_nonnull FROM tickets),
a AS (SELECT max(n) FILTER (WHERE rk = 1) AS top1, sum(n) FILTER (WHERE rk <= 5) AS top5,
             sum(n) FILTER (WHERE rk <= 10) AS top10, sum(n) FILTER (WHERE rk <= 20) AS top20,
             count(*) AS classes, count(*) FILTER (WHERE n < 10) AS u10,
             count(*) FILTER (WHERE n < 50) AS u50, count(*) FILTER (WHERE n < 100) AS u100 FROM r)
SELECT coalesce(top1, 0) * 100.0 / n_all AS top1_percent,
       CASE WHEN classes < 5 THEN 100.0 ELSE top5 * 100.0 / n_nonnull END AS top5_percent,
       CASE WHEN classes < 10 THEN 100.0 ELSE top10 * 100.0 / n_nonnull END AS top10_percent,
       CASE WHEN classes < 20 THEN 100.0 ELSE top20 * 100.0 / n_nonnull END AS top20_percent,
       u10 AS classes_under_10, u50 AS classes_under_50, u100 AS classes_under_100
FROM a, tot
"""

HIERARCHY_FANOUT_SQL = """
SELECT 'category' AS level, category AS parent, count(DISTINCT subcategory) AS children
FROM tickets WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'service', service, count(DISTINCT subcategory) FROM tickets WHERE service IS NOT NULL GROUP BY service
"""

TOP_CHILDREN_SQL = """
WITH top AS (SELECT category FROM tickets WHERE category IS NOT NULL
             GROUP BY category ORDER BY count(*) DESC, category LIMIT 1)
SELECT t.category, t.subcategory, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, t.subcategory) AS rank
FROM tickets t JOIN top USING (category) WHERE t.subcategory IS NOT NULL
GROUP BY t.category, t.subcategory QUALIFY rank <= 15
"""

DUPLICATE_COUNTS_SQL = """
SELECT (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM tickets GROUP BY incident_number))
         AS duplicate_incidents,
       (SELECT coalesce(sum(n - 1), 0) FROM (
          SELECT count(*) AS n FROM tickets
          GROUP BY incident_number, opened_at, subject, symptom, sender, service, category, subcategory,
                   title, location, email, request_type)) AS duplicate_rows
"""

CRAMERS_V_SQL = """
WITH cells AS (SELECT service AS a, category AS b, count(*) AS o FROM tickets
               WHERE service IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
ra AS (SELECT a, sum(o) AS ra FROM cells GROUP BY a),
cb AS (SELECT b, sum(o) AS cb FROM cells GROUP BY b),
n AS (SELECT sum(o) AS n, (SELECT count(*) FROM ra) AS r, (SELECT count(*) FROM cb) AS k FROM cells),
grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb, coalesce(cells.o, 0) AS o
         FROM ra CROSS JOIN cb LEFT JOIN cells ON cells.a = ra.a AND cells.b = cb.b),
chi AS (SELECT sum(CASE WHEN r = 2 AND k = 2
                        THEN pow(abs(o - ra * cb / n) - least(0.5, abs(o - ra * cb / n)), 2) / (ra * cb / n)
                        ELSE pow(o - ra * cb / n, 2) / (ra * cb / n) END) AS chi2, any_value(n) AS n,
               any_value(r) AS r, any_value(k) AS k FROM grid, n)
SELECT 'service' AS column_a, 'category' AS column_b,
       CASE WHEN n > 0 AND least(r, k) > 1 THEN sqrt(chi2 / n / (least(r, k) - 1)) END AS v FROM chi
"""
