"""The reviewer's label decision file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketry.functions.text import trim_ws
from ticketry.session import path_status

REQUIRED_COLUMNS = ("category", "subcategory", "tag")


class DecisionFileError(ValueError):
    """The decision table is missing or lacks a required column."""


def normalize_decisions(raw: DataFrame) -> DataFrame:
    """Validate columns and normalize tags: trimmed, upper-cased, empty as null.

    Keys stay exactly as written; every line stays (the last line of a pair wins later).
    ``line_no`` is the file order; when absent it is made from the read order.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise DecisionFileError(f"label decisions lack column(s): {', '.join(missing)}")
    df = raw
    if "line_no" not in df.columns:
        df = df.withColumn("line_no", F.monotonically_increasing_id() + 2)
    count = F.col("count").cast("long") if "count" in df.columns else F.lit(None).cast("long")
    tag = F.upper(trim_ws(F.col("tag").cast("string")))
    return df.select(
        F.col("line_no").cast("long").alias("line_no"),
        F.col("category").cast("string").alias("category"),
        F.col("subcategory").cast("string").alias("subcategory"),
        count.alias("count"),
        F.when(tag == "", F.lit(None)).otherwise(tag).alias("tag"),
    )


def load_label_decisions(spark: SparkSession, path: str) -> DataFrame:
    """Read a decision table (Parquet, or CSV with a header) and normalize it."""
    if path_status(spark, path) is None:
        raise DecisionFileError(f"label decisions not found: {path}")
    if path.lower().endswith(".csv"):
        raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    else:
        raw = spark.read.parquet(path)
    return normalize_decisions(raw)
