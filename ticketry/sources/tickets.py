"""The typed ticket table, read from a CSV or Parquet helpdesk export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketry import config
from ticketry.session import materialize

FILE, PLACE = "__file", "__place"

TICKET_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), False)]
    + [T.StructField("incident_number", T.StringType(), True)]
    + [T.StructField("opened_at", T.TimestampType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in config.TICKET_COLUMNS[3:]]
)

# Column names of the helpdesk tool's own CSV export, mapped to ours.
EXPORT_COLUMN_NAMES = {
    "IncidentNumber": "incident_number",
    "OpenedAt": "opened_at",
    "Subject": "subject",
    "Symptom": "symptom",
    "ProfileFullName": "sender",
    "Service": "service",
    "Category": "category",
    "Subcategory": "subcategory",
    "SCMTitle": "title",
    "CustomerLocation": "location",
    "Email": "email",
    "SCMTypeOfRequest": "request_type",
}


def _typed(df: DataFrame, null_markers: Sequence[str]) -> DataFrame:
    cols = []
    for field in TICKET_SCHEMA.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            if isinstance(field.dataType, T.StringType) and null_markers:
                c = F.when(c.cast("string").isin(list(null_markers)), F.lit(None)).otherwise(c)
            cols.append(c.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text, exactly as written; a blank field is an empty string."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("inferSchema", False)
        .option("emptyValue", "")
        .csv(path)
    )
    # The reader gives null for a blank field without quotes.
    return raw.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns], F.col("_metadata.file_path").alias(FILE))


def _number_rows(raw: DataFrame) -> DataFrame:
    """Add ``row_id``: the rows' positions in all files together, files in the order of their paths.

    A multi-line CSV file is read in order by one task, but which files share a task depends on the cluster. So the
    rows are stored with a number that grows within each file, and each file's first number is then taken off.
    """
    spark = raw.sparkSession
    stored = materialize(raw.withColumn(PLACE, F.monotonically_increasing_id()), spark, "csv-export")
    files = stored.groupBy(FILE).agg(F.min(PLACE).alias("first"), F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy(FILE)) - F.col("rows")
    shifts = materialize(files.select(FILE, (before - F.col("first")).alias("__shift")), spark, "csv-files")
    return stored.join(shifts, FILE).withColumn("row_id", F.col(PLACE) + F.col("__shift"))


def read_ticket_export(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    column_map: Mapping[str, str] | None = None,
    null_markers: Sequence[str] = (),
) -> DataFrame:
    """Read an export into the typed ticket table.

    CSV needs a header; quoted fields may span lines and quotes are doubled. Values are kept
    exactly as written (no trimming, an empty or blank field is an empty string); a field equal to one of
    ``null_markers`` becomes null, and so does a blank ``opened_at``. Absent side or text columns become all null.
    An export without ``row_id`` gets one from each row's file and place in it, the same on every cluster.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    mapping = dict(EXPORT_COLUMN_NAMES)
    mapping.update(column_map or {})
    raw = _read_csv(spark, path) if fmt == "csv" else spark.read.parquet(path).withColumn(FILE, F.col("_metadata.file_path"))
    for src, dst in mapping.items():
        if src in raw.columns and src != dst and dst not in raw.columns:
            raw = raw.withColumnRenamed(src, dst)
    if "row_id" not in raw.columns:
        raw = _number_rows(raw)
    if fmt == "csv":
        raw = raw.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("row_id", "opened_at") if dict(raw.dtypes).get(c) == "string"})
    return _typed(raw, null_markers)
