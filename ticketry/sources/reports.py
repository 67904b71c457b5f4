"""Report sinks: small result tables written as CSV with a header, and the decision template."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticketry.sources.decisions import DecisionFileError


def write_report(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a report table as CSV with a header; complex columns are written as JSON text."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    df.select(*cols).write.mode(mode).option("header", True).option("escape", '"').csv(path)
    return path


def write_decision_template(template: DataFrame, path: str) -> bool:
    """Write the decision template unless a decision table already exists there.

    A reviewer edits this file by hand, so an existing one is never overwritten.
    Returns True when the template was written.
    """
    spark = template.sparkSession
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return False
    (template.select("category", "subcategory", "count", "tag")
     .write.mode("ignore").option("header", True).option("escape", '"').csv(path))
    return True


__all__ = ["write_report", "write_decision_template", "DecisionFileError"]
