"""Scoring requests delivered as JSON bodies by a message feed.

A body is valid when it is a JSON object whose ``subject``, ``symptom`` and ``sender`` are
strings when present and whose ``incident_number`` and ``category_hint`` are strings or null.
Extra fields are ignored. Parsing uses Spark's VARIANT type, so JSON types are checked exactly
(a number is not silently turned into text) and escaped and literal Unicode read the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_FIELDS = ("subject", "symptom", "sender")        # absent -> ''
OPTIONAL_FIELDS = ("incident_number", "category_hint")  # absent -> null
REQUEST_FIELDS = ("incident_number", "subject", "symptom", "sender", "category_hint")


def parse_requests(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per delivery: ``valid``, ``reason`` and the parsed fields (null when invalid)."""
    v = F.col("__v")
    # Read as the only element of an array: the parser would ignore text after a JSON value by itself.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(body_col), F.lit("]")))
    only = F.variant_get(listed, "$[1]", "variant").isNull()
    df = requests.withColumn("__v", F.when(only, F.variant_get(listed, "$[0]", "variant")))
    kinds = {f: F.schema_of_variant(F.variant_get(v, f"$.{f}", "variant")) for f in REQUEST_FIELDS}
    reason = F.when(v.isNull(), F.lit("body is not JSON"))
    reason = reason.when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("body is not a JSON object"))
    for f in TEXT_FIELDS:
        reason = reason.when(kinds[f].isNotNull() & (kinds[f] != "STRING"), F.lit(f"{f} is not a string"))
    for f in OPTIONAL_FIELDS:
        reason = reason.when(
            kinds[f].isNotNull() & ~kinds[f].isin("STRING", "VOID"), F.lit(f"{f} is not a string or null")
        )
    df = df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    out = [F.col(c) for c in requests.columns if c != body_col]
    out += [F.col("valid"), F.col("reason")]
    for f in REQUEST_FIELDS:
        value = F.variant_get(v, f"$.{f}", "string")
        if f in TEXT_FIELDS:
            value = F.coalesce(value, F.lit(""))
        out.append(F.when(F.col("valid"), value).alias(f))
    return df.select(*out)


def distinct_valid_requests(parsed: DataFrame) -> DataFrame:
    """Valid deliveries, one per request_id: the earliest received, ties by content."""
    keep = F.min(F.struct("received_at", *REQUEST_FIELDS))
    return (
        parsed.where("valid")
        .groupBy("request_id")
        .agg(keep.alias("__k"))
        .select("request_id", "__k.*")
    )
