"""Score a feed of JSON scoring requests with Structured Streaming.

Each micro-batch is parsed; invalid bodies go to a quarantine table with their reason. Valid
deliveries are reduced to one per request id and scored through the stored cascade, with the
category hint honoured. Model tables are read once per run and reused by every batch.

Exactly once: the stream's checkpoint records which input files were consumed. Each table of a batch has a folder of its
own, and only the first attempt that completes there counts, so a replayed batch changes nothing. The result view keeps
one row per request id (the earliest delivery, as in the batch job), which makes redeliveries across batches harmless.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketry.plans.cascade import score_cascade
from ticketry.sources.models import ModelSet
from ticketry.sources.requests import REQUEST_FIELDS, distinct_valid_requests, parse_requests

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), True),
])

OUTPUT_COLUMNS = ("request_id", "incident_number", "service", "category", "subcategory", "confidences",
                  "abstained", "is_flat")


QUARANTINE_SCHEMA = "request_id long, received_at timestamp, reason string"
SCORED_SCHEMA = """
    request_id long, received_at timestamp, incident_number string, subject string, symptom string, sender string,
    service string, category string, subcategory string, confidences map<string,double>, abstained boolean, is_flat boolean
"""


def cache_models(models: ModelSet) -> ModelSet:
    """Pin the (model-sized) tables in memory for the lifetime of a stream."""
    return ModelSet(models.vocabulary.cache(), models.weights.cache(), models.classes.cache(), models.groups.cache())


def score_request_batch(batch: DataFrame, models: ModelSet) -> tuple[DataFrame, DataFrame]:
    """(scored, quarantine) for one batch of deliveries."""
    parsed = parse_requests(batch)
    quarantine = parsed.where(~F.col("valid")).select("request_id", "received_at", "reason")
    requests = distinct_valid_requests(parsed).withColumnRenamed("request_id", "row_id")
    scored = score_cascade(requests, models, hint_col="category_hint",
                           keep=("received_at", *[f for f in REQUEST_FIELDS if f != "category_hint"]))
    scored = scored.withColumnRenamed("row_id", "request_id")
    return scored, quarantine


def _completed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose table was written to the end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def write_once(table: DataFrame, folder: str) -> None:
    """Write ``table`` as a new attempt below ``folder``, unless an earlier attempt has completed."""
    if not _completed(table.sparkSession, f"{folder}/attempt=*"):
        table.write.mode("error").parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}")


def store_request_batch(batch: DataFrame, batch_id: int, models: ModelSet, out_dir: str) -> None:
    """Score one batch and store its answers and its quarantined deliveries; a replay leaves both as they are."""
    scored, quarantine = score_request_batch(batch, models)
    write_once(scored, os.path.join(out_dir, "scored", f"batch_id={batch_id}"))
    write_once(quarantine, os.path.join(out_dir, "quarantine", f"batch_id={batch_id}"))


def _stored(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """The first completed attempt of every batch; no rows before the first batch."""
    batches: dict[str, str] = {}
    for path in _completed(spark, os.path.join(out_dir, table, "batch_id=*", "attempt=*")):
        batches.setdefault(os.path.dirname(path), path)
    return spark.read.schema(schema).parquet(*batches.values()) if batches else spark.createDataFrame([], schema)


def quarantined_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deliveries that could not be read, with the reason."""
    return _stored(spark, out_dir, "quarantine", QUARANTINE_SCHEMA)


def start_request_stream(spark: SparkSession, source: str, models: ModelSet, out_dir: str,
                         checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                         path_glob: str | None = None):
    """Start the stream from Parquet files landing in the folder ``source``; returns the query.

    ``path_glob`` restricts which file names in the folder belong to the feed.
    """
    models = cache_models(models)
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store_request_batch(batch, batch_id, models, out_dir)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scored_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stream's result: one row per valid request id, the earliest delivery winning."""
    raw = _stored(spark, out_dir, "scored", SCORED_SCHEMA)
    order = F.struct("received_at", *[f for f in REQUEST_FIELDS if f != "category_hint"])
    best = raw.groupBy("request_id").agg(F.min_by(F.struct(*OUTPUT_COLUMNS[1:]), order).alias("__r"))
    return best.select("request_id", *[F.col(f"__r.{c}").alias(c) for c in OUTPUT_COLUMNS[1:]])
