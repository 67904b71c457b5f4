import numpy as np
import pytest
from pyspark.sql import functions as F
from ticketry.plans import jobs
from ticketry.plans.cascade import score_cascade
from ticketry.sources.requests import distinct_valid_requests, parse_requests


def test_stream_equals_batch(spark, sf001):
    streamed = jobs.score_request_stream(spark, sf001)
    reqs = distinct_valid_requests(parse_requests(spark.read.parquet(f"{sf001}/requests.parquet")))
    batch = score_cascade(reqs.withColumnRenamed("request_id", "row_id"), jobs.models(spark, sf001),
                          hint_col="category_hint", keep=("incident_number",)).withColumnRenamed("row_id", "request_id")
    cols = ["request_id", "incident_number", "service", "category", "subcategory", "abstained", "is_flat"]
    a = sorted(tuple(r[c] for c in cols) + (tuple(sorted(r["confidences"].items())),) for r in streamed.collect())
    b = sorted(tuple(r[c] for c in cols) + (tuple(sorted(r["confidences"].items())),) for r in batch.collect())
    assert a == b and len(a) > 0
