import os
import shutil
import tempfile

from ticketry.plans import jobs
from ticketry.streaming.requests import quarantined_requests, scored_requests, store_request_batch


def contents(df):
    return sorted(map(str, df.collect()))


def test_replayed_batch_changes_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert scored_requests(spark, out).count() == quarantined_requests(spark, out).count() == 0
    models, requests = jobs.models(spark, sf001), spark.read.parquet(os.path.join(sf001, "requests.parquet"))
    store_request_batch(requests, 0, models, out)
    first = contents(scored_requests(spark, out)), contents(quarantined_requests(spark, out))
    assert first[0] and first[1]
    store_request_batch(requests, 0, models, out)
    assert (contents(scored_requests(spark, out)), contents(quarantined_requests(spark, out))) == first


def test_folder_feed_resumes_with_new_files(spark, sf001):
    """Files that arrive between two runs are scored by the second; the first run's are not scored again."""
    data, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(sf001):
        if name.startswith("model_"):
            os.symlink(os.path.join(sf001, name), os.path.join(data, name))
    requests = spark.read.parquet(os.path.join(sf001, "requests.parquet"))
    halves = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    requests.where("request_id % 2 = 0").coalesce(1).write.parquet(f"{halves}/even")
    requests.where("request_id % 2 = 1").coalesce(1).write.parquet(f"{halves}/odd")
    os.mkdir(f"{data}/requests.parquet")

    def arrive(half):
        part = next(f for f in os.listdir(f"{halves}/{half}") if f.startswith("part-"))
        shutil.copy(f"{halves}/{half}/{part}", f"{data}/requests.parquet/{half}.parquet")

    arrive("even")
    assert jobs.score_request_stream(spark, data, out).where("request_id % 2 = 1").count() == 0
    arrive("odd")
    both = jobs.score_request_stream(spark, data, out)
    assert contents(both) == contents(jobs.score_request_stream(spark, sf001))
    assert len(os.listdir(f"{out}/output/scored")) == 2
