"""Session helpers: the shared work folder, table reading and size-checked broadcasts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables below this many rows are broadcast; larger ones go through a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def path_status(spark: SparkSession, path: str):
    """The file status of ``path`` in whatever store it names, or None if it does not exist."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jvm_path) if fs.exists(jvm_path) else None


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared work folder for one job run."""
    return f"{work_dir(spark)}/ticketry/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's RDD checkpoints at the shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/rdd")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven below ``max_rows``.

    Meant for model-sized dimension tables; a larger table is left to the planner, which
    then shuffles both sides (and AQE may still broadcast it from runtime statistics).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet under the shared work folder and reading it back.

    Survives executor loss (unlike a local checkpoint) and keeps long plans short.
    """
    path = new_run_dir(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per SparkContext).

    Python tasks that call into ``ticketry`` (the optimizer's gradient pass) need the package
    on every executor, as ``--py-files`` would provide. The zip goes to the shared work folder
    when that is a local path, else to the driver's working directory.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_ticketry_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = work_dir(spark)
    local = base[len("file:"):] if base.startswith("file:") else base
    folder = local if "://" not in local else os.getcwd()
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"ticketry-{uuid.uuid4().hex[:12]}.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(path)
    sc._ticketry_shipped = True
