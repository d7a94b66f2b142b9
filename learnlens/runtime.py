"""Spark session settings used by the command line and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins by
# their measured size, coalesces small shuffle partitions and splits skewed
# ones; a UTC session keeps any timestamp rendering stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


#: Rows that one task sorts or groups at most, where jobs choose the number of tasks by their input.
TASK_ROWS = 200_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "learnlens") -> SparkSession:
    """A session on this machine; it gets a fresh checkpoint folder if its
    settings name none, which is right only because all tasks run here."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    spark = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).getOrCreate()
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="learnlens-"))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that the session's machines share, as ``spark.checkpoint.dir`` names it."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return d.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder, after making sure that ``DataFrame.checkpoint`` writes there."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def materialize(df):
    """Cut lineage: write ``df`` once to the checkpoint folder and read it
    back, so a product used by several branches is computed once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a folder under the shared one that does not exist yet."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def store(df, label: str):
    """Write ``df`` as Parquet to a new folder under the shared one and read it
    back: later branches read only the columns that they need, and a lost
    executor costs none of the work before."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def deal(df, rows: int, *keys: str):
    """``df`` dealt out by ``keys``. If it has so many ``rows`` that the session's number of shuffle
    partitions would give a task more than ``TASK_ROWS``, there are more tasks, not larger ones."""
    tasks = -(-rows // TASK_ROWS)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)
