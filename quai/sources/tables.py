"""Access to the landing tables stored as Parquet under one root folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

STATION_TEXT = "station_text"
FEED_PAGES = "feed_pages"
TOPIC_LOG = "topic_log"
ARCHIVE_OBJECTS = "archive_objects"
LINE_CATALOG = "line_catalog"
#: Successive pages of a run that are written to one file.
PAGES_TOGETHER = 250


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(root, name))


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; without that setting,
    the session's checkpoint directory, then a folder under the SQL
    warehouse (shared storage on a cluster) is used. Never a machine-local
    temporary folder.
    """
    default = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_quai_checkpoints"
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or default)
    alone = spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master
    if root == default and not alone and ":" not in root.removeprefix("file:"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/quai/{purpose}/{uuid.uuid4().hex}"


def run_writer(rows: DataFrame, fetch_id: str = "fetch_id") -> DataFrameWriter:
    """Writer for a table with one folder per ``run_id``, replacing only the folders it writes.

    Up to ``PAGES_TOGETHER`` pages of a run share a task, so small runs leave one
    file each and large ones are spread. Tasks move their own files into Spark's
    staging folder, rather than the driver all of them in turn.
    """
    rows = rows.repartition("run_id", F.floor(F.col(fetch_id) / PAGES_TOGETHER))
    return (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably to the shared checkpoint folder.

    Used between iterations of iterative jobs so that plans stay short and
    a lost executor does not force recomputation from the start.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    # Persist first: a reliable checkpoint otherwise computes its input once
    # for the eager count and again to write the files.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
