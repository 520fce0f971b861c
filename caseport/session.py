"""Session-level settings the jobs depend on: checkpoint and output folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.caseport.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no folder configured, a fresh private folder is
    created; on a cluster the setting is required, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="caseport-checkpoint-")
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for iterative jobs")


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` once as Parquet in a new folder under the checkpoint folder.

    For a job that reads an intermediate result several times, or an iterative
    job whose lineage grows: later branches read the written table (with
    column pruning) instead of repeating the shuffles that produced it, and
    the table survives the loss of an executor. One job writes it; an RDD
    checkpoint would compute its input twice unless cached.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staged_by(df: DataFrame, key: str, name: str = "stage") -> Iterator[DataFrame]:
    """Materialise ``df`` as :func:`stage` does, in as many buckets by ``key`` as a shuffle has partitions.

    What groups or joins the table by ``key`` reads it without a shuffle, so it
    suits wide rows that wait for a few values each. Inside the ``with`` block
    the table has a name in the session's catalog; its files stay.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.format("parquet").mode("errorifexists").option("path", os.path.join(checkpoint_dir(spark), table))
     .bucketBy(buckets, key).saveAsTable(table))
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def unstage(df: DataFrame) -> None:
    """Remove the folder :func:`stage` wrote for ``df``, once every output that read it is written."""
    spark = df.sparkSession
    files = df.inputFiles()
    if not files:
        return
    folder = spark._jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
    root = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir(spark))
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if (folder.getName().startswith("stage-")
            and fs.makeQualified(folder.getParent()).equals(fs.makeQualified(root))):
        fs.delete(folder, True)


def output_dir(spark: SparkSession) -> str:
    """Folder for reports and outbox tables: ``spark.caseport.output.dir``, else under the checkpoint folder."""
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    if d:
        return d
    return os.path.join(checkpoint_dir(spark), "caseport-output")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; never reused, so nothing has to be cleared."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    return os.path.join(output_dir(spark), f"{job}_{stamp}_{uuid.uuid4().hex[:8]}")
