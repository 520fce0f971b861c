"""Where the writes of a running migration stand, kept up to date as replies arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseport.operators.receipts import reply_outcomes


def stream_write_status(receipts: DataFrame, sink_dir: str, checkpoint: str) -> StreamingQuery:
    """Tally of writes by kind, outcome and reason; a write stands where its latest reply puts it.

    The state holds one reply and a count per write. The latest reply is a
    maximum, so neither the order of arrival nor the division into batches
    matters; of replies with the same time the last in alphabetical order counts.
    After each batch the state is counted where it lies and the tally, a row per
    group, goes to ``sink_dir/batch=<id>``; a batch that is run again replaces its own.
    """
    settled = F.col("outcome").isin("success", "already_exists") | (F.col("http_status").isNull() & F.col("exception").isNull())
    replies = reply_outcomes(receipts).withColumn("reason", F.when(~settled, F.col("reason")))
    writes = replies.groupBy("op_id").agg(F.max(F.struct("ts", "outcome", "reason", "kind")).alias("last"), F.count("*").alias("replies"))

    def save(batch: DataFrame, batch_id: int) -> None:
        tally = batch.groupBy("last.kind", "last.outcome", "last.reason").agg(F.count("*").alias("writes"), F.sum("replies").alias("replies"))
        tally.coalesce(1).write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch={batch_id}"))

    return (writes.writeStream.outputMode("complete").foreachBatch(save)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_write_status(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The tally after the last finished batch."""
    written = spark.read.parquet(sink_dir)
    last = written.agg(F.max("batch").alias("batch"))
    return written.join(last, "batch").select("kind", "outcome", "reason", "writes", "replies")
