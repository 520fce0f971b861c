"""Report, dead-letter and outbox writers.

Writes go to a new folder per run (``<name>_yyyyMMdd_HHmmss``), committed by
Spark's file output protocol, so a lost executor or a re-run never leaves a
half-written or reused table behind.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTBOX_COLUMNS = ("op_id", "kind", "entity_id", "op_seq", "payload")
#: About how many planned writes one task sorts, where their number is known.
WRITES_PER_TASK = 200_000


def stamped_name(name: str, run_ts: datetime | None = None) -> str:
    """``name_yyyyMMdd_HHmmss`` with ``/`` in the name replaced by ``_``."""
    ts = run_ts or datetime.now(timezone.utc)
    return f"{name.replace('/', '_')}_{ts.strftime('%Y%m%d_%H%M%S')}"


def write_report(df: DataFrame, folder: str, name: str, headers: Mapping[str, str] | None = None,
                 run_ts: datetime | None = None) -> str:
    """Write a report as Parquet, plus a CSV copy with display headers when ``headers`` is given.

    Returns the Parquet path; read it back to use the report without
    recomputing it.
    """
    base = os.path.join(folder, stamped_name(name, run_ts))
    path = base + ".parquet"
    df.write.mode("errorifexists").parquet(path)
    if headers:
        written = df.sparkSession.read.parquet(path)
        written.select(*[F.col(c).cast("string").alias(h) for c, h in headers.items()]) \
            .write.mode("errorifexists").option("header", True).csv(base + ".csv")
    return path


def write_if_rows(df: DataFrame, folder: str, name: str, run_ts: datetime | None = None) -> str | None:
    """Write ``df`` only when it has at least one row (dead-letter tables)."""
    if df.isEmpty():
        return None
    return write_report(df, folder, name, run_ts=run_ts)


def op_id(kind: Column, entity: Column, op_seq: Column) -> Column:
    """Stable write id: ``kind|entity|op_seq``, the same for every re-plan of the same write."""
    return F.concat_ws("|", kind, entity, op_seq.cast("string"))


def ops(df: DataFrame, kind: str | Column, entity: Column, op_seq: Column, payload: Column) -> DataFrame:
    """Outbox rows from ``df``, of one kind or of the kind that each row names."""
    k = F.lit(kind)
    return df.select(op_id(k, entity, op_seq).alias("op_id"), k.alias("kind"), entity.alias("entity_id"),
                     op_seq.cast("int").alias("op_seq"), payload.cast("string").alias("payload"))


def union_ops(frames: Sequence[DataFrame]) -> DataFrame:
    """Outbox rows of several kinds; a write planned twice is kept once when the outbox is written."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def tasks_for(writes: int) -> int:
    """Tasks for about so many planned writes: their number grows with the writes, and the memory of each does not."""
    return writes // WRITES_PER_TASK + 1


def write_outbox(outbox: DataFrame, folder: str, name: str = "outbox", run_ts: datetime | None = None, dealt: bool = False) -> str:
    """Persist planned writes partitioned by kind, each record's writes in ``op_seq`` order.

    Rows are shuffled once, by record: an op id names its record, so writes
    planned twice meet in the same partition and are kept once there. They are
    also sorted once, in the order in which the files hold them; dropping repeated
    writes and splitting the files by kind both go by that order. A job whose
    writes are ``dealt`` out by record already has them stay where they are.
    """
    path = os.path.join(folder, stamped_name(name, run_ts) + ".parquet")
    order = ["kind", "entity_id", "op_seq", "op_id"]
    by_record = outbox if dealt else outbox.repartition("entity_id")
    (by_record.sortWithinPartitions(*order).dropDuplicates(order).sortWithinPartitions(*order)
     .write.mode("errorifexists").partitionBy("kind").parquet(path))
    return path
