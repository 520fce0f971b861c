"""Order-dependent operators expressed as windows.

Landing order is explicit (a ``seq`` or timestamp column), never the physical
order of a DataFrame. Global numbering and running totals avoid a single
unpartitioned window: rows are range-bucketed on the leading order key (bounds
from ``percentile_approx``), each bucket is numbered by a partitioned window,
and per-bucket offsets (one row per bucket) are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep: str = "last") -> DataFrame:
    """First or last row per key by ``order``.

    ``row_number() == 1`` lets Spark insert a per-partition group limit before
    the shuffle, so only one candidate per key and map task is exchanged.
    """
    ordering = [o.desc() for o in order] if keep == "last" else [o.asc() for o in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest(df: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """The current version of every record: its row with the largest ``order`` value."""
    return pick_per_key(df, [key], [F.col(order)], keep="last")


def _order_key(c: Column, kind: str) -> Column:
    return F.unix_micros(c) if kind == "timestamp" else c.cast("long")


def _bucketed(df: DataFrame, lead: str, buckets: int | None) -> DataFrame:
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = dict(df.dtypes)[lead]
    key = _order_key(F.col(lead), kind)
    if n <= 1:
        return df.withColumn("_b", F.lit(0))
    probs = [i / n for i in range(1, n)]
    bounds = df.select(F.percentile_approx(key, probs, 10000).alias("b")).first()["b"] or []
    bounds = sorted(set(int(b) for b in bounds if b is not None))
    if not bounds:
        return df.withColumn("_b", F.lit(0))
    return df.withColumn("_b", _bounds_upto(bounds, key))


def _bounds_upto(bounds: Sequence[int], key: Column) -> Column:
    """How many of the sorted ``bounds`` are at most ``key`` (0 for null), by binary search.

    The key becomes a lambda variable first: a computed one, such as a hash of a
    whole record, is then evaluated once per row instead of once per bound.
    """
    arr = F.array(*[F.lit(b).cast("long") for b in bounds])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    search = F.transform(F.array(key), lambda k: F.aggregate(
        steps, F.lit(0), lambda found, step: F.when(F.get(arr, found + step - 1) <= k, found + step).otherwise(found)))
    return F.get(search, 0)


def running_totals(df: DataFrame, order: Sequence[str], sums: dict[str, Column] | None = None,
                   row_col: str = "row", buckets: int | None = None) -> DataFrame:
    """Gap-free row number from 1 in ``order`` plus running sums of ``sums``.

    ``order[0]`` must be numeric or a timestamp; later columns break ties.
    """
    sums = sums or {}
    b = _bucketed(df, order[0], buckets)
    for name, c in sums.items():
        b = b.withColumn(f"_v_{name}", c.cast("long"))
    agg = [F.count(F.lit(1)).alias("_n")] + [F.sum(f"_v_{n}").alias(f"_s_{n}") for n in sums]
    per_bucket = b.groupBy("_b").agg(*agg)
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in sums])
    within = Window.partitionBy("_b").orderBy(*[F.col(c) for c in order])
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = b.join(F.broadcast(offsets), "_b")
    out = out.withColumn(row_col, F.col("_off_n") + F.row_number().over(within))
    for n in sums:
        out = out.withColumn(n, F.col(f"_off_{n}") + F.coalesce(F.sum(f"_v_{n}").over(upto), F.lit(0)))
    drop = ["_b", "_off_n"] + [f"_off_{n}" for n in sums] + [f"_v_{n}" for n in sums]
    return out.drop(*drop)


def number_rows(df: DataFrame, order: Sequence[str] = ("seq",), row_col: str = "row",
                buckets: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... with no gaps in ``order``, after any filtering already applied."""
    return running_totals(df, list(order), None, row_col, buckets)


def take_first(df: DataFrame, n: int | None, order: str = "seq") -> DataFrame:
    """First ``n`` rows in ``order``; null or non-positive ``n`` means all rows.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own n.
    """
    if n is None or n <= 0:
        return df
    return df.orderBy(F.col(order)).limit(n)


def skip_first(df: DataFrame, n: int, order: str = "seq") -> DataFrame:
    """Drop the first ``n`` rows in ``order`` (resume after rows already done)."""
    if not n or n <= 0:
        return df
    numbered = number_rows(df, [order], "_pos")
    return numbered.where(F.col("_pos") > n).drop("_pos")
