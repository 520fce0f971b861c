"""Drop lines that earlier documents hold already.

Lines are known by a 128-bit hash of their trimmed lower-case form. Hashes seen
so far lie in sorted runs on levels: each batch of documents is merge-anti-joined
with the runs, its new hashes become a run on the lowest level, and a level with
enough runs is merged into one run on the next. A hash is thus rewritten only a
logarithmic number of times, however many batches come.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseport.llm.batches import UPPER, WHITESPACE, let
from caseport.session import checkpoint_dir, stage

KEY = ["key_high", "key_low"]
RUN = "key_high BIGINT, key_low BIGINT, owner BIGINT"
#: Spark setting by which the order inside a bucket of a single file counts when it is read.
BUCKET_ORDER = "spark.sql.legacy.bucketedTableScan.outputOrdering"


@dataclass
class LineRuns:
    """Sorted runs of line hashes and their owners below ``folder``; ``levels`` lists the paths of each level's runs.

    Runs are tables with equal ``buckets`` (by default the number of shuffle
    partitions), so new hashes are merged with them as they lie: no run is
    shuffled or sorted again. A run joins the list only after it is written, so a
    failed batch can be repeated. Keep ``levels`` and ``buckets`` to go on with
    later batches in another session.
    """

    spark: SparkSession
    folder: str
    fanout: int = 3
    levels: list[list[str]] = field(default_factory=list)
    buckets: int = 0

    def __post_init__(self):
        self.buckets = self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def table(self, path: str) -> str:
        """Name of the table for the run at ``path``; each session has to know it."""
        name, keys = f"line_run_{path[-32:]}", ", ".join(KEY)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({RUN}) USING parquet "
                       f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        return name

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` (each hash once) whose hash no run holds."""
        for path in chain(*self.levels):
            keys = keys.join(self.spark.table(self.table(path)).select(*KEY).hint("merge"), KEY, "left_anti")
        return keys

    def add(self, keys: DataFrame, level: int = 0) -> str:
        """Write the rows of ``keys`` that no run holds as a new run, merge levels that are full, and return the new run's path."""
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex}"
        before = self.spark.conf.get(BUCKET_ORDER)
        self.spark.conf.set(BUCKET_ORDER, "true")
        try:
            (keys if level else self.unseen(keys)).select(*KEY, "owner").write.insertInto(self.table(path))
        finally:
            self.spark.conf.set(BUCKET_ORDER, before)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            merged = self.spark.read.schema(RUN).parquet(*self.levels[level])
            self.add(merged.repartition(self.buckets, *KEY), level + 1)
            self.levels[level] = []
        return path

    def close(self) -> None:
        """Take the runs out of the session's catalog; their files stay."""
        for path in chain(*self.levels):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table(path)}")


def line_keys(documents: DataFrame, shortest: int) -> DataFrame:
    """``doc_id``, ``text_key``, line ``place`` and hash of every line whose key has ``shortest`` code points or more."""
    lines = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).where(F.length("line") >= shortest)
    key = F.translate("line", UPPER, UPPER.lower())
    return lines.withColumn("key", key).select(
        "doc_id", "text_key", "place", F.xxhash64("key").alias("key_high"), F.xxhash64(F.lit(1), "key").alias("key_low"))


def repeated_lines(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """Lines of one batch that an earlier batch holds, or a smaller ``doc_id`` of this one; adds the batch to ``runs``."""
    # Read as plain files, so that a line with many places can be split over tasks.
    owners = runs.spark.read.schema(RUN).parquet(runs.add(lines.groupBy(*KEY).agg(F.min("doc_id").alias("owner"))))
    return stage(lines.join(owners, KEY, "left").where("owner is null or owner != doc_id").select("doc_id", "text_key", "place"), "lines")


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at ``places`` (sorted, from 0)."""

    def keep(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda place: place + 1))
        ends = F.concat(places, F.array(F.size(lines)))
        return F.flatten(F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")),
                                     lambda part: F.slice(lines, part["start"] + 1, part["end"] - part["start"])))

    return F.array_join(let(F.split(text, "\n"), keep), "\n")


def drop_repeated_lines(documents: DataFrame, batches: int = 4, shortest: int = 10) -> DataFrame:
    """``documents`` with each repeated line kept only in the smallest ``doc_id`` that holds it.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, in place of columns of
    these names. Documents come in ``batches`` of ascending id. Keys shorter than
    ``shortest`` code points are never dropped. A null or empty text is one
    empty line. Rows without an id stay as they are and own no lines; rows that
    repeat an id count as one document.
    """
    spark = documents.sparkSession
    shares = [i / batches for i in range(1, batches)]
    bounds = documents.select(F.col("doc_id").cast("double").alias("doc_id")).approxQuantile("doc_id", shares, 0.01) if shares else []
    batch = sum((F.when(F.col("doc_id") > bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    lines = stage(line_keys(documents, shortest).withColumn("batch", batch), "lines")
    runs = LineRuns(spark, f"{checkpoint_dir(spark)}/runs-{uuid.uuid4().hex}")
    repeated = None
    for own in range(batches):
        found = repeated_lines(lines.where(F.col("batch") == own).drop("batch"), runs)
        repeated = found if repeated is None else repeated.union(found)
    runs.close()

    # Gathers only the lines of one document.
    places = repeated.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("place")).alias("places"))
    whole = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    joined = whole.join(places, ["doc_id", "text_key"], "left")
    text = F.coalesce("document.text", F.lit(""))
    kept = F.when(F.col("places").isNull(), text).otherwise(without_lines(text, F.col("places")))
    columns = [kept.alias(name) if name == "text" else F.col("document")[name].alias(name)
               for name in documents.columns if name not in ("n_lines", "n_dropped")]
    return joined.select(*columns, (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                         F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))
