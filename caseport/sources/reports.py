"""Headed report files and job logs.

A report is read with a declared schema and rejected, before anything is
written, when a required column is absent from the file itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseport.operators.filters import key_missing

DEFAULT_REQUIRED = ("source_id", "folder", "export_status")


class MissingColumnsError(ValueError):
    """A report lacks columns the job needs."""


def _reader(spark: SparkSession, fmt: str):
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.option("header", True).option("multiLine", True).option("escape", '"')
    return r


def scan_report(spark: SparkSession, path: str, schema: str, required: Sequence[str] = DEFAULT_REQUIRED,
                fmt: str = "parquet") -> DataFrame:
    """Load a report with a declared schema after checking the file's own columns.

    Only the file's metadata (Parquet footer, CSV header) is read for the
    check; the declared schema then drives the scan.
    """
    present = set(_reader(spark, fmt).load(path).columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{path} lacks required columns {missing}")
    return _reader(spark, fmt).schema(schema).load(path)


def load_report(spark: SparkSession, path: str, schema: str, required: Sequence[str] = DEFAULT_REQUIRED,
                fmt: str = "parquet") -> DataFrame:
    """Report rows as read, plus ``key_missing`` (null, blank, ``nan`` or ``none`` id)."""
    return scan_report(spark, path, schema, required, fmt).withColumn("key_missing", key_missing("source_id"))


# A job log line: "<yyyy-MM-dd HH:mm:ss,SSS> - <LEVEL> - <message>".
LOG_LINE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:,\d{3})?) - ([A-Z]+) - (.*)$"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Log lines with time, level and message; bad UTF-8 bytes become U+FFFD, odd lines keep nulls."""
    lines = spark.read.text(path).select(F.make_valid_utf8("value").alias("line"))
    ts = F.regexp_extract("line", LOG_LINE, 1)
    return lines.select(
        F.try_to_timestamp(F.when(ts != "", ts), F.lit(LOG_TIME_FORMAT)).alias("ts"),
        F.when(ts != "", F.regexp_extract("line", LOG_LINE, 2)).alias("level"),
        F.when(ts != "", F.regexp_extract("line", LOG_LINE, 3)).otherwise(F.col("line")).alias("message"))


# Messages the migration job logs about one case: event, pattern, and the groups that hold the case id and
# the event's message. Systems are named by one word each; an error may be quoted,
# and bytes after it that could not be decoded are not part of it.
LOG_EVENTS = (
    ("Created", r"Created \S+ test case\s+([A-Z]+-\d+)\s+for \S+ case\s+(\d+)", 2, 1),
    ("Processing Error", r"Error processing \S+ case (\d+): '?(.*?)'?\uFFFD*$", 1, 2),
    ("Creation Failed", r"Failed to create \S+ test case for \S+ case (\d+)", 1, None),
)
CREATION_FAILED_MESSAGE = "target creation failed"


def extract_log_events(logs: DataFrame, patterns: Sequence[tuple[str, str, int, int | None]] = LOG_EVENTS) -> DataFrame:
    """Typed events (type, case id, message) found in log messages by ``patterns``; a line may give several."""
    events = []
    for kind, pattern, id_group, msg_group in patterns:
        hit = F.col("message").rlike(pattern)
        msg = (F.regexp_extract("message", pattern, msg_group) if msg_group
               else F.lit(CREATION_FAILED_MESSAGE))
        events.append(F.when(hit, F.struct(F.lit(kind).alias("type"),
                                           F.regexp_extract("message", pattern, id_group).alias("case_id"),
                                           msg.alias("message"))))
    found = F.filter(F.array(*events), lambda e: e.isNotNull())
    return logs.select("ts", F.explode(found).alias("e")).select("ts", "e.type", "e.case_id", "e.message")
