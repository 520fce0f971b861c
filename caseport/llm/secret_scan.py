"""Scan every version of every text for secrets, once per distinct text and rule version.

Texts are addressed by the hash of their content. A ledger records which rules,
in which version, have scanned which text and what they found; a scan reads only
texts with a pair that the ledger lacks, and findings are joined back to every
path that holds the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseport.llm.batches import map_slices

Spans = Iterator[tuple[int, int]]


@dataclass(frozen=True)
class Rule:
    """Finds the spans of one ``kind`` of secret; a changed rule gets a new ``version``."""

    kind: str
    version: int
    find: Callable[[str], Spans]


ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----")


def assignments(text: str) -> Spans:
    return (found.span() for found in ASSIGNMENT.finditer(text) if found.end(2) - found.start(2) >= 8)


def matches(pattern: re.Pattern) -> Callable[[str], Spans]:
    return lambda text: (found.span() for found in pattern.finditer(text))


LEDGER = "blob binary, scans array<string>, spans array<struct<kind: string, start: int, end: int>>"
#: In the order in which findings at one place are listed.
RULES = (Rule("assign", 1, assignments), Rule("access", 1, matches(ACCESS_KEY)),
         Rule("hex", 1, matches(HEX_RUN)), Rule("private_key", 1, matches(PRIVATE_KEY)))


def address(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts among ``versions`` (column ``text``) with the rules that have not scanned them yet.

    Returns the rows to append to the ledger: ``blob`` (content address),
    ``scans`` (kind and version of the rules applied) and ``spans`` (kind, start
    and end in code points). Equal texts are scanned once.
    """
    by_name = {f"{rule.kind}@{rule.version}": rule for rule in rules}
    wanted = F.array(*map(F.lit, by_name))
    blobs = versions.select(address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    if ledger is None:
        blobs = blobs.withColumn("scans", wanted)
    else:
        done = ledger.select("blob", F.explode("scans").alias("scan")).groupBy("blob").agg(F.collect_set("scan").alias("done"))
        blobs = (blobs.join(done, "blob", "left").withColumn("scans", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))))
                 .where(F.size("scans") > 0).select("blob", "text", "scans"))

    def scan(batch: pa.RecordBatch) -> dict:
        spans = [[{"kind": by_name[name].kind, "start": start, "end": end} for name in names for start, end in by_name[name].find(text)]
                 for text, names in zip(batch["text"].to_pylist(), batch["scans"].to_pylist(), strict=True)]
        return {"blob": batch["blob"], "scans": batch["scans"], "spans": spans}

    return map_slices(blobs, scan, LEDGER)


def update_ledger(versions: DataFrame, path: str) -> DataFrame:
    """Scan what the ledger at ``path`` does not cover, append it there, and return the whole ledger.

    The first run makes the ledger. Runs at the same time can scan a text twice; that changes no finding.
    """
    spark = versions.sparkSession
    try:
        ledger = spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    scan_unseen(versions, ledger).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def findings(versions: DataFrame, ledger: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``path`` and ``spans`` for every row of ``versions``: what the current rules found in its text.

    Spans are ordered by start, then by the order of ``rules``. Rows that repeat
    a path, or have none, keep their own findings; a null text has none.
    """
    names = [f"{rule.kind}@{rule.version}" for rule in rules]
    order = F.array(*(F.lit(rule.kind) for rule in rules))
    # A text has as many different ledger rows as times that rules were added, at most.
    current = (ledger.where(F.arrays_overlap("scans", F.array(*map(F.lit, names)))).groupBy("blob")
               .agg(F.flatten(F.collect_set(F.struct("scans", "spans"))["spans"]).alias("spans")))
    ranked = F.transform("spans", lambda span: F.struct(
        span["start"].alias("start"), F.array_position(order, span["kind"]).alias("rank"), span["end"].alias("end"), span["kind"].alias("kind")))
    ordered = F.transform(F.array_sort(ranked), lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
    paths = versions.select(path, address(F.col("text")).alias("blob"))
    return paths.join(current.select("blob", ordered.alias("spans")), "blob").select(path, "spans")
