"""Exact duplicates: grace hashing, with complete texts compared in hash tables.

Records are dealt into buckets by a hash of their text. A task reads its bucket
into an open-addressing table (Python's ``dict``, which compares complete keys
where hashes agree). The records of a bucket that does not fit are written out
and dealt into buckets again with another hash, until every bucket fits. Each task that
reads documents merges equal texts first, so a text with very many copies
reaches its bucket once per task and not once per copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseport.llm.batches import UPPER
from caseport.session import stage

#: Bytes of distinct texts that a task's table holds.
TABLE_BYTES = 64 << 20
#: Rows that become Python objects at a time.
SLICE_ROWS = 256
RECORD = pa.schema([("text", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
SETTLED = RECORD.append(pa.field("digest", pa.string()))


class Groups(dict):
    """The largest id and the number of rows of each distinct text."""

    held = 0

    def add(self, texts: list[bytes], ids: list[int | None], sizes: list[int]) -> None:
        for text, own, size in zip(texts, ids, sizes, strict=True):
            group = self.get(text)
            if group is None:
                self[text] = [own, size]
                self.held += len(text)
            else:
                group[0] = own if group[0] is None else max(group[0], own if own is not None else group[0])
                group[1] += size

    def records(self) -> Iterator[pa.RecordBatch]:
        """All groups with their texts; the table is empty afterwards."""
        texts, groups = list(self), list(self.values())
        self.clear()
        self.held = 0
        for start in range(0, len(texts), SLICE_ROWS):
            part = groups[start:start + SLICE_ROWS]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts[start:start + SLICE_ROWS], pa.binary()), pa.array([own for own, _ in part], pa.int64()),
                 pa.array([size for _, size in part], pa.int64())], schema=RECORD)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, SLICE_ROWS) for batch in batches for start in range(0, batch.num_rows, SLICE_ROWS))


def merged_copies(documents: DataFrame, table_bytes: int) -> DataFrame:
    """Records of lower-cased texts (A-Z only), equal ones merged as far as a task's table reaches."""

    def merge(batches):
        groups = Groups()
        for batch in slices(batches):
            texts = [(text or b"").lower() for text in batch["text"].cast(pa.binary()).to_pylist()]
            groups.add(texts, batch["doc_id"].to_pylist(), [1] * len(texts))
            if groups.held > table_bytes:
                yield from groups.records()
        yield from groups.records()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(merge, "text binary, keep_id long, group_size long")


def settled_buckets(records: DataFrame, buckets: int, level: int, table_bytes: int) -> DataFrame:
    """Groups of two rows or more by the digest of their text; the records of buckets that do not fit keep their text."""

    def settle(batches):
        groups, fits = Groups(), True
        for batch in slices(batches):
            groups.add(*(batch[name].to_pylist() for name in RECORD.names))
            if groups.held > table_bytes and (len(groups) > 1 or not fits):
                fits = False
                yield from unfinished(groups)
        if not fits:
            yield from unfinished(groups)
            return
        found = [(own, size, hashlib.sha256(text).hexdigest()) for text, (own, size) in groups.items() if size > 1]
        ids, sizes, digests = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_pydict({"text": [None] * len(found), "keep_id": ids, "group_size": sizes, "digest": digests}, schema=SETTLED)

    def unfinished(groups):
        for batch in groups.records():
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.nulls(batch.num_rows, pa.string())], schema=SETTLED)

    dealt = records.repartition(buckets, F.xxhash64("text", F.lit(level)))
    return dealt.mapInArrow(settle, "text binary, keep_id long, group_size long, digest string")


def duplicate_groups(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Texts that several rows hold: ``digest`` (SHA-256 of the lower-cased text), ``keep_id`` and ``group_size``."""
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    records, found, level = merged_copies(documents, table_bytes), None, 0
    while True:
        settled = stage(settled_buckets(records, buckets, level, table_bytes), "buckets")
        whole = settled.where("digest is not null").select("digest", "keep_id", "group_size")
        found = whole if found is None else found.union(whole)
        records = settled.where("digest is null").drop("digest")
        left = records.agg(F.sum(F.octet_length("text"))).first()[0]
        if left is None:
            return found
        buckets, level = 1 + 4 * left // table_bytes, level + 1


def mark_duplicates(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Find the rows of ``documents`` (``doc_id``, ``text``) whose texts are equal but for the case of A-Z.

    Returns a row per document: ``doc_id``, ``keep_id`` (the largest id among
    equal texts), ``group_size``, ``kept`` (the document with that id) and
    ``text_sha256`` of the lower-cased text. A null text counts as empty. Rows
    without an id stay only where no equal text has one; rows that repeat an id
    and its text share its result. An empty table gives no rows; other columns
    are ignored.
    """
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, UPPER.lower())
    rows = documents.select(F.col("doc_id").cast("long"), F.sha2(text, 256).alias("digest"))
    joined = rows.join(duplicate_groups(documents, table_bytes), "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))
