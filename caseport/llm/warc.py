"""Write web captures as WARC archives, read archives, and put each capture's records together.

A capture is a response (or a revisit, where an equal payload is archived
elsewhere) with the requests and the metadata that name it as concurrent.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseport.llm.batches import BROADCAST_ROWS, let
from caseport.session import stage

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Header of each column of a record.
HEADERS = {
    "record_id": "WARC-Record-ID", "type": "WARC-Type", "uri": "WARC-Target-URI", "concurrent_to": "WARC-Concurrent-To",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type"}
#: A record can be concurrent to several others, with a header for each.
REPEATED = "concurrent_to"
RECORD = ", ".join(f"{name} {'array<string>' if name == REPEATED else 'string'}" for name in HEADERS) + ", block binary"
END = "\r\n"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in base 32: each 5 hexadecimal digits are 4 digits of 5 bits."""

    def written(sha1: Column) -> Column:
        digits = [F.lpad(F.conv(F.substring(sha1, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
        return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)

    return let(F.sha1(payload), written)


def record_id(*parts: Column) -> Column:
    """A record's URN, made from what identifies it."""
    digest = F.md5(F.concat_ws("|", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def mark_revisits(captures: DataFrame, row: str, key: str, payload: str, smallest: int = 0) -> DataFrame:
    """``captures`` with ``original``: for a payload that another row holds too, the ``row`` with the largest ``key`` among these.

    Payloads under ``smallest`` bytes, and that row's own, have none. A null
    payload is an empty one; a null key is the smallest, and of equal keys the
    one with the largest ``row`` counts. ``row`` is unique.
    """
    described = captures.select(row, key, F.sha1(F.coalesce(payload, F.lit(""))).alias("digest"), F.octet_length(F.coalesce(payload, F.lit(""))).alias("size"))
    described = described.where(F.col("size") >= smallest)
    last = described.groupBy("digest").agg(F.max(F.struct(key, row))[row].alias("original"), F.count("*").alias("copies")).where("copies > 1")
    revisits = stage(described.join(last, "digest").where(F.col(row) != F.col("original")).select(row, "original"), "revisits")
    few = revisits.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return captures.join(F.broadcast(revisits) if few else revisits, row, "left")


def page_records(pages: DataFrame) -> DataFrame:
    """The records of captured ``pages`` (``page_id``, ``url``, ``html`` and the ``request`` that was sent).

    Each row gives a request, a response (a revisit if its payload is archived
    with another page) and a metadata record that names the page, also where ids
    repeat or are null.
    """
    numbered = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), "request")
    marked = mark_revisits(stage(numbered.withColumn("row", F.monotonically_increasing_id()), "pages"), "row", "page_id", "html")
    own = F.col("row").cast("string")
    response = record_id(F.lit("response"), own)
    revisit = F.col("original").isNotNull()
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    shapes = [
        {"record_id": record_id(F.lit("request"), own), "type": F.lit("request"), "concurrent_to": F.array(response),
         "content_type": F.lit("application/http;msgtype=request"), "block": F.col("request")},
        {"record_id": response, "type": F.when(revisit, "revisit").otherwise("response"), "payload_digest": F.concat(F.lit("sha1:"), payload_digest(F.col("html"))),
         "refers_to": F.when(revisit, record_id(F.lit("response"), F.col("original").cast("string"))),
         "content_type": F.lit("application/http;msgtype=response"), "block": F.when(revisit, http).otherwise(F.concat(http, "html"))},
        {"record_id": record_id(F.lit("metadata"), own), "type": F.lit("metadata"), "concurrent_to": F.array(response),
         "content_type": F.lit("application/warc-fields"), "block": F.concat(F.lit("page: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")))}]
    absent = {REPEATED: F.lit(None).cast("array<string>")}
    records = F.array(*(F.struct(*((shape | {"uri": F.col("url")}).get(name, absent.get(name, F.lit(None).cast("string"))).alias(name)
                                   for name in [*HEADERS, "block"])) for shape in shapes))
    return marked.select(F.inline(records))


def write_archives(records: DataFrame, folder: str, records_per_file: int = 5_000) -> None:
    """Write ``records`` (columns of ``HEADERS``, and ``block`` as string or binary) as compressed archives in a new folder.

    Null columns have no header. Line breaks in a header's value become spaces.
    """
    def header_of(name: str) -> Column:
        header = f"{HEADERS[name]}: "
        if name != REPEATED:
            return F.concat(F.lit(header), F.regexp_replace(name, "[\r\n]+", " "))
        # Joined by a character that no header can hold, as functions on array elements aren't compiled.
        values = F.regexp_replace(F.array_join(name, "\0"), "[\r\n]+", " ")
        return F.when(F.size(name) > 0, F.concat(F.lit(header), F.replace(values, F.lit("\0"), F.lit(END + header))))

    headers = map(header_of, HEADERS)
    block = F.coalesce(F.col("block").cast("string"), F.lit(""))
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    whole = F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *headers, size), F.lit(END * 2), block)
    (records.select(whole.alias("value")).write.option("lineSep", END * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def parse_archive(archive: BinaryIO) -> Iterator[dict]:
    """The records of one archive, in order, one in memory at a time."""
    names = {header: name for name, header in HEADERS.items()}
    while start := archive.readline():
        if not start.strip():
            continue
        record, size = dict.fromkeys(HEADERS), 0
        while line := archive.readline().rstrip(b"\r\n").decode("utf-8", "replace"):
            header, _, value = line.partition(": ")
            name = names.get(header)
            if header == "Content-Length":
                size = int(value)
            elif name == REPEATED:
                record[name] = [*(record[name] or []), value]
            elif name:
                record[name] = value
        yield record | {"block": archive.read(size)}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``; each archive is read by one task, as a stream."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for record in parse_archive(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    held.append(record)
                    size += len(record["block"])
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(read, RECORD)


def http_payload(block: Column) -> Column:
    """What follows the header of an HTTP message; all of a block without one."""
    text = block.cast("string")
    return F.when(F.startswith(text, F.lit("HTTP/")), F.substring(text, F.instr(text, END * 2) + 4, F.length(text))).otherwise(text)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id``, its ``response``, and arrays of its ``requests`` and ``metadata`` records.

    A request or metadata record belongs to every record that it names as
    concurrent. What a capture lacks is null or empty, so a request without a
    response is still a row; records that are repeated count once, and records
    with neither an id nor a concurrent one are captures of their own.
    """
    answered = F.col("type").isin("response", "revisit")
    named = F.when(~answered & (F.size("concurrent_to") > 0), F.col("concurrent_to")).otherwise(F.array(F.coalesce("record_id", F.uuid())))
    rows = records.select(F.explode(named).alias("capture_id"), F.when(answered, "response").otherwise(F.col("type")).alias("kind"), F.struct("*").alias("record"))

    def of(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("record"))

    return rows.groupBy("capture_id").agg(F.any_value(of("response"), F.lit(True)).alias("response"), F.array_distinct(F.collect_list(of("request"))).alias("requests"),
                                          F.array_distinct(F.collect_list(of("metadata"))).alias("metadata"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of :func:`page_records` in ``folder`` tell of each page.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the whole
    payload, ``record_type`` and, for revisits, ``refers_to``: the page whose
    record holds the payload. An empty folder gives no rows.
    """
    payload = http_payload(F.col("block"))
    # Sizes and digests of what was read take the payloads' place before records meet.
    records = read_archives(spark, folder).withColumns({
        "payload_bytes": F.octet_length(payload).cast("long"),
        "digest": F.when(F.col("type") == "revisit", F.substring_index("payload_digest", ":", -1)).otherwise(payload_digest(payload)),
        "page_id": F.when(F.col("type") == "metadata", F.substring_index(F.col("block").cast("string"), ": ", -1).try_cast("long"))}).drop("block")
    captures = stage(assemble(records).select("capture_id", F.get("metadata", 0)["page_id"].alias("page_id"), "response"), "captures")
    originals = captures.where("response.type = 'response'").select(
        F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to"), F.col("response.payload_bytes").alias("original_bytes"))
    joined = captures.join(originals, F.col("response.refers_to") == F.col("original"), "left")
    return joined.select("page_id", F.coalesce("original_bytes", "response.payload_bytes").alias("payload_bytes"), F.col("response.digest").alias("payload_digest"),
                         F.col("response.type").alias("record_type"), "refers_to")
