"""Replies to earlier writes (``receipts``): parsing, verdicts and progress.

A reply body is JSON text that may be an error list, truncated or null; it is
parsed once with ``try_parse_json`` into a variant, and every verdict is a
built-in expression on it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseport.operators.ordering import pick_per_key, running_totals

ERRORS_TYPE = "array<struct<message:string>>"


def reply_fields(body: Column) -> dict[str, Column]:
    """Expressions describing a reply body: data, the folder made, errors, key."""
    v = F.try_parse_json(body)

    def present(path: str) -> Column:
        found = F.try_variant_get(v, path, "variant")
        return found.isNotNull() & ~F.coalesce(F.is_variant_null(found), F.lit(False))

    errors = F.try_variant_get(v, "$.errors", ERRORS_TYPE)
    has_errors = F.coalesce(F.size(errors), F.lit(0)) > 0
    already = F.coalesce(F.exists(errors, lambda e: F.lower(e.getField("message")).contains("already exists")),
                         F.lit(False))
    first_already = F.get(F.filter(errors, lambda e: F.lower(e.getField("message")).contains("already exists")), 0)
    return {
        "has_data": present("$.data"),
        "has_folder": present("$.data.createFolder"),
        "has_errors": has_errors,
        "already_exists": already,
        "already_message": first_already.getField("message"),
        "first_error": F.get(errors, 0).getField("message"),
        "key": F.try_variant_get(v, "$.key", "string"),
    }


def latest_replies(receipts: DataFrame) -> DataFrame:
    """The last reply of every write (largest ``ts`` per ``op_id``)."""
    return pick_per_key(receipts, ["op_id"], [F.col("ts")], keep="last")


def with_reply_fields(receipts: DataFrame) -> DataFrame:
    fields = reply_fields(F.col("body"))
    return receipts.select("*", *[c.alias(f"r_{n}") for n, c in fields.items()])


def write_ok(df: DataFrame) -> Column:
    """A GraphQL-style write succeeded: status 200, data, and no errors (needs reply fields)."""
    return (F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("r_has_data") & ~F.col("r_has_errors")
            & F.col("exception").isNull())


def reply_outcomes(receipts: DataFrame) -> DataFrame:
    """Every reply with its ``outcome`` (success, already_exists, failed or error), a ``reason`` and the ``target_key`` made."""
    r = with_reply_fields(receipts)
    status = F.col("http_status")
    allowed = F.when(F.col("kind") == "upload_attachment", status.isin(200, 201)).otherwise(status == 200)
    key = F.col("r_key")
    is_create = F.col("kind") == "create_issue"
    has_key = key.isNotNull() & (key != "")
    outcome = (F.when(F.col("exception").isNotNull(), "error")
               .when(~F.coalesce(allowed, F.lit(False)), "error")
               .when(F.col("r_already_exists"), "already_exists")
               .when(F.col("r_has_errors"), "failed")
               .when(is_create, F.when(has_key, "success").otherwise("failed"))
               .when(F.col("kind") == "upload_attachment", "success")
               .when(F.col("r_has_data"), "success")
               .otherwise("failed"))
    reason = (F.when(F.col("exception").isNotNull(), F.col("exception"))
              .when(~F.coalesce(allowed, F.lit(False)),
                    F.concat(F.lit("HTTP "), F.coalesce(status.cast("string"), F.lit("null"))))
              .when(F.col("r_already_exists"), F.col("r_already_message"))
              .when(F.col("r_has_errors"), F.col("r_first_error"))
              .when(is_create, F.when(has_key, F.lit(None)).otherwise(F.lit("no key")))
              .when(F.col("kind") == "upload_attachment", F.lit(None))
              .when(F.col("r_has_data"), F.lit(None))
              .otherwise(F.lit("empty response")))
    target_key = F.when(is_create & (outcome == "success"), key)
    return r.select(*receipts.columns, outcome.alias("outcome"), reason.cast("string").alias("reason"), target_key.alias("target_key"))


def classify_receipts(receipts: DataFrame) -> DataFrame:
    """One outcome per write, that of its last reply, with a reason."""
    return reply_outcomes(latest_replies(receipts)).select("op_id", "kind", "entity_id", "op_seq", "outcome", "reason", "target_key")


def mark_cached_folders(receipts: DataFrame) -> DataFrame:
    """Every folder-ensure reply, marked cached once an earlier reply ensured the same folder.

    The earliest successful reply per folder is found by a grouped minimum
    (partial aggregation, so a folder ensured by many rows is no hot spot) and
    joined back, instead of a window over each folder's rows.
    """
    f = with_reply_fields(receipts.where(F.col("kind") == "create_folder"))
    ok = ((F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("r_has_data") & ~F.col("r_has_errors"))
          | F.col("r_already_exists"))
    f = f.select("op_id", "ts", "entity_id", ok.alias("ok"))
    first_ok = (f.where("ok").groupBy("entity_id")
                .agg(F.min(F.struct("ts", "op_id")).alias("_first")))
    out = f.join(first_ok, "entity_id", "left")
    cached = F.coalesce(F.struct("ts", "op_id") > F.col("_first"), F.lit(False))
    return out.select("op_id", "ts", "entity_id", "ok", cached.alias("cached"))


def running_progress(receipts: DataFrame, every: int = 25, start: datetime | str | None = None) -> DataFrame:
    """Running successes and failures, percent, rate and ETA at every Nth and the last reply.

    Replies are taken in (ts, op_id) order; rate is processed / seconds since
    ``start`` and ETA is remaining / rate, each 0 when its divisor is not positive.
    """
    ok = F.col("http_status").isin(200, 201) & F.col("exception").isNull()
    base = receipts.select("ts", "op_id", F.coalesce(ok, F.lit(False)).cast("long").alias("_ok"))
    total = base.count()
    numbered = running_totals(base, ["ts", "op_id"], {"successes": F.col("_ok")}, row_col="processed")
    t0 = F.lit(start).cast("timestamp") if start is not None else F.lit(None).cast("timestamp")
    elapsed = (F.unix_micros("ts") - F.unix_micros(t0)) / F.lit(1_000_000.0)
    p = F.col("processed")
    rate = F.when(elapsed > 0, p / elapsed).otherwise(F.lit(0.0))
    eta = F.when(F.col("rate") > 0, (F.lit(total) - p) / F.col("rate")).otherwise(F.lit(0.0))
    return (numbered.where((p % every == 0) | (p == total))
            .withColumn("rate", rate)
            .select(p.cast("long").alias("processed"), F.col("successes").cast("long"),
                    (p - F.col("successes")).cast("long").alias("failures"),
                    (F.lit(100.0) * p / F.lit(total)).alias("percent"), "rate", eta.alias("eta")))


def latest_by_entity(receipts: DataFrame, kind: str) -> DataFrame:
    """Last reply (largest ``ts``) per entity for writes of one kind, with reply fields and ``ok``."""
    r = receipts.where(F.col("kind") == kind)
    r = with_reply_fields(pick_per_key(r, ["entity_id"], [F.col("ts"), F.col("op_id")], keep="last"))
    return r.withColumn("ok", F.coalesce(write_ok(r), F.lit(False)))


def write_outcomes_by_entity(receipts: DataFrame, kind: str) -> DataFrame:
    """Per entity: number of writes of one kind and how many were refused (last reply per write).

    A step write is accepted with status 200 and no errors; its reply may be empty.
    """
    r = with_reply_fields(latest_replies(receipts.where(F.col("kind") == kind)))
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False)) & ~F.col("r_has_errors") & F.col("exception").isNull()
    return r.groupBy("entity_id").agg(F.count(F.lit(1)).alias("writes"),
                                      F.count_if(~ok).alias("refused"))
