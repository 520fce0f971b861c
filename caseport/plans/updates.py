"""Bring tests up to date whose source case was edited after their creation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseport.operators.mapping import GROUP_FIELDS, CodeTables, field_group, test_record
from caseport.operators.steps import build_steps
from caseport.plans.sinks import write_report
from caseport.plans.verification import chosen_versions, edited_tests
from caseport.session import stage, unstage

STEPS = "array<struct<action:string,data:string,result:string>>"


def mapped_versions(versions: DataFrame, tables: CodeTables) -> DataFrame:
    """Each version (``seq``) of a case as the target would hold it: its ``record`` as text by field name, and its ``steps``."""
    fields = versions.select("seq", "project", (F.col("title").isNotNull() & F.col("fetch_error").isNull()).alias("sound"), *test_record(versions, tables))
    names = sorted(set(fields.columns) - {"seq", "project", "sound", "case_ref"})
    texts = [(F.get("labels", 0) if name == "labels" else F.col(name).cast("string")).alias(name) for name in names]
    own = build_steps(versions.withColumn("id", F.col("seq"))).groupBy(F.col("case_id").alias("seq")).agg(
        F.array_sort(F.collect_list(F.struct("position", "action", "data", "result"))).alias("steps"))
    steps = F.coalesce(F.transform("steps", lambda step: step.dropFields("position")), F.array().cast(STEPS))
    return fields.join(own, "seq", "left").select("seq", "project", "sound", F.struct(*texts).alias("record"), steps.alias("steps"))


def differences(edited: DataFrame, mapped: DataFrame) -> DataFrame:
    """Fields and steps in which the current version of each edited test's case differs from the migrated one.

    Everything differs where no version from before the creation landed. ``steps``
    is null if none differs. Edits that map to the same values give no row, nor do
    cases without a title or that could not be read. Migrated versions are joined
    by both numbers, so that tests without one spread over all tasks.
    """
    names = mapped.schema["record"].dataType.names
    now = mapped.where("sound").select(F.col("seq").alias("current_seq"), "project", F.col("record").alias("now"), F.col("steps").alias("steps_now"))
    then = mapped.select(F.col("seq").alias("migrated_seq"), F.col("record").alias("then"), F.col("steps").alias("steps_then"))
    then = edited.select("current_seq", "migrated_seq").distinct().join(then, "migrated_seq")
    both = edited.join(now, "current_seq").join(then, ["current_seq", "migrated_seq"], "left")
    new = F.col("migrated_seq").isNull()
    fields = F.array_compact(F.array(*(
        F.when(new | ~F.col(f"now.{name}").eqNullSafe(F.col(f"then.{name}")), F.struct(F.lit(name).alias("name"), F.col(f"now.{name}").alias("value"))) for name in names)))
    steps = F.when(new | ~F.col("steps_now").eqNullSafe(F.col("steps_then")), F.col("steps_now"))
    return both.select("issue_id", "target_key", F.col("id").alias("case_id"), "project", fields.alias("fields"), steps.alias("steps")).where(
        (F.size("fields") > 0) | F.col("steps").isNotNull())


def documents(changes: DataFrame, tables: CodeTables) -> DataFrame:
    """One JSON document (``value``) per test, without the fields that its case's project lacks.

    A field that was emptied stays, as null: the target has to empty it too.
    """
    group = field_group(tables, F.col("project"))
    lacking = F.array_compact(F.array(*(F.when(group != own, F.lit(name)) for own, names in GROUP_FIELDS.items() for name in names)))
    own = changes.withColumn("lacking", lacking).withColumn("fields", F.expr("filter(fields, field -> not array_contains(lacking, field.name))"))
    sent = own.where((F.size("fields") > 0) | F.col("steps").isNotNull())
    return sent.select(F.to_json(F.struct("issue_id", "target_key", F.map_from_entries("fields").alias("fields"), "steps")).alias("value"))


def update_documents(versions: DataFrame, issues: DataFrame, mappings: DataFrame, out_folder: str, run_ts: datetime | None = None) -> dict[str, str]:
    """Write the differences of every test whose case was edited, as a table and as JSON documents.

    ``versions`` holds every landed version of the cases; only those that an
    edited test needs are mapped, once each.
    """
    tables = CodeTables(mappings)
    edited = stage(edited_tests(versions, issues))
    chosen = stage(chosen_versions(versions, edited))
    mapped = stage(mapped_versions(chosen, tables))
    path = write_report(differences(edited, mapped), out_folder, "update_documents", run_ts=run_ts)
    for table in (edited, chosen, mapped):
        unstage(table)
    lines = path.removesuffix(".parquet") + ".json"
    documents(versions.sparkSession.read.parquet(path), tables).write.mode("errorifexists").text(lines)
    return {"documents": path, "json": lines}
