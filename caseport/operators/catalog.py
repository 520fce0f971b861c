"""Field catalogs of the target (per project and issue type) and of the source.

Catalog rows are nested (arrays of maps of structs); each operator works row
locally with ``explode`` / higher-order functions, so nothing is regrouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseport.functions.text import ustrip

# Field names checked by the catalog audit when none are given.
DEFAULT_WANTED_FIELDS = ("Priority", "Automation Status", "Test Level", "Device", "Squad")


def _issue_types(target_fields: DataFrame) -> DataFrame:
    return target_fields.select("project", F.explode("issuetypes").alias("it")).select(
        "project", F.col("it.name").alias("issue_type"), F.col("it.fields").alias("fields"))


def _fields(target_fields: DataFrame) -> DataFrame:
    return _issue_types(target_fields).select(
        "project", "issue_type", F.explode("fields").alias("field_id", "f")).select(
        "project", "issue_type", "field_id", F.col("f.name").alias("field_name"),
        F.col("f.allowedValues").alias("options"))


def option_label(o: Column) -> Column:
    """An option's label: its value, else its name, else ``?``."""
    return F.coalesce(o.getField("value"), o.getField("name"), F.lit("?"))


def explode_target_fields(target_fields: DataFrame) -> DataFrame:
    """One row per project, issue type, field and option (one bare row for a field without options)."""
    f = _fields(target_fields)
    return f.select("project", "issue_type", "field_id", "field_name",
                    F.posexplode_outer("options").alias("position", "o")).select(
        "project", "issue_type", "field_id", "field_name", F.col("position").cast("int"),
        F.col("o.id").alias("option_id"), F.when(F.col("o").isNotNull(), option_label(F.col("o"))).alias("label"))


def filter_options(target_fields: DataFrame, field_id: str, prefixes: Sequence[str]) -> DataFrame:
    """Options of field ``field_id`` whose label starts with ``<prefix> >``; other fields pass."""
    rows = explode_target_fields(target_fields).where(F.col("position").isNotNull())
    ok = F.lit(False)
    for p in prefixes:
        ok = ok | F.col("label").startswith(f"{p} >")
    keep = (F.col("field_id") != field_id) | ok
    return rows.where(keep).select("project", "issue_type", "field_id", "position", "label")


def preview_options(target_fields: DataFrame, k: int = 5) -> DataFrame:
    """For each custom field, its option count and first ``k`` options as ``id=label``."""
    f = _fields(target_fields).where(F.col("field_id").startswith("customfield_"))
    opts = F.coalesce("options", F.array().cast("array<struct<id:string,value:string,name:string>>"))
    preview = F.array_join(F.transform(F.slice(opts, 1, k), lambda o: F.concat(
        F.coalesce(o.getField("id"), F.lit("None")), F.lit("="), option_label(o))), ", ")
    return f.select("project", "issue_type", "field_id", F.col("field_name").alias("name"),
                    F.size(opts).cast("int").alias("option_count"), preview.alias("preview"))


def audit_fields(target_fields: DataFrame, wanted: Sequence[str] = DEFAULT_WANTED_FIELDS) -> DataFrame:
    """Per project, issue type and wanted field name: absent, no_options or has_options."""
    it = _issue_types(target_fields).select(
        "project", "issue_type", "fields", F.explode(F.array(*[F.lit(w) for w in wanted])).alias("field"))
    matching = F.map_filter(F.coalesce("fields", F.create_map().cast(
        "map<string,struct<name:string,allowedValues:array<struct<id:string,value:string,name:string>>>>")),
        lambda k, v: v.getField("name") == F.col("field"))
    fid = F.array_min(F.map_keys(matching))
    out = it.select("project", "issue_type", "field", fid.alias("field_id"),
                    F.element_at(matching, fid).getField("allowedValues").alias("opts"))
    n = F.coalesce(F.size("opts"), F.lit(0))
    state = (F.when(F.col("field_id").isNull(), "absent").when(n == 0, "no_options").otherwise("has_options"))
    return out.select("project", "issue_type", "field", state.alias("state"), "field_id",
                      n.cast("int").alias("options"))


# Source custom field kinds by type id, as the source tracker numbers them.
SOURCE_FIELD_TYPES = {1: "String", 2: "Integer", 3: "Text", 4: "URL", 5: "Checkbox", 6: "Dropdown",
                      7: "User", 8: "Date", 9: "Milestone", 10: "Steps", 11: "Step Results",
                      12: "Multi-select"}


def explode_source_fields(source_fields: DataFrame) -> DataFrame:
    """Label, type name and option lines of every source custom field.

    Dropdown (6) and multi-select (12) fields give one row per stripped,
    non-blank option line of each configuration; checkbox (5) gives one bare
    row; other kinds are listed with no option.
    """
    names = F.create_map(*[F.lit(x) for kv in SOURCE_FIELD_TYPES.items() for x in kv])
    type_name = F.coalesce(F.try_element_at(names, F.col("type_id")),
                           F.concat(F.lit("type_"), F.col("type_id").cast("string")))
    base = source_fields.select("system_name", "label", "type_id", type_name.alias("type_name"), "configs")
    listed = F.col("type_id").isin(6, 12)
    lines = F.flatten(F.transform(F.coalesce("configs", F.array()), lambda c: F.coalesce(
        F.split(c.getField("options").getField("items"), r"\r?\n", -1), F.array().cast("array<string>"))))
    opts = F.filter(F.transform(lines, lambda x: ustrip(x)), lambda x: x != "")
    return base.select("system_name", "label", "type_id", "type_name",
                       F.explode_outer(F.when(listed, opts)).alias("option"))


def fields_in_scope(source_fields: DataFrame, project_id: int) -> DataFrame:
    """Field configurations that apply to one project: global, listing no project, or listing it."""
    cfg = source_fields.select("system_name", "label", F.posexplode("configs").alias("config_pos", "c"))
    ctx = F.col("c.context")
    ids = ctx.getField("project_ids")
    applies = (F.coalesce(ctx.getField("is_global"), F.lit(False))
               | (F.coalesce(F.size(ids), F.lit(0)) <= 0)
               | F.coalesce(F.array_contains(ids, F.lit(project_id)), F.lit(False)))
    return cfg.where(applies).select("system_name", "label", F.col("config_pos").cast("int"),
                                     F.col("c.options.items").alias("options"))


#: Mapped columns of a test record that hold option ids, and the target fields that offer these.
OPTION_FIELDS = {"automation_status": "Automation Status", "test_level": "Test Level", "device": "Device",
                 "sign_off": "Lead Sign-off", "hardware": "Hardware Dependent", "squad": "Squad"}
NO_CHOICE = "-1"


def preflight_options(issues: DataFrame, target_fields: DataFrame, issue_type: str = "Test") -> DataFrame:
    """Whether each target project offers the option ids that the test records in ``issues`` hold.

    The records' columns become rows and are counted by value first, so the
    nested catalogue meets a few counts and not the records.
    """
    values = F.array(*(F.struct(F.lit(field).alias("field"), F.col(column).alias("option_id")) for column, field in OPTION_FIELDS.items()))
    used = issues.select(F.inline(values)).where(F.col("option_id") != NO_CHOICE).groupBy("field", "option_id").agg(F.count("*").alias("cases"))
    offered = (_fields(target_fields).where(F.col("issue_type") == issue_type).groupBy("project", F.col("field_name").alias("field"))
               .agg(F.array_distinct(F.flatten(F.collect_list(F.transform("options", lambda option: option["id"])))).alias("ids"),
                    F.max(F.size("options")).alias("options")))
    wanted = target_fields.select("project").distinct().withColumn("field", F.explode(F.lit([*OPTION_FIELDS.values()])))
    rows = wanted.join(used, "field").join(offered, ["project", "field"], "left")
    state = (F.when(F.col("ids").isNull(), "No Field").when(F.coalesce("options", F.lit(0)) <= 0, "No Options")
             .when(F.coalesce(F.array_contains("ids", F.col("option_id")), F.lit(False)), "Offered").otherwise("Not Offered"))
    return rows.select("project", "field", "option_id", "cases", state.alias("state"))
