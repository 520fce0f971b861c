"""Reports over the source snapshot: cases, sections, steps, attachments and code mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseport.functions.html import html_to_text as html_text
from caseport.functions.text import normalise_case_id
from caseport.operators import catalog, hierarchy, mapping, matching, steps, summaries
from caseport.operators.filters import find_cases as _find_cases
from caseport.operators.mapping import CodeTables
from caseport.operators.ordering import latest
from caseport.plans.writes import uploads_needed
from caseport.sources.snapshots import Snapshot

ROOT = "root"  # name of the target repository folder the source tree goes under


def _cases(spark: SparkSession, base: str) -> DataFrame:
    return latest(Snapshot(spark, base).cases)


def _sections(spark: SparkSession, base: str) -> DataFrame:
    return latest(Snapshot(spark, base).sections)


def latest_cases(spark: SparkSession, base: str) -> DataFrame:
    """The current version of every source case."""
    return _cases(spark, base).select("id", "project", "section_id", "title", "updated_on", "seq")


def find_cases(spark: SparkSession, base: str) -> DataFrame:
    """Current cases, in every project and suite, whose title holds the usual 'Verify that' phrase."""
    return _find_cases(_cases(spark, base), None, None, title="Verify that").select("id", "section_id", "title")


def html_to_text(spark: SparkSession, base: str) -> DataFrame:
    """Plain-text description and preconditions of every current case."""
    return _cases(spark, base).select(F.col("id").alias("case_id"), html_text("description").alias("description"),
                                      html_text("preconds").alias("preconditions"))


def build_steps(spark: SparkSession, base: str) -> DataFrame:
    """Target steps of every current case."""
    return steps.build_steps(_cases(spark, base))


def step_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored and effective steps of every current case."""
    return steps.step_counts(_cases(spark, base))


def attach_step_files(spark: SparkSession, base: str) -> DataFrame:
    """Available files, in order, of every step that links any."""
    return steps.attach_step_files(_cases(spark, base), Snapshot(spark, base).attachments)


def attachment_upload_plan(spark: SparkSession, base: str) -> DataFrame:
    """Files still to upload for preconditions and steps after the replies so far, with their bytes."""
    snap = Snapshot(spark, base)
    return uploads_needed(_cases(spark, base), snap.attachments, snap.receipts)


def preflight_options(spark: SparkSession, base: str) -> DataFrame:
    """Option ids that the current cases map to, and whether each target project offers them."""
    snap = Snapshot(spark, base)
    return catalog.preflight_options(mapping.build_test_issues(_cases(spark, base), CodeTables(snap.mappings)), snap.target_fields)


def precondition_files(spark: SparkSession, base: str) -> DataFrame:
    """Uploads needed for files linked from preconditions."""
    return steps.precondition_files(_cases(spark, base), Snapshot(spark, base).attachments)


def needed_attachments(spark: SparkSession, base: str) -> DataFrame:
    """Attachment ids the current cases link, whether fetched, and by how many cases."""
    return steps.needed_attachments(_cases(spark, base), Snapshot(spark, base).attachments)


def attachment_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per linking case: files referenced, available, and over 500 KB."""
    return steps.attachment_stats(_cases(spark, base), Snapshot(spark, base).attachments, max_kb=500)


def encode_attachments(spark: SparkSession, base: str) -> DataFrame:
    """Upload payload of every usable attachment."""
    return steps.encode_attachments(Snapshot(spark, base).attachments)


def attachment_files(spark: SparkSession, base: str) -> DataFrame:
    """File name, size and refetch flag of every attachment."""
    return steps.attachment_files(Snapshot(spark, base).attachments)


def build_folder_paths(spark: SparkSession, base: str) -> DataFrame:
    """Folder path and depth of every current section."""
    return hierarchy.build_folder_paths(_sections(spark, base))


def place_cases(spark: SparkSession, base: str) -> DataFrame:
    """Target folder of every current case whose section is landed."""
    paths = hierarchy.build_folder_paths(_sections(spark, base))
    return matching.place_cases(_cases(spark, base), paths, ROOT)


def section_case_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current cases per landed section, and per suite."""
    return summaries.section_case_counts(_sections(spark, base), _cases(spark, base))


def resolve_section_paths(spark: SparkSession, base: str) -> DataFrame:
    """Report folders walked down the source tree from its first root section."""
    snap = Snapshot(spark, base)
    sections = latest(snap.sections)
    root = sections.where(F.col("parent_id").isNull()).agg(F.min("id")).first()[0]
    return hierarchy.resolve_section_paths(snap.migration_report, sections, root)


def _mapped(spark: SparkSession, base: str):
    snap = Snapshot(spark, base)
    return latest(snap.cases), CodeTables(snap.mappings)


def recode(spark: SparkSession, base: str) -> DataFrame:
    """Brand code of every current case in the brand table, 'Unknown' when not found."""
    cases, tables = _mapped(spark, base)
    return cases.select(F.col("id").alias("case_id"), F.col("brand").alias("code"),
                        mapping.recode(cases, "brand", tables, "brand", "Unknown").alias("value"))


def map_priority(spark: SparkSession, base: str) -> DataFrame:
    cases, tables = _mapped(spark, base)
    return cases.select(F.col("id").alias("case_id"), "project", mapping.priority(cases, tables).alias("priority"))


def map_automation_status(spark: SparkSession, base: str) -> DataFrame:
    cases, tables = _mapped(spark, base)
    return cases.select(F.col("id").alias("case_id"), "project",
                        mapping.automation_status(cases, tables).alias("automation_status"))


def map_test_level(spark: SparkSession, base: str) -> DataFrame:
    cases, tables = _mapped(spark, base)
    return cases.select(F.col("id").alias("case_id"), mapping.test_level(tables).alias("test_level"))


def map_device(spark: SparkSession, base: str) -> DataFrame:
    cases, tables = _mapped(spark, base)
    kind, option, error = mapping.device(tables)
    return cases.select(F.col("id").alias("case_id"), kind.alias("kind"), option.alias("option_id"),
                        error.alias("error"))


def map_brand_feature(spark: SparkSession, base: str) -> DataFrame:
    cases, tables = _mapped(spark, base)
    scope = cases.where(F.col("project").isin(mapping.projects_in_group(tables, "brand")))
    return scope.select(F.col("id").alias("case_id"), mapping.brand_labels(tables).alias("labels"),
                        mapping.feature(tables).alias("feature"))


def map_ownership(spark: SparkSession, base: str) -> DataFrame:
    cases, tables = _mapped(spark, base)
    scope = cases.where(F.col("project").isin(mapping.projects_in_group(tables, "ownership")))
    sign_off, hardware, squad = mapping.ownership(scope, tables)
    return scope.select(F.col("id").alias("case_id"), sign_off.alias("sign_off"), hardware.alias("hardware"),
                        squad.alias("squad"))


def build_test_issues(spark: SparkSession, base: str) -> DataFrame:
    cases, tables = _mapped(spark, base)
    return mapping.build_test_issues(cases, tables)


def missing_ids(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return matching.missing_ids(snap.cases, snap.migration_report)


def unmigrated_rows(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return matching.unmigrated_rows(snap.cases, snap.migration_report).select("seq", "case_id")


def enrich_worklist(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return matching.enrich_worklist(snap.migration_report, latest(snap.cases))


def audit_fields(spark: SparkSession, base: str) -> DataFrame:
    return catalog.audit_fields(Snapshot(spark, base).target_fields)


def explode_target_fields(spark: SparkSession, base: str) -> DataFrame:
    return catalog.explode_target_fields(Snapshot(spark, base).target_fields)


def filter_options(spark: SparkSession, base: str) -> DataFrame:
    """Options of the priority field (customfield_20100) limited to the 'Priority >' group."""
    return catalog.filter_options(Snapshot(spark, base).target_fields, "customfield_20100", ["Priority"])


def preview_options(spark: SparkSession, base: str) -> DataFrame:
    return catalog.preview_options(Snapshot(spark, base).target_fields, k=5)


def pending_cases(spark: SparkSession, base: str) -> DataFrame:
    """Current cases not yet in the migration report, with the target folder each should go to.

    Report ids count however they are written: padded, with or without a
    prefix of either case. Cases whose section is not landed have no folder and
    drop out.
    """
    snap = Snapshot(spark, base)
    reported = snap.migration_report.select(normalise_case_id("source_id")["number"].alias("case_id"))
    paths = hierarchy.build_folder_paths(latest(snap.sections)).select("section_id", "path")
    return (latest(snap.cases).join(paths, "section_id")
            .select(F.col("id").alias("case_id"), "title", F.concat(F.lit(f"/{ROOT}/"), F.col("path")).alias("folder"))
            .join(reported, "case_id", "left_anti"))


def suite_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per suite: current cases planned, created, failed and created with their steps, from the replies."""
    return summaries.suite_progress(_cases(spark, base), Snapshot(spark, base).receipts)
