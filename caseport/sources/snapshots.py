"""Declared schemas of the landed snapshot tables and their readers.

Snapshots are read with a declared schema (no inference), so Parquet column
pruning and predicate pushdown reach the scan and a drifting file fails loudly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "sections": "id bigint, parent_id bigint, suite_id bigint, name string, seq bigint",
    "cases": (
        "id bigint, project string, suite_id bigint, section_id bigint, title string, refs string, "
        "type_id int, priority_id int, alt_priority int, automated int, auto_type int, brand int, "
        "feature int, devices array<int>, lead_review int, hardware int, squad int, alt_squad int, "
        "description string, preconds string, steps array<struct<content:string,expected:string>>, "
        "fetch_error string, updated_on timestamp, seq bigint"),
    "attachments": ("attachment_id string, content binary, content_type string, "
                    "content_disposition string, fetched_at timestamp"),
    "runs": ("id bigint, suite_id bigint, plan_id bigint, entry_id string, entry_pos int, name string, "
             "description string, is_completed boolean, created_on timestamp"),
    "run_tests": ("test_id bigint, run_id bigint, case_id bigint, title string, status_id int, "
                  "tested_on timestamp, seq bigint"),
    "target_issues": ("issue_id string, key string, project string, issue_type string, summary string, "
                      "source_ref string, created timestamp, seq bigint"),
    "target_tests": ("issue_id string, test_type string, folder string, "
                     "steps array<struct<id:string,action:string,data:string,result:string>>"),
    "target_runs": ("run_id string, execution_key string, test_key string, status string, "
                    "steps array<struct<id:string,status:string>>, started_on timestamp"),
    "migration_report": ("source_id string, target_key string, folder string, title string, "
                         "export_status string, steps_status string, failure_reason string, "
                         "action string, seq bigint"),
    "receipts": ("op_id string, kind string, entity_id string, op_seq int, http_status int, "
                 "body string, exception string, ts timestamp"),
    "mappings": "map_name string, code string, value string, ord int",
    "target_fields": (
        "project string, issuetypes array<struct<name:string,fields:map<string,struct<name:string,"
        "allowedValues:array<struct<id:string,value:string,name:string>>>>>>"),
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one snapshot table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Snapshot:
    """Lazy accessor for the tables of one landed snapshot folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
