"""Replies landed from the source and target services, unwrapped into rows.

Source reads come back in pages of
``{"offset": <n>, "<entity>": [...], "_links": {"next": ...}}``; each page is
landed as a line of JSON, and the landing order of a row is ``offset + position
in the page``. Target replies are GraphQL-style documents
(``{"data": {"getTests": {"results": [...]}}}``) or issue search pages
(``{"issues": [...]}``); each is flattened with nested field selection and
``posexplode``, never parsed in Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Row shape of each source entity inside a page.
SOURCE_ROW_SCHEMAS = {
    "sections": "id bigint, parent_id bigint, suite_id bigint, name string",
    "cases": ("id bigint, project string, suite_id bigint, section_id bigint, title string, refs string, "
              "type_id int, priority_id int, description string, preconds string, "
              "steps array<struct<content:string,expected:string>>"),
    "tests": "id bigint, run_id bigint, case_id bigint, title string, status_id int",
}


def page_schema(spark: SparkSession, entity: str, row_ddl: str) -> StructType:
    """Schema of one landed page: the entity's rows, the next-page link, and the offset."""
    row = spark.createDataFrame([], row_ddl).schema
    return StructType([StructField(entity, ArrayType(row)),
                       StructField("_links", StructType([StructField("next", StringType())])),
                       StructField("offset", LongType())])


def land_source_pages(spark: SparkSession, path: str, entity: str, row_ddl: str | None = None) -> DataFrame:
    """Rows of every landed page of ``entity`` with ``seq = offset + position``."""
    schema = page_schema(spark, entity, row_ddl or SOURCE_ROW_SCHEMAS[entity])
    pages = spark.read.schema(schema).json(path)
    rows = pages.select("offset", F.posexplode(F.col(entity)).alias("pos", "r"))
    return rows.select("r.*", (F.col("offset") + F.col("pos")).alias("seq"))


ISSUE_PAGE = ("issues array<struct<id:string, key:string, fields:struct<summary:string, "
              "project:struct<key:string>, issuetype:struct<name:string>, source_ref:string, created:string>>>, "
              "startAt bigint, total bigint")
TESTS_REPLY = ("data struct<getTests:struct<total:bigint, start:bigint, results:array<struct<issueId:string, "
               "testType:struct<name:string>, folder:struct<path:string>, "
               "steps:array<struct<id:string, action:string, data:string, result:string>>>>>>")
RUNS_REPLY = ("data struct<getTestRuns:struct<total:bigint, start:bigint, results:array<struct<id:string, "
              "status:struct<name:string>, test:struct<jira:struct<key:string>>, "
              "testExecution:struct<jira:struct<key:string>>, startedOn:string, "
              "steps:array<struct<id:string, status:struct<name:string>>>>>>>")


def flatten_issues(spark: SparkSession, path: str) -> DataFrame:
    """Issue search pages to one row per issue."""
    pages = spark.read.schema(ISSUE_PAGE).json(path)
    i = pages.select(F.explode("issues").alias("i"))
    return i.select(F.col("i.id").alias("issue_id"), F.col("i.key").alias("key"),
                    F.col("i.fields.project.key").alias("project"), F.col("i.fields.issuetype.name").alias("issue_type"),
                    F.col("i.fields.summary").alias("summary"), F.col("i.fields.source_ref").alias("source_ref"),
                    F.col("i.fields.created").cast("timestamp").alias("created"))


def flatten_tests(spark: SparkSession, path: str) -> DataFrame:
    """Test-detail replies to one row per test: type, folder path and steps."""
    r = spark.read.schema(TESTS_REPLY).json(path)
    t = r.select(F.explode("data.getTests.results").alias("t"))
    return t.select(F.col("t.issueId").alias("issue_id"), F.col("t.testType.name").alias("test_type"),
                    F.col("t.folder.path").alias("folder"), F.col("t.steps").alias("steps"))


def flatten_runs(spark: SparkSession, path: str) -> DataFrame:
    """Test-run replies to one row per (execution, test) run with its step statuses."""
    r = spark.read.schema(RUNS_REPLY).json(path)
    x = r.select(F.explode("data.getTestRuns.results").alias("x"))
    return x.select(F.col("x.id").alias("run_id"), F.col("x.testExecution.jira.key").alias("execution_key"),
                    F.col("x.test.jira.key").alias("test_key"), F.col("x.status.name").alias("status"),
                    F.transform("x.steps", lambda s: F.struct(s.getField("id").alias("id"),
                                                               s.getField("status").getField("name").alias("status")))
                    .alias("steps"),
                    F.col("x.startedOn").cast("timestamp").alias("started_on"))


def flatten_run_steps(runs: DataFrame) -> DataFrame:
    """Flattened runs to one row per run step, position from 1."""
    return runs.select("run_id", "execution_key", "test_key", F.posexplode("steps").alias("p", "s")).select(
        "run_id", "execution_key", "test_key", (F.col("p") + 1).cast("int").alias("position"),
        F.col("s.id").alias("step_id"), F.col("s.status").alias("status"))


def flatten_snapshot(spark: SparkSession, issues: str, tests: str, runs: str) -> DataFrame:
    """All records in landed issue pages, test replies and run replies, told apart by ``entity``.

    Entities are ``issue``, ``test``, ``member`` (a test in an execution, however
    often it ran), ``run`` and ``run_step``; columns that an entity lacks are null.
    """
    run_rows = flatten_runs(spark, runs)
    parts = {"issue": flatten_issues(spark, issues), "test": flatten_tests(spark, tests),
             "member": run_rows.select("execution_key", "test_key").distinct(),
             "run": run_rows.drop("steps"), "run_step": flatten_run_steps(run_rows)}
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True),
                  [rows.withColumn("entity", F.lit(entity)) for entity, rows in parts.items()])
