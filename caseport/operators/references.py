"""References between the landed tables: case ids named by tests, and references that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseport.functions.text import col_of
from caseport.operators.steps import all_reference_ids

CASE_NAME = "^C[0-9]+$"


def case_names(reference) -> Column:
    """Distinct words of a back-reference that are ``C`` and digits, in upper case; null for null."""
    words = F.array_distinct(F.split(F.upper(col_of(reference)), r"(?U)\W+"))
    return F.filter(words, lambda word: word.rlike(CASE_NAME))


def named_cases(issues: DataFrame) -> DataFrame:
    """``issue_id`` and ``case_ref`` (``C<id>``) for every case that a test's back-reference names."""
    return issues.where("issue_type = 'Test'").select("issue_id", F.explode(case_names("source_ref")).alias("case_ref"))


def broken_references(sections: DataFrame, cases: DataFrame, attachments: DataFrame, runs: DataFrame, run_tests: DataFrame,
                      issues: DataFrame, target_tests: DataFrame, target_runs: DataFrame, *, current_sections: DataFrame,
                      current_cases: DataFrame) -> DataFrame:
    """Every value that refers to a row that never landed, with the number of records that hold it.

    Only the current rows of sections and cases hold references, but any landed
    row of theirs can be referred to. Nulls refer to nothing.
    """

    def broken(name: str, holders: DataFrame, record: str, value, landed: DataFrame, key) -> DataFrame:
        held = holders.select(col_of(value).alias("value"), F.col(record).alias("record")).where("value is not null")
        lost = held.join(landed.select(col_of(key).alias("value")).distinct(), "value", "left_anti")
        return lost.groupBy(F.lit(name).alias("reference"), F.col("value").cast("string").alias("missing")).agg(F.count_distinct("record").alias("records"))

    case_ref = F.concat(F.lit("C"), F.col("id").cast("string"))
    return reduce(DataFrame.union, [
        broken("sections.parent_id", current_sections, "id", "parent_id", sections, "id"),
        broken("cases.section_id", current_cases, "id", "section_id", sections, "id"),
        broken("cases.attachment_id", all_reference_ids(current_cases), "case_id", "attachment_id", attachments, "attachment_id"),
        broken("run_tests.run_id", run_tests, "test_id", "run_id", runs, "id"),
        broken("run_tests.case_id", run_tests, "test_id", "case_id", cases, "id"),
        broken("target_tests.issue_id", target_tests, "issue_id", "issue_id", issues, "issue_id"),
        broken("target_runs.execution_key", target_runs, "run_id", "execution_key", issues, "key"),
        broken("target_runs.test_key", target_runs, "run_id", "test_key", issues, "key"),
        broken("target_issues.source_ref", named_cases(issues), "issue_id", "case_ref", cases, case_ref)])
