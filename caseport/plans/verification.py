"""Does the target hold what the source has? A final check per case, and the cases edited since they were migrated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseport.functions.text import normalise_key, sanitise_folder_path, summary_from_title, ustrip
from caseport.operators.steps import step_counts

#: Columns of a case that say nothing about its content.
BOOKKEEPING = ("seq", "updated_on", "fetch_error")


def tests_of_cases(cases: DataFrame, issues: DataFrame) -> DataFrame:
    """Per case with a test: the test that stands for it, and how many tests name it exactly.

    A back-reference names a case exactly if it is ``C`` and the id, loosely if
    that is one of its words; case doesn't matter. An exact test is taken before
    a loose one, then the one with the smallest ``seq`` and ``issue_id``.
    """
    names = issues.where("issue_type = 'Test' and source_ref is not null").select(
        "issue_id", "key", "summary", "seq", F.lower(ustrip("source_ref")).alias("reference"),
        F.explode(F.array_distinct(F.split(F.lower("source_ref"), r"(?U)\W+"))).alias("name"))
    wanted = cases.select(F.col("id").alias("case_id"), F.concat(F.lit("c"), F.col("id").cast("string")).alias("name"))
    exact = F.col("reference") == F.col("name")
    return (wanted.join(names, "name").groupBy("case_id")
            .agg(F.count_if(exact).alias("exact_matches"), F.min_by(F.struct("issue_id", "key", "summary"), F.struct(~exact, "seq", "issue_id")).alias("test"))
            .select("case_id", "exact_matches", "test.*"))


def verify_migration(cases: DataFrame, issues: DataFrame, target_tests: DataFrame, report: DataFrame) -> DataFrame:
    """One verdict per current case: missing, duplicated, unreadable, wrong in title, folder or number of steps, or correct.

    The first of these that holds is given. The folder is compared with the one
    that the last report row of the test's key names, if there is such a row.
    """
    tests = target_tests.dropDuplicates(["issue_id"]).select("issue_id", F.col("folder").alias("current_folder"), F.size("steps").alias("target_steps"))
    folders = report.where("target_key is not null").groupBy(normalise_key("target_key").alias("key")).agg(
        F.max_by(F.struct(sanitise_folder_path("folder").alias("path")), "seq").alias("wanted"))
    found = tests_of_cases(cases, issues).join(tests.withColumn("landed", F.lit(True)), "issue_id", "left").join(folders, "key", "left")
    rows = (cases.select(F.col("id").alias("case_id"), "title", "fetch_error").join(found, "case_id", "left")
            .join(step_counts(cases).select("case_id", "effective"), "case_id", "left"))
    empty = F.lit("")
    folder = F.when(F.coalesce("current_folder", empty) == "", "/").otherwise(F.col("current_folder"))
    verdict = (F.when(F.col("key").isNull(), "Missing")
               .when(F.col("exact_matches") > 1, "Duplicated")
               .when(F.col("fetch_error").isNotNull() | F.col("landed").isNull() | (F.coalesce("target_steps", F.lit(-1)) < 0), "Unreadable")
               .when(F.coalesce("summary", empty) != F.coalesce(summary_from_title("title"), empty), "Wrong Title")
               .when(F.col("wanted.path") != folder, "Wrong Folder")
               .when(F.col("target_steps") != F.coalesce("effective", F.lit(0)), "Wrong Step Count")
               .otherwise("Correct"))
    return rows.select("case_id", F.col("key").alias("target_key"), F.coalesce("exact_matches", F.lit(0)).cast("long").alias("exact_matches"), verdict.alias("verdict"))


def edited_tests(versions: DataFrame, issues: DataFrame) -> DataFrame:
    """Tests whose case was edited after their creation, with the ``seq`` of its current and its migrated version.

    ``versions`` holds every landed version of the cases. The version that was
    migrated is the last one landed among those updated no later than the test's
    creation; ``migrated_seq`` is null without one. Versions are chosen on ids
    and times alone.
    """
    names = versions.select("id", "seq", "updated_on").distinct()
    current = names.groupBy("id").agg(F.max_by("updated_on", "seq").alias("current_on"), F.max("seq").alias("current_seq"))
    current = current.withColumn("reference", F.concat(F.lit("C"), F.col("id").cast("string")))
    tests = issues.where("issue_type = 'Test'").select("issue_id", F.col("key").alias("target_key"), "created", F.upper(ustrip("source_ref")).alias("reference"))
    edited = tests.join(current, "reference").where("current_on > created").drop("reference")
    migrated = edited.select("issue_id", "id", "created").join(names, "id").where("updated_on <= created").groupBy("issue_id").agg(F.max("seq").alias("migrated_seq"))
    return edited.join(migrated, "issue_id", "left")


def chosen_versions(versions: DataFrame, edited: DataFrame) -> DataFrame:
    """The whole rows of the versions that :func:`edited_tests` names."""
    wanted = edited.select(F.explode(F.array("current_seq", "migrated_seq")).alias("seq")).distinct()
    return versions.join(wanted, "seq", "left_semi").dropDuplicates(["seq"])


def changed_cases(versions: DataFrame, issues: DataFrame) -> DataFrame:
    """Tests whose case was edited after their creation, with the columns that changed since (null if no earlier version landed).

    Whole rows are read and compared only where both versions landed, once for
    each pair of versions.
    """
    edited = edited_tests(versions, issues)
    pairs = edited.where("migrated_seq is not null").select("current_seq", "migrated_seq").distinct()
    columns = sorted(set(versions.columns) - {*BOOKKEEPING})
    rows = chosen_versions(versions, pairs).select("seq", F.struct(*columns).alias("row"))
    now, then = (rows.select(F.col("seq").alias(f"{name}_seq"), F.col("row").alias(name)) for name in ("current", "migrated"))
    differs = F.array_compact(F.array(*(F.when(~F.col(f"current.{name}").eqNullSafe(F.col(f"migrated.{name}")), F.lit(name)) for name in columns)))
    compared = pairs.join(now, "current_seq").join(then, "migrated_seq").select("current_seq", "migrated_seq", differs.alias("changed"))
    return edited.join(compared, ["current_seq", "migrated_seq"], "left").select(
        "issue_id", "target_key", F.col("id").alias("case_id"), F.col("current_on").alias("updated_on"), "changed")
