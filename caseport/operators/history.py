"""What became of source cases in test runs, and how far the requirements that they name are covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseport.functions.text import normalise_key
from caseport.operators.references import named_cases

#: Status codes of a result that counts: passed, blocked, retest and failed.
RESULTS = (1, 2, 4, 5)
PASSED, FAILED = 1, 5


def days_of_results(run_tests: DataFrame) -> DataFrame:
    """Results of each case summed up by day, so that a case with much of all results is spread over many tasks.

    ``first`` and ``last`` hold the day's first and last result, ``changes`` how
    many results differ from the one before on that day, and ``failing`` when the
    day's last series of failures began.
    """
    results = run_tests.where(F.col("status_id").isin(*RESULTS) & F.col("case_id").isNotNull()).select(
        "case_id", F.to_date("tested_on").alias("day"), "test_id", "seq", "tested_on", "status_id")
    # Copies of a result share its day, so one shuffle serves both the removal of copies and the window.
    results = results.repartition("case_id", "day").dropDuplicates(["case_id", "day", "test_id"])
    before = F.lag("status_id").over(Window.partitionBy("case_id", "day").orderBy("tested_on", "seq", "test_id"))
    place, result = F.struct("tested_on", "seq", "test_id"), F.struct("status_id", "tested_on")
    begins = (F.col("status_id") == FAILED) & (F.coalesce("before", F.lit(0)) != FAILED)
    return results.withColumn("before", before).groupBy("case_id", "day").agg(
        F.count("*").alias("results"), F.count_if(F.col("before") != F.col("status_id")).alias("changes"),
        F.min_by(result, place).alias("first"), F.max_by(result, place).alias("last"),
        F.max_by(F.struct("tested_on"), F.when(begins, place)).alias("failing"),
        (F.count_if(F.col("status_id") != FAILED) == 0).alias("all_failed"))


def case_run_history(cases: DataFrame, run_tests: DataFrame) -> DataFrame:
    """Per case: its results, the last one, how often the status changed, and since when it has been failing.

    Results are ordered by the time of the test, so late ones take their place;
    a result without a time is the earliest. A case without results has zeros.
    """
    last_before = F.lag("last.status_id").over(Window.partitionBy("case_id").orderBy("day"))
    days = days_of_results(run_tests).withColumn("before", last_before)
    goes_on = F.col("all_failed") & (F.coalesce("before", F.lit(0)) == FAILED)
    begins = (F.col("last.status_id") == FAILED) & ~goes_on
    turned = (F.col("before") != F.col("first.status_id")).cast("int")
    order = F.struct("day")  # an order that is null itself would not count
    history = days.groupBy("case_id").agg(
        F.sum("results").alias("results"), F.max_by("last", order).alias("last"), F.sum(F.col("changes") + F.coalesce(turned, F.lit(0))).alias("changes"),
        F.max_by("failing", F.when(begins, order)).alias("failing"))
    return cases.select(F.col("id").alias("case_id")).distinct().join(history, "case_id", "left").select(
        "case_id", F.coalesce("results", F.lit(0)).cast("long").alias("results"), F.col("last.status_id").alias("last_status"),
        F.col("last.tested_on").alias("last_tested"), F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
        F.when(F.col("last.status_id") == FAILED, F.col("failing.tested_on")).alias("failing_since"))


def requirement_coverage(cases: DataFrame, issues: DataFrame, run_tests: DataFrame) -> DataFrame:
    """Per requirement: cases that name it, those with a test in the target, and those of them that last passed or failed.

    ``cases`` holds current rows. Requirements are the entries of ``refs`` between
    commas, whatever their letter case and padding.
    """
    entries = F.array_distinct(F.transform(F.split("refs", ","), normalise_key))
    named = cases.select(F.col("id").alias("case_id"), F.filter(entries, lambda entry: entry != "").alias("requirements")).where(F.size("requirements") > 0)
    migrated = named_cases(issues).select("case_ref").distinct().withColumn("migrated", F.lit(True))
    last = case_run_history(named.select(F.col("case_id").alias("id")), run_tests).select("case_id", "last_status")
    known = (named.withColumn("case_ref", F.concat(F.lit("C"), F.col("case_id").cast("string")))
             .join(migrated, "case_ref", "left").join(last, "case_id", "left"))
    return known.select("*", F.explode("requirements").alias("requirement")).groupBy("requirement").agg(
        F.count("*").alias("cases"), F.count("migrated").alias("migrated"),
        F.count_if(F.col("migrated") & (F.col("last_status") == PASSED)).alias("passed"),
        F.count_if(F.col("migrated") & (F.col("last_status") == FAILED)).alias("failed"))
