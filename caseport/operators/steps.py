"""Test steps and attachment files of source cases.

Steps are exploded to rows and cleaned with column expressions; renumbering
and counting then group by case, whose rows are already together after the
latest-version pick. Files are joined by attachment id; attachment bytes are
read last and never broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from caseport.functions.html import html_to_text
from caseport.functions.text import extract_attachment_ids
from caseport.operators.ordering import pick_per_key

EMPTY_ACTION = " * "  # what an empty action becomes when its expected result is not empty
STEP_TYPE = "array<struct<content:string,expected:string>>"


def exploded_steps(cases: DataFrame) -> DataFrame:
    """One row per stored step (a case without steps gives one empty row): cleaned action and result.

    Steps are exploded before cleaning so every regular expression runs as a
    plain column expression inside whole-stage codegen, and the entity
    fallback only sees the rare steps that need it.
    """
    e = cases.select(F.col("id").alias("case_id"), F.coalesce(F.size("steps"), F.lit(0)).cast("int").alias("total"),
                     F.posexplode_outer("steps").alias("p", "s"))
    return e.select("case_id", "total", (F.col("p") + 1).cast("int").alias("pos"),
                    F.coalesce(html_to_text(F.col("s.content")), F.lit("")).alias("action"),
                    F.coalesce(html_to_text(F.col("s.expected")), F.lit("")).alias("result"))


def _kept() -> Column:
    return (F.col("action") != "") | (F.col("result") != "")


def numbered_steps(cases: DataFrame) -> DataFrame:
    """Cleaned non-empty steps with their place in the stored array (``pos``) and among the kept ones (``position``).

    A step's new position is the running count of kept steps of its case, taken
    by a window before the empty steps are dropped, so each step is cleaned
    once (a filter below the window would be pushed under the cleaning and
    clean every step a second time). A case's steps are one row's array, so
    every window partition is small and follows the latest-version shuffle.
    """
    e = exploded_steps(cases).withColumn("kept", _kept())
    running = Window.partitionBy("case_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = e.select("case_id", "pos", "kept", "action", "result",
                        F.sum(F.col("kept").cast("int")).over(running).cast("int").alias("position"))
    return numbered.where(F.col("kept")).drop("kept")


def build_steps(cases: DataFrame) -> DataFrame:
    """Target steps of every case: empty steps dropped, empty actions filled, order kept."""
    return target_steps(numbered_steps(cases))


def target_steps(numbered: DataFrame, *more: str) -> DataFrame:
    """Steps of :func:`numbered_steps` as the target takes them, with the columns ``more``."""
    return numbered.select(
        "case_id", "position",
        F.when(F.col("action") == "", F.lit(EMPTY_ACTION)).otherwise(F.col("action")).alias("action"),
        F.lit("").alias("data"), "result", *more)


def step_counts(cases: DataFrame) -> DataFrame:
    """Stored and effective (non-empty after cleaning) step counts of every case."""
    return (exploded_steps(cases).groupBy("case_id", "total")
            .agg(F.count_if(_kept()).cast("int").alias("effective")))


def latest_attachments(attachments: DataFrame) -> DataFrame:
    """The last fetch of every attachment id."""
    return pick_per_key(attachments, ["attachment_id"], [F.col("fetched_at")], keep="last")


def usable_ids(attachments: DataFrame) -> DataFrame:
    """Ids whose latest fetch has non-empty content, with the content length (bytes are not carried)."""
    a = latest_attachments(attachments.select("attachment_id", "fetched_at",
                                              F.length("content").alias("bytes")))
    return a.where(F.col("bytes") > 0).select("attachment_id", F.col("bytes").cast("long"))


def all_reference_ids(cases: DataFrame) -> DataFrame:
    """Distinct (case_id, attachment_id) linked from description, preconditions or any step."""
    s = F.coalesce("steps", F.array().cast(STEP_TYPE))
    in_steps = F.flatten(F.transform(s, lambda x: F.concat(extract_attachment_ids(x.getField("content")),
                                                            extract_attachment_ids(x.getField("expected")))))
    ids = F.concat(extract_attachment_ids("description"), extract_attachment_ids("preconds"), in_steps)
    return (cases.select(F.col("id").alias("case_id"), F.explode(F.array_distinct(ids)).alias("attachment_id"))
            .distinct())


def needed_attachments(cases: DataFrame, attachments: DataFrame) -> DataFrame:
    """Distinct linked attachment ids, whether any fetch exists, and how many cases link each."""
    refs = all_reference_ids(cases)
    per_id = refs.groupBy("attachment_id").agg(F.count(F.lit(1)).alias("cases"))
    fetched = attachments.select("attachment_id").distinct().withColumn("fetched", F.lit(True))
    return (per_id.join(fetched, "attachment_id", "left")
            .select("attachment_id", F.coalesce("fetched", F.lit(False)).alias("fetched"), "cases"))


def attachment_stats(cases: DataFrame, attachments: DataFrame, max_kb: int = 500) -> DataFrame:
    """Per linking case: distinct files referenced, available, and available but over ``max_kb``."""
    refs = all_reference_ids(cases)
    usable = usable_ids(attachments)
    j = refs.join(usable, "attachment_id", "left")
    return j.groupBy("case_id").agg(
        F.count(F.lit(1)).cast("int").alias("referenced"),
        F.count("bytes").cast("int").alias("available"),
        F.count_if(F.col("bytes") > max_kb * 1024).cast("int").alias("over_limit"))


def attach_step_files(cases: DataFrame, attachments: DataFrame) -> DataFrame:
    """Per step with links: the available files in link order (repeats kept) and the missing count."""
    s = F.coalesce("steps", F.array().cast(STEP_TYPE))
    per_step = cases.select(F.col("id").alias("case_id"), F.posexplode(s).alias("p", "st")).select(
        "case_id", (F.col("p") + 1).cast("int").alias("position"),
        F.concat(extract_attachment_ids(F.col("st.content")),
                 extract_attachment_ids(F.col("st.expected"))).alias("ids"))
    links = per_step.where(F.size("ids") > 0).select(
        "case_id", "position", F.posexplode("ids").alias("i", "attachment_id"))
    usable = usable_ids(attachments).select("attachment_id", F.lit(True).alias("ok"))
    j = links.join(usable, "attachment_id", "left")
    return j.groupBy("case_id", "position").agg(
        F.transform(F.array_sort(F.collect_list(F.when(F.col("ok"), F.struct("i", "attachment_id")))),
                    lambda x: x.getField("attachment_id")).alias("files"),
        F.count_if(F.col("ok").isNull()).cast("int").alias("missing"))


def upload_name(attachment_id: str) -> Column:
    """Name under which a file linked from preconditions is uploaded."""
    return F.concat(F.lit("prerequisite_"), F.col(attachment_id), F.lit(".png"))


def precondition_files(cases: DataFrame, attachments: DataFrame) -> DataFrame:
    """One upload per distinct (case, usable file) linked from preconditions."""
    refs = cases.select(F.col("id").alias("case_id"),
                        F.explode(F.array_distinct(extract_attachment_ids("preconds"))).alias("attachment_id"))
    return refs.join(usable_ids(attachments), "attachment_id").select(
        "case_id", "attachment_id", upload_name("attachment_id").alias("upload_name"), "bytes")


def encode_attachments(attachments: DataFrame) -> DataFrame:
    """Base64 payload (no line breaks), ``<id>.png`` name and MIME type of every usable file."""
    a = latest_attachments(attachments)
    a = a.where(F.col("content").isNotNull() & (F.length("content") > 0))
    return a.select("attachment_id",
                    F.regexp_replace(F.base64("content"), r"[\r\n]", "").alias("data"),
                    F.concat(F.col("attachment_id"), F.lit(".png")).alias("file_name"),
                    F.lit("image/png").alias("mime"))


def attachment_files(attachments: DataFrame) -> DataFrame:
    """File name from the disposition header (else the id), size, and whether to download again."""
    a = latest_attachments(attachments)
    cd = F.col("content_disposition")
    plain = F.regexp_extract(cd, r'(?i)(?:^|;)\s*filename\s*=\s*("[^"]*"|[^;]*)', 1)
    plain = F.when(plain != "", F.trim(F.regexp_replace(plain, '"', "")))
    ext = F.regexp_extract(cd, r"(?i)(?:^|;)\s*filename\*\s*=\s*([^;]*)", 1)
    ext = F.trim(F.regexp_replace(ext, "^[^']*'[^']*'", ""))
    ext_dec = F.coalesce(F.try_url_decode(F.replace(ext, F.lit("+"), F.lit("%2B"))), ext)
    ext_dec = F.when(ext != "", ext_dec)
    name = F.coalesce(F.when(plain != "", plain), F.when(ext_dec != "", ext_dec), F.col("attachment_id"))
    size = F.length("content").cast("long")
    refetch = (F.lower("content_type").startswith("text/html") | F.col("content").isNull()
               | (F.length("content") == 0))
    return a.select("attachment_id", name.alias("file_name"), size.alias("size"),
                    F.coalesce(refetch, F.lit(False)).alias("refetch"))
