"""Column -> Column text helpers.

Every helper is a composition of built-in Spark SQL expressions, so it runs
inside whole-stage codegen on the executors. "Strip" and "whitespace" follow
Python's Unicode definition (``str.strip`` / ``str.isspace``), which is what
the records' producers used: Java's ``(?U)\\s`` plus the four information
separators U+001C..U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's whitespace set as a Java regex character class body.
WS = r"\s\x1c-\x1f"
_STRIP = rf"(?U)^[{WS}]+|[{WS}]+$"
_WS_RUN = rf"(?U)[{WS}]+"
# Python's str.splitlines() boundaries, plus a run of two spaces.
_LINE_OR_DOUBLE_SPACE = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]| {2}"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Python ``str.strip()``: remove Unicode whitespace at both ends."""
    return F.regexp_replace(col_of(c), _STRIP, "")


def collapse_ws(c) -> Column:
    """Collapse every whitespace run to one space."""
    return F.regexp_replace(col_of(c), _WS_RUN, " ")


def strip_case_prefix(c) -> Column:
    """Remove one leading upper-case ``C`` (``CC12`` -> ``C12``, ``c12`` unchanged)."""
    return F.regexp_replace(col_of(c), "^C", "")


def clean_report_id(c) -> Column:
    """Worklist id: strip, then remove one leading upper-case ``C``."""
    return strip_case_prefix(ustrip(c))


def normalise_key(c) -> Column:
    """Target key as compared across systems: strip and upper-case."""
    return F.upper(ustrip(c))


def prefixed_case_id(c) -> Column:
    """Stripped id with a ``C`` prefix unless it starts with ``C``/``c``; null for null or ''."""
    s = ustrip(c)
    return (F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
            .when(s.startswith("C") | s.startswith("c"), s)
            .otherwise(F.concat(F.lit("C"), s)))


def case_number(prefixed: Column) -> Column:
    """Number after the first character of a prefixed id, when all ASCII digits and within bigint."""
    rest = F.substring(prefixed, 2, 1 << 30)
    return F.when(rest.rlike("^[0-9]+$"), rest.try_cast("bigint"))


def normalise_case_id(c) -> Column:
    """Struct (prefixed, number) of a report id; number null when invalid."""
    p = prefixed_case_id(c)
    return F.struct(p.alias("prefixed"), case_number(p).alias("number"))


def clean_section_name(c) -> Column:
    """One tree-node name made path-safe: slashes become `` or ``, ``>`` becomes ``/``."""
    s = F.coalesce(col_of(c), F.lit(""))
    s = F.regexp_replace(s, "[\"']", "")
    s = F.regexp_replace(s, r"[\\/]", " or ")
    s = F.regexp_replace(s, rf"(?U)[{WS}]*>[{WS}]*", "/")
    return ustrip(collapse_ws(s))


def breadcrumb_to_path(c) -> Column:
    """``A > B`` breadcrumb to ``A/B``; slashes become `` & ``; null stays null."""
    s = ustrip(c)
    s = F.regexp_replace(s, "[\"']", "")
    s = F.regexp_replace(s, r"[\\/]", " & ")
    s = collapse_ws(s)
    s = F.regexp_replace(s, rf"(?U)[{WS}]*>[{WS}]*", "/")
    return ustrip(s)


def sanitise_folder_path(c) -> Column:
    """Clean every ``/`` segment of unsafe characters, drop empty ones, add a leading ``/``.

    Idempotent: sanitising a sanitised path changes nothing.
    """
    segs = F.split(F.coalesce(col_of(c), F.lit("")), "/", -1)
    cleaned = F.transform(
        segs,
        lambda s: collapse_ws(ustrip(F.regexp_replace(s, r'[\\:*?"<>|\x00-\x1f]', ""))),
    )
    kept = F.filter(cleaned, lambda s: s != "")
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def qualify_path(c, root: str) -> Column:
    """Strip and collapse whitespace; keep absolute paths, put relative ones under ``/root/``."""
    s = collapse_ws(ustrip(c))
    return (F.when(s.isNull(), F.lit(f"/{root}"))
            .when(s.startswith("/"), s)
            .otherwise(F.concat(F.lit(f"/{root}/"), s)))


# Attachment links inside raw case text.
ATTACHMENT_LINK = r"index\.php\?/attachments/get/([A-Za-z0-9_-]+)"


def extract_attachment_ids(c) -> Column:
    """Attachment ids linked from raw text, in text order, repeats kept; null text gives []."""
    return F.coalesce(F.regexp_extract_all(col_of(c), F.lit(ATTACHMENT_LINK), 1),
                      F.array().cast("array<string>"))


# Platform tags carried in run titles, in the order they are tested, with the platform they set.
PLATFORM_TAGS = (("[DESKTOP WEB]", "desktop"), ("[PHONE LARGE]", "mobile"))


def split_platform_tag(c, tags=PLATFORM_TAGS, untagged: str | None = "other") -> Column:
    """Struct (platform, title): the first tag found sets the platform and is removed everywhere."""
    title = col_of(c)
    platform = F.lit(untagged).cast("string")
    clean = title
    for tag, name in reversed(tags):
        platform = F.when(title.contains(tag), F.lit(name)).otherwise(platform)
        clean = F.when(title.contains(tag), ustrip(F.replace(title, F.lit(tag), F.lit("")))).otherwise(clean)
    return F.struct(platform.alias("platform"), clean.alias("title"))


def summary_from_title(c) -> Column:
    """Issue summary: CR deleted, LF turned into a space."""
    return F.replace(F.replace(col_of(c), F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(" "))


def to_rich_doc(c) -> Column:
    """A rich-text document of one paragraph that holds the whole text; the paragraph of a null or empty text is empty."""
    t = col_of(c)
    content = F.when(F.coalesce(t, F.lit("")) == "", F.array().cast("array<struct<type:string,text:string>>")) \
        .otherwise(F.array(F.struct(F.lit("text").alias("type"), t.alias("text"))))
    return F.struct(
        F.lit(1).alias("version"), F.lit("doc").alias("type"),
        F.array(F.struct(F.lit("paragraph").alias("type"), content.alias("content"))).alias("content"))


def lines_to_text(c) -> Column:
    """Split into lines and on two-space runs, strip pieces, drop empty ones, join with LF."""
    pieces = F.transform(F.split(col_of(c), _LINE_OR_DOUBLE_SPACE, -1), lambda x: ustrip(x))
    return F.array_join(F.filter(pieces, lambda x: x != ""), "\n")
