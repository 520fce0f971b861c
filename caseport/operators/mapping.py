"""Record mapping: source codes and text to the target's fields.

Code tables and per-project choices are configuration (the ``mappings``
table: ``map_name, code, value, ord``; maps named ``profile.<setting>`` hold one
row per project). Configuration is small and fixed, so it is read once and
compiled into map literals and ``CASE`` expressions; the per-case work is then
a projection with no join, inside whole-stage codegen.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseport.functions.html import html_to_text
from caseport.functions.text import col_of, summary_from_title

# Default target values the jobs use when configuration is silent.
NO_AUTOMATION_MAP_VALUE = "10600"
UNKNOWN_OWNERSHIP_VALUE = "-1"
UNKNOWN_BRAND = "Unknown"

#: Fields of a test record that only projects of one field group have.
GROUP_FIELDS = {"brand": ("device", "labels", "feature"), "ownership": ("sign_off", "hardware", "squad")}


class CodeTables:
    """Named code tables and project profiles, compiled from a ``mappings`` DataFrame."""

    def __init__(self, mappings: DataFrame):
        self.maps: dict[str, list[tuple[str, str, int]]] = defaultdict(list)
        for r in mappings.distinct().collect():
            self.maps[r["map_name"]].append((r["code"], r["value"], r["ord"]))
        for entries in self.maps.values():
            entries.sort(key=lambda e: (e[2], e[0]))

    def entries(self, name: str) -> dict[str, str]:
        return {code: value for code, value, _ in self.maps.get(name, [])}

    def has(self, name: str) -> bool:
        return bool(self.maps.get(name))

    def first_value(self, name: str) -> str | None:
        entries = self.maps.get(name)
        return entries[0][1] if entries else None

    def profile(self, setting: str) -> dict[str, str]:
        """Per-project value of one profile setting, e.g. ``priority_column``."""
        return self.entries(f"profile.{setting}")

    def map_column(self, name: str) -> Column:
        entries = self.entries(name)
        if not entries:
            return F.create_map().cast("map<string,string>")
        return F.create_map(*[F.lit(x) for kv in sorted(entries.items()) for x in kv])

    def lookup(self, name: str, key: Column) -> Column:
        """Value for ``key`` in map ``name``; null when absent."""
        return F.try_element_at(self.map_column(name), key)


def code_key(c) -> Column:
    """Lookup key of a code: its decimal text, or ``'None'`` for null."""
    return F.coalesce(col_of(c).cast("string"), F.lit("None"))


def _per_project(project: Column, choice: dict[str, Column], default: Column) -> Column:
    out = default
    for p, value in sorted(choice.items()):
        out = F.when(project == p, value).otherwise(out)
    return out


def _column_by_profile(cases: DataFrame, tables: CodeTables, setting: str, default_col: str | None) -> Column:
    """The code column a project's profile names; a name that is not a column gives null."""
    names = tables.profile(setting)
    cols = set(cases.columns)
    choice = {p: (F.col(c) if c in cols else F.lit(None)) for p, c in names.items()}
    default = F.col(default_col) if default_col else F.lit(None)
    return _per_project(F.col("project"), choice, default)


def field_group(tables: CodeTables, project: Column) -> Column:
    """Name of the field group that a project uses, ``none`` without one."""
    groups = tables.profile("field_group")
    return _per_project(project, {p: F.lit(g) for p, g in groups.items()}, F.lit("none"))


def recode(cases: DataFrame, column: str, tables: CodeTables, map_name: str, default: str | None) -> Column:
    """Value of ``column``'s code in map ``map_name`` (null code looks up ``'None'``), else ``default``."""
    return F.coalesce(tables.lookup(map_name, code_key(column)), F.lit(default))


def priority(cases: DataFrame, tables: CodeTables) -> Column:
    """Target priority: an unknown code takes the value of key ``'2'``."""
    code = _column_by_profile(cases, tables, "priority_column", "priority_id")
    return F.coalesce(tables.lookup("priority", code_key(code)), F.lit(tables.entries("priority").get("2")))


def automation_status(cases: DataFrame, tables: CodeTables) -> Column:
    """Target automation status from the project's column and map.

    Unknown codes (and a null code whose map has no ``None`` entry) take the
    map's first entry; a project without a map gets the fixed default.
    """
    code = _column_by_profile(cases, tables, "automation_column", None)
    key = code_key(code)
    per_project = {}
    for p, m in tables.profile("automation_map").items():
        if tables.has(m):
            per_project[p] = F.coalesce(tables.lookup(m, key), F.lit(tables.first_value(m)))
    return _per_project(F.col("project"), per_project, F.lit(NO_AUTOMATION_MAP_VALUE))


def test_level(tables: CodeTables) -> Column:
    level = tables.entries("test_level")
    return F.when(F.col("type_id") == 1, F.lit(level.get("1"))).otherwise(F.lit(level.get("6")))


def device(tables: CodeTables) -> tuple[Column, Column, Column]:
    """(kind, option_id, error) of the device multi-select."""
    d = F.col("devices")
    n = F.coalesce(F.size(d), F.lit(0))
    one = F.get(d, 0)
    kind = (F.when(n == 0, "none").when(n >= 2, "both")
            .when(one.isin(1, 2, 4, 5), "mobile").when(one == 3, "desktop"))
    key = (F.when(n == 0, "0").when(n >= 2, "13")
           .when(one.isin(1, 2, 4, 5), "1").when(one == 3, "3"))
    option = tables.lookup("device", key)
    error = F.when(kind.isNull(), F.lit("unknown device"))
    return kind, option, error


def brand_labels(tables: CodeTables) -> Column:
    value = tables.lookup("brand", F.col("brand").cast("string"))
    return F.array(F.replace(F.coalesce(value, F.lit(UNKNOWN_BRAND)), F.lit(" "), F.lit("_")))


def feature(tables: CodeTables) -> Column:
    f = F.col("feature")
    return F.when(f.isNull() | (f == 0), F.lit("")).otherwise(
        F.coalesce(tables.lookup("feature", f.cast("string")), F.lit("")))


def ownership(cases: DataFrame, tables: CodeTables) -> tuple[Column, Column, Column]:
    """(sign_off, hardware, squad) option ids; unknown codes give ``'-1'``."""
    unknown = F.lit(UNKNOWN_OWNERSHIP_VALUE)
    sign_off = F.coalesce(tables.lookup("lead_sign_off", code_key("lead_review")), unknown)
    hardware = F.coalesce(tables.lookup("hardware_dependent", code_key("hardware")), unknown)
    squad_code = code_key(_column_by_profile(cases, tables, "squad_column", None))
    per_project = {p: F.coalesce(tables.lookup(m, squad_code), unknown)
                   for p, m in tables.profile("squad_map").items()}
    squad = _per_project(F.col("project"), per_project, unknown)
    return sign_off, hardware, squad


def projects_in_group(tables: CodeTables, group: str) -> list[str]:
    return sorted(p for p, g in tables.profile("field_group").items() if g == group)


def run_status(tables: CodeTables, status: Column) -> tuple[Column, Column, Column]:
    """(target status id, name, error) of a source result code; null or unknown gives an error."""
    raw = F.when(status.isNotNull(), tables.lookup("run_status", status.cast("string")))
    parts = F.split(raw, r"\|", 2)
    sid = F.get(parts, 0).try_cast("int")
    name = F.get(parts, 1)
    error = F.when(raw.isNull(), F.lit("unknown status"))
    return sid, name, error


def test_record(cases: DataFrame, tables: CodeTables) -> list[Column]:
    """The columns of a case's target test record."""
    kind, option, _ = device(tables)
    sign_off, hardware, squad = ownership(cases, tables)
    group = field_group(tables, F.col("project"))
    brand = group == "brand"
    own = group == "ownership"
    return [
        summary_from_title("title").alias("summary"),
        html_to_text("description").alias("description"),
        html_to_text("preconds").alias("preconditions"),
        F.concat(F.lit("S"), F.col("suite_id").cast("string")).alias("suite_ref"),
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("case_ref"),
        F.col("refs"),
        priority(cases, tables).alias("priority"),
        automation_status(cases, tables).alias("automation_status"),
        test_level(tables).alias("test_level"),
        F.when(brand, option).alias("device"),
        F.when(brand, brand_labels(tables)).alias("labels"),
        F.when(brand, feature(tables)).alias("feature"),
        F.when(own, sign_off).alias("sign_off"),
        F.when(own, hardware).alias("hardware"),
        F.when(own, squad).alias("squad"),
    ]


def build_test_issues(cases: DataFrame, tables: CodeTables) -> DataFrame:
    """Whole target test record of every case with a title (one row per input case)."""
    return cases.where(F.col("title").isNotNull()).select(F.col("id").alias("case_id"), *test_record(cases, tables))


def build_container_issues(runs: DataFrame) -> DataFrame:
    """Execution records for source runs, plus one plan record per source plan they belong to."""
    executions = runs.select(
        F.lit("execution").alias("kind"), F.col("id").alias("source_id"), F.col("name").alias("summary"),
        "description", F.lit("Medium").alias("priority"),
        F.when(F.col("plan_id").isNotNull(), F.concat(F.lit("P"), F.col("plan_id").cast("string"))).alias("plan_ref"))
    plans = runs.where(F.col("plan_id").isNotNull()).select("plan_id").distinct().select(
        F.lit("plan").alias("kind"), F.col("plan_id").alias("source_id"),
        F.concat(F.lit("Plan "), F.col("plan_id").cast("string")).alias("summary"),
        F.lit("").alias("description"), F.lit(None).cast("string").alias("priority"),
        F.lit(None).cast("string").alias("plan_ref"))
    return executions.unionByName(plans)
