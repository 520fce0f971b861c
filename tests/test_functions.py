"""Literal cases for the text helpers, trees, steps and set differences, on rows built here."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseport.functions.html import html_to_text, unescape
from caseport.functions.text import (breadcrumb_to_path, clean_section_name, extract_attachment_ids,
                                     normalise_case_id, sanitise_folder_path, strip_case_prefix, ustrip)
from caseport.operators.matching import missing_ids, unmigrated_rows
from caseport.operators.steps import build_steps, step_counts


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr("v").alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [("CC12", "C12"), ("c12", "c12")])
def test_strip_case_prefix(spark, value, expected):
    assert one(spark, strip_case_prefix, value) == expected


@pytest.mark.parametrize("value,expected", [(" 12 ", ("C12", 12)), ("c007", ("c007", 7)), ("12.0", ("C12.0", None)),
                                            ("-5", ("C-5", None)), ("", (None, None)), (None, (None, None)),
                                            ("C99999999999999999999", ("C99999999999999999999", None))])
def test_normalise_case_id(spark, value, expected):
    assert tuple(one(spark, normalise_case_id, value)) == expected


@pytest.mark.parametrize("fn,value,expected", [
    (clean_section_name, " 'Pay/Refund' > Web ", "Pay or Refund/Web"),
    (clean_section_name, None, ""),
    (breadcrumb_to_path, " 'Pay/Refund' > Web ", "Pay & Refund/Web"),
    (breadcrumb_to_path, None, None),
    (sanitise_folder_path, " 'Pay/Refund' > Web ", "/'Pay/Refund' Web"),
    (sanitise_folder_path, "A//b\tc/ ?* /D:  E", "/A/bc/D E"),
    (sanitise_folder_path, None, "/"),
    (ustrip, "   a b\t\x1c", "a b"),
])
def test_path_cleaners(spark, fn, value, expected):
    assert one(spark, fn, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("<p>Click <b>Save</b> now</p>", "Click\nSave\nnow"),
    ("a  b &amp; c", "a\nb & c"),
    ("<img src='x'>", ""),
    (None, None),
    ("", ""),
    ("x &amp;lt; y", "x &lt; y"),
    ("<script>var a='</p>';</script><!-- note --><style>p{}</style>kept &copy; &#233;", "kept © é"),
    ("line1\r\nline2 line3", "line1\nline2\nline3"),
])
def test_html_to_text(spark, value, expected):
    assert one(spark, html_to_text, value) == expected


# Pieces that make up character references and the text around them, combined at random below.
REF_PIECES = ["&", "#", "x", "X", "0", "1", "9", "F", "a", ";", "amp", "lt", "AElig", "notin", "not", "copy",
              "frac34", "nbsp", " ", "\n", "\r", "\t", "\U0001F600", "\u00e9", "65", "128", "0000000065",
              "99999999999", "D800", "110000", "fffe", "1F600", "&amp;", "&#", "&#x", "bogus"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(REF_PIECES), max_size=12).map("".join), min_size=1, max_size=200))
def test_unescape_matches_the_standard_library(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string").select("v", unescape("v").alias("u"))
    wrong = [(r.v, r.u) for r in df.collect() if r.u != html.unescape(r.v)]
    assert not wrong


@pytest.mark.parametrize("value", ["&#0;", "&#13;", "&#128;", "&#x80;", "&#1;", "&#xD800;", "&#x110000;",
                                   "&#1114111;", "&#65", "&#x41", "&notin;", "&notit;", "&notin", "&amp",
                                   "&ampamp;", "&a", "&", "&&", "a&", "&;", "&#;", "&#x;", "&" + "a" * 40 + ";",
                                   "&" + "b" * 33, "&AMP;", "&AMP", "&#x1F600;", "&#000000000000000065;",
                                   "&#xFFFFFFFFFFFFFFFFFFFF;", "&#99999999999999999999999;", None, ""])
def test_unescape_edge_cases(spark, value):
    assert one(spark, unescape, value) == (None if value is None else html.unescape(value))


def test_attachment_ids_keep_order_and_repeats(spark):
    text = "(index.php?/attachments/get/a-1) (index.php?/attachments/get/a-1) index.php?/attachments/get/b_2"
    assert one(spark, extract_attachment_ids, text) == ["a-1", "a-1", "b_2"]
    assert one(spark, extract_attachment_ids, None) == []


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab /\\:*?\"<>|\t .")), max_size=20))
def test_sanitise_is_idempotent(spark, text):
    df = spark.createDataFrame([(text,)], "v string").select(sanitise_folder_path("v").alias("a"))
    once = df.first()["a"]
    assert one(spark, sanitise_folder_path, once) == once


def test_steps_table_case(spark):
    steps = [("Open", "Shown"), ("", ""), ("", "Saved"), (None, "<img src='x'>")]
    cases = spark.createDataFrame([(1, steps), (2, None), (3, [])],
                                  "id bigint, steps array<struct<content:string,expected:string>>")
    built = [(r.case_id, r.position, r.action, r.data, r.result) for r in build_steps(cases).orderBy("case_id", "position").collect()]
    assert built == [(1, 1, "Open", "", "Shown"), (1, 2, " * ", "", "Saved")]
    counts = {r.case_id: (r.total, r.effective) for r in step_counts(cases).collect()}
    assert counts == {1: (4, 2), 2: (0, 0), 3: (0, 0)}


def test_quick_smoke_steps_stay_in_order(spark):
    steps = [(f"step {i}", f"result {i}") for i in range(1, 5)]
    cases = spark.createDataFrame([(1, steps)], "id bigint, steps array<struct<content:string,expected:string>>")
    assert [r.action for r in build_steps(cases).orderBy("position").collect()] == [f"step {i}" for i in range(1, 5)]


def test_id_differences(spark):
    cases = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (3, 4)], "id bigint, seq bigint")
    report = spark.createDataFrame([("1",), ("C2",), (None,)], "source_id string")
    assert sorted(r.missing_id for r in missing_ids(cases, report).collect()) == ["2", "3"]
    assert sorted(r.seq for r in unmigrated_rows(cases, report).collect()) == [3, 4]


def test_step_text_drift_by_position(spark):
    from caseport.plans.repair import step_text_drift
    # made-up cases, issues and target steps: one changed step, one step the target lacks, one extra target
    # step, a test whose back-reference names two cases (not linked) and one with no back-reference
    step = "array<struct<content:string,expected:string>>"
    cases = spark.createDataFrame([(1, [("Open", "Shown"), ("Save", "Saved")]), (2, [("Go", "")]), (3, None)],
                                  f"id bigint, steps {step}")
    issues = spark.createDataFrame([("10", "T-1", " C1 "), ("20", "T-2", "C2"), ("30", "T-3", "C1, C2"),
                                    ("40", "T-4", None), ("50", "T-5", "C3")],
                                   "issue_id string, key string, source_ref string")
    tstep = "array<struct<id:string,action:string,data:string,result:string>>"
    tests = spark.createDataFrame([("10", [("a", "Open", "", "Shown"), ("b", "Save", "", "Lost")]),
                                   ("10", [("a", "Open", "", "Shown"), ("b", "Save", "", "Lost")]),
                                   ("20", []), ("30", [("c", "x", "", "y")]), ("40", None),
                                   ("50", [("d", "Stale", "", "")])],
                                  f"issue_id string, steps {tstep}")
    got = sorted((r.key, r.case_id, r.position, r.drift) for r in step_text_drift(cases, issues, tests).collect())
    assert got == [("T-1", 1, 2, "changed"), ("T-2", 2, 1, "missing"), ("T-5", 3, 1, "extra")]
