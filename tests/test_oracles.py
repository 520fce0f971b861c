"""Every report that has an SQL statement returns the same rows as DuckDB running that statement."""

import pytest

from caseport.queries import jobs, source, sql_statements, target
from datasets import data_dir
from oracle import diff

REPORTS = {name: getattr(mod, name) for mod in (source, target, jobs)
           for name in dir(mod)
           if name in sql_statements() and getattr(getattr(mod, name), "__module__", "") == mod.__name__}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, name, scale):
    base = data_dir(scale)
    missing, extra = diff(REPORTS[name](spark, base), sql_statements()[name], base)
    assert not missing and not extra, f"{name}: missing {missing} extra {extra}"


def test_every_statement_has_a_report():
    assert set(sql_statements()) <= set(REPORTS)
