"""Ready-to-run reports over one snapshot folder.

Every function here takes ``(spark, base)``, where ``base`` holds the landed
tables as ``<name>.parquet``, and returns a DataFrame. They fix the parameters
a data team would use day to day; the operators they call take every parameter
explicitly. Where a report has an SQL statement of the same name beside its
module, that statement states the same result over the same tables and is
used to test it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def sql_statements() -> dict[str, str]:
    """Every report's SQL statement, by report name (the ``.sql`` files beside the modules)."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
