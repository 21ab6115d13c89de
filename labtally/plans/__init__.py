"""Runnable jobs.

Each public function takes ``(spark, root)``, where ``root`` is the folder
holding the raw lab tables, plus keyword parameters with the dashboard's
defaults, and returns a DataFrame.  Jobs that store tables write under the
output root described in :mod:`labtally.session`.

The ``.sql`` files beside these modules state what the query of the same name
returns, in plain SQL over the raw tables; the test suite runs them in DuckDB
and compares.
"""

import re
from importlib import resources

_EMBED = re.compile(r"\{\{(\w+)\}\}")


def query_sql(name: str) -> str:
    """Text of the plain-SQL statement of the query ``name``.

    A statement may embed another one as a subquery by writing its name in
    double braces, e.g. ``WITH d AS ({{otd_daily_ops}})``.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return _EMBED.sub(lambda m: query_sql(m.group(1)).strip().rstrip(";"), text)
