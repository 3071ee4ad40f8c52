"""Plain-SQL statements of what the jobs compute, for checking the Spark plans.

Each ``<name>.sql`` file states one job's result in SQL over tables registered under their
own names (DuckDB dialect). A file whose first line is ``-- chain`` continues the CTE list
of ``ledger_chain.sql``; placeholders are filled with :func:`render`.
"""

from __future__ import annotations

import datetime
import os
from string import Template

from roadledger.functions.jalali import shift, to_gregorian
from roadledger.policy import DEFAULT, Period

_HERE = os.path.dirname(__file__)
# Stand-ins for an open period end in the SQL statements.
_OPEN_START = datetime.date(1900, 1, 1)
_OPEN_END = datetime.date(2200, 1, 1)


def _load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(
        f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and f != "ledger_chain.sql"
    )


def render(
    name: str,
    period: Period,
    employee_id: int = -1,
    corrected: bool = False,
    **extra: str,
) -> str:
    """The SQL of job ``name`` with its parameters filled in.

    A first line ``-- chain`` may name options: ``corrected`` forces the corrected rules and
    ``every_day`` an open period, whatever the arguments say.
    """
    header = _load(name).splitlines()[0].split()
    if "corrected" in header:
        corrected = True
    if "every_day" in header:
        period = Period()
    start = to_gregorian(period.start) if period.start else _OPEN_START
    end = to_gregorian(period.end) if period.end else _OPEN_END
    body = _load(name)
    if body.startswith("-- chain"):
        chain = "\n".join(
            line for line in _load("ledger_chain").splitlines() if not line.startswith("--")
        )
        body = "WITH " + chain + ",\n" + body
    values = {
        "start_day": f"DATE '{start.isoformat()}'",
        "end_day": f"DATE '{end.isoformat()}'",
        "start_text": f"'{period.start or '0000/00/00'}'",
        "end_text": f"'{period.end or '9999/99/99'}'",
        "start_text_minus_1": f"'{shift(period.start, -1)}'" if period.start else "'0000/00/00'",
        "end_text_plus_1": f"'{shift(period.end, 1)}'" if period.end else "'9999/99/99'",
        "employee": str(int(employee_id)),
        "corrected": "true" if corrected else "false",
        "near": str(DEFAULT.min_distance),
        "long": str(DEFAULT.bonus_distance),
        "far": str(DEFAULT.full_return_distance),
    }
    values.update(extra)
    return Template(body).substitute(values)


def limit_costs(period: Period, limits: list[tuple[int, int, int]]) -> str:
    """The SQL of the yearly cost under each of ``limits`` (near, long, far)."""
    return " UNION ALL ".join(
        f"""SELECT {near} AS near, {long} AS long, {far} AS far,
               CAST(substr(ledger_date, 1, 4) AS INTEGER) AS jalali_year,
               count(DISTINCT employee_id) AS n_employees, CAST(sum(credit) AS DECIMAL(20, 1)) AS days,
               CAST(coalesce(sum(credit) FILTER (WHERE price IS NULL), 0) AS DECIMAL(20, 1)) AS unpriced_days,
               CAST(coalesce(sum(credit * price), 0) AS DECIMAL(30, 1)) AS amount
        FROM ({render("priced_ledger", period, near=str(near), long=str(long), far=str(far))})
        GROUP BY jalali_year"""
        for near, long, far in limits
    )
