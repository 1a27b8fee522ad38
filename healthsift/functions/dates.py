"""Date codes: ISO day strings mapped to range-checked ``yyyyMMdd`` numbers.

A string that is not 10 characters with ``-`` at offsets 4 and 7 codes as
-1.  Otherwise the first three ``-``-separated pieces are joined into a
number; if they do not form an integer the report is invalid.  A real date
from 2013-05-23 through ``as_of`` plus two days codes as itself; smaller
numbers code as 0, larger ones as 99999, and an in-range number that is not
a real date (such as 2014-02-30) codes as null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day a report date may carry.
FIRST_VALID_DAY = dt.date(2013, 5, 23)
TOO_OLD = 0
MALFORMED = -1
FUTURE = 99999


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _num(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def last_valid_number(as_of: str | dt.date) -> int:
    """Largest real date accepted: ``as_of`` plus two days, as a number."""
    return _num(_as_date(as_of) + dt.timedelta(days=2))


def code_of_day(day: str | dt.date, as_of: str | dt.date) -> int:
    """Date code of a real calendar day (a Python-side constant)."""
    n = _num(_as_date(day))
    if n < _num(FIRST_VALID_DAY):
        return TOO_OLD
    if n > last_valid_number(as_of):
        return FUTURE
    return n


def window_bound(start_date: str | dt.date, as_of: str | dt.date, lookback_days: int = 180) -> int:
    """Code of ``start_date`` minus the lookback: the inclusive lower bound."""
    return code_of_day(_as_date(start_date) - dt.timedelta(days=lookback_days), as_of)


_PLAIN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _classify_sql(n: str, real: str, as_of) -> str:
    lo, hi = _num(FIRST_VALID_DAY), last_valid_number(as_of)
    return (f"CASE WHEN {n} >= {lo} AND {n} <= {hi} AND {real} THEN CAST({n} AS INT) "
            f"WHEN {n} < {lo} THEN {TOO_OLD} WHEN {n} > {hi} THEN {FUTURE} ELSE NULL END")


def _parts_sql(ref: str) -> dict[str, str]:
    return {
        "plain": f"coalesce({ref} RLIKE '{_PLAIN}', false)",
        "y": f"try_cast(substring({ref}, 1, 4) AS INT)",
        "m": f"try_cast(substring({ref}, 6, 2) AS INT)",
        "d": f"try_cast(substring({ref}, 9, 2) AS INT)",
    }


def _shaped_sql(ref: str) -> str:
    return (f"coalesce({ref} IS NOT NULL AND length({ref}) = 10 AND substring({ref}, 5, 1) = '-' "
            f"AND substring({ref}, 8, 1) = '-', false)")


def _number_sql(ref: str) -> str:
    return f"try_cast(concat_ws('', slice(split({ref}, '-'), 1, 3)) AS BIGINT)"


def _general_sql(ref: str, as_of) -> str:
    n = _number_sql(ref)
    real = f"(try_to_date(CAST({n} AS STRING), 'yyyyMMdd') IS NOT NULL)"
    return (f"CASE WHEN NOT {_shaped_sql(ref)} THEN {MALFORMED} WHEN {n} IS NULL THEN NULL "
            f"ELSE {_classify_sql(n, real, as_of)} END")


def parts_sql(ref: str) -> str:
    """``named_struct`` fields (as SQL) of the pieces of day string ``ref``."""
    return ", ".join(f"'{k}', {v}" for k, v in _parts_sql(ref).items())


def code_from_parts_sql(x: str, ref: str, as_of) -> str:
    """Date code from a struct ``x`` holding the ``parts_sql`` fields of ``ref``.

    Inside array lambdas Spark does not share repeated sub-expressions, so
    the pieces are computed once into fields and only read here.
    """
    lo, hi = _num(FIRST_VALID_DAY), last_valid_number(as_of)
    y, m, d = f"{x}.y", f"{x}.m", f"{x}.d"
    n = f"({y} * 10000 + {m} * 100 + {d})"
    real = (f"(CASE WHEN {m} >= 1 AND {m} <= 12 AND {d} >= 1 AND {n} >= {lo} AND {n} <= {hi} "
            f"THEN {d} <= day(last_day(make_date({y}, {m}, 1))) ELSE false END)")
    return f"CAST(CASE WHEN {x}.plain THEN {_classify_sql(n, real, as_of)} ELSE {_general_sql(ref, as_of)} END AS INT)"


def date_code_sql(ref: str, as_of) -> str:
    """SQL text of the date code of string expression ``ref``."""
    p = _parts_sql(ref)
    lo, hi = _num(FIRST_VALID_DAY), last_valid_number(as_of)
    n = f"({p['y']} * 10000 + {p['m']} * 100 + {p['d']})"
    real = (f"(CASE WHEN {p['m']} >= 1 AND {p['m']} <= 12 AND {p['d']} >= 1 AND {n} >= {lo} AND {n} <= {hi} "
            f"THEN {p['d']} <= day(last_day(make_date({p['y']}, {p['m']}, 1))) ELSE false END)")
    return (f"CAST(CASE WHEN {p['plain']} THEN {_classify_sql(n, real, as_of)} "
            f"ELSE {_general_sql(ref, as_of)} END AS INT)")


def date_code_error_sql(ref: str) -> str:
    """SQL text: true when a well-shaped string does not join into an integer."""
    return f"(NOT {_parts_sql(ref)['plain']} AND {_shaped_sql(ref)} AND {_number_sql(ref)} IS NULL)"


def _ref(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def date_code(name: str, as_of: str | dt.date) -> Column:
    """The date code of string column ``name`` (see the module docstring)."""
    return F.expr(date_code_sql(_ref(name), as_of))


def date_code_error(name: str) -> Column:
    """True when column ``name`` is well shaped but does not join into an integer."""
    return F.expr(date_code_error_sql(_ref(name)))


def date_class(name: str, as_of: str | dt.date) -> Column:
    """Name of the class a date string falls into, for data-quality audits."""
    ref = _ref(name)
    code = date_code_sql(ref, as_of)
    return F.expr(
        f"CASE WHEN {date_code_error_sql(ref)} THEN 'not_numeric' "
        f"WHEN {code} = {MALFORMED} THEN 'missing_or_malformed' WHEN {code} = {TOO_OLD} THEN 'too_old' "
        f"WHEN {code} = {FUTURE} THEN 'future' WHEN {code} IS NULL THEN 'impossible_date' ELSE 'ok' END")
