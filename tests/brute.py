"""Plain-Python statements of the row rules, used as brute-force references."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pandas as pd

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
SALARY = re.compile(r"-?[0-9]{1,7}(\.[0-9]{1,2})?")
INT_MIN, INT_MAX = -2**31, 2**31 - 1


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def cast_date(v):
    """(value, failed) under the rule: YYYY-MM-DD naming a real calendar date."""
    v = none(v)
    if v is None:
        return None, False
    if not DATE.fullmatch(v):
        return None, True
    try:
        return dt.date.fromisoformat(v), False
    except ValueError:
        return None, True


def cast_int(v):
    v = none(v)
    if v is None:
        return None, False
    v = int(v)
    return (v, False) if INT_MIN <= v <= INT_MAX else (None, True)


def cast_salary(v):
    v = none(v)
    if v is None:
        return None, False
    return (Decimal(v).quantize(Decimal("0.01")), False) if SALARY.fullmatch(v) else (None, True)


def cast_row(r) -> dict:
    """Cast one export row; ``errors`` lists failed or too long columns in table order."""
    out, errors = {}, []
    for c in ("id",):
        out[c], bad = cast_int(r[c])
        if bad:
            errors.append(c)
    for c, limit in (("first_name", 30), ("last_name", 30), ("email", 60)):
        v = none(r[c])
        out[c] = v
        if v is not None and len(v) > limit:
            errors.append(c)
    for c in ("hired", "separated"):
        out[c], bad = cast_date(r[c])
        if bad:
            errors.append(c)
    for c in ("job_code", "store_id", "manager_id"):
        out[c], bad = cast_int(r[c])
        if bad:
            errors.append(c)
    out["salary"], bad = cast_salary(r["salary"])
    if bad:
        errors.append("salary")
    out["errors"] = errors
    return out


def members(column_type: str) -> list[str]:
    return [m.replace("''", "'") for m in re.findall(r"'((?:[^']|'')*)'", column_type)]
