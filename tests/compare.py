"""Multiset comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def _canon(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, float):
        return ("d", decimal.Decimal(repr(v)).normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(_canon(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_canon(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(left, right, label=""):
    lc, rc = Counter(left), Counter(right)
    if lc != rc:
        only_l = list((lc - rc).elements())[:5]
        only_r = list((rc - lc).elements())[:5]
        raise AssertionError(
            f"{label}: {len(left)} vs {len(right)} rows; only left {only_l}; only right {only_r}"
        )
