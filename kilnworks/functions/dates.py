"""Run-date expressions: the two renderings of a run date and date shifts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        return F.to_date(F.lit(d))
    if isinstance(d, _dt.date):
        return F.lit(d)
    raise TypeError(f"not a date: {d!r}")


def run_date_keys(ds) -> tuple[Column, Column]:
    """``(yyyy-MM-dd, yyyyMMdd)`` renderings of a run date; the second names files."""
    d = _date(ds)
    return F.date_format(d, "yyyy-MM-dd"), F.date_format(d, "yyyyMMdd")


def shift_run_date(ds, days: int) -> Column:
    """The calendar date ``days`` after ``ds`` (negative looks back; leap days count)."""
    return F.date_add(_date(ds), days)


def as_date(ds) -> _dt.date:
    """Normalise a run-date argument (``date`` or ISO text) to ``datetime.date``."""
    if isinstance(ds, _dt.datetime):
        return ds.date()
    if isinstance(ds, _dt.date):
        return ds
    return _dt.date.fromisoformat(str(ds))
