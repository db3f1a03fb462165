"""Small generic operators: defaults, guards, routing and JSON record payloads."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class EmptyResultError(ValueError):
    """Raised by :func:`require_rows` when a result that must have rows is empty."""


def fill_defaults(df: DataFrame, schema: T.StructType, now: _dt.datetime | None = None,
                  defaults: dict[str, Column] | None = None) -> DataFrame:
    """Shape ``df`` to ``schema``: present columns are cast, omitted ones become
    NULL, and ``created_at`` (when omitted) becomes ``now`` - one instant for
    the whole write, as a column default evaluated once per statement would."""
    defaults = dict(defaults or {})
    if now is not None:
        defaults.setdefault("created_at", F.lit(now))
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`EmptyResultError` when it has
    no rows. Use it on a materialised (staged) result, since it runs a job."""
    if df.isEmpty():
        raise EmptyResultError(message)
    return df


def route_rows(df: DataFrame, predicate: Column, step: dict[str, Column] | None = None,
               route: str = "route") -> DataFrame:
    """Send rows where ``predicate`` is true down a 'process' path and all others, NULL
    included, down a 'skip' path. ``step`` holds the columns that processing sets; on the
    skip path they keep their values, or are NULL if new. One projection does it all, so
    the input is read once, and no row is lost or added."""
    chosen = F.coalesce(predicate, F.lit(False))
    columns = {name: F.when(chosen, value).otherwise(F.col(name) if name in df.columns else F.lit(None))
               for name, value in (step or {}).items()}
    return df.withColumns(columns | {route: F.when(chosen, "process").otherwise("skip")})


def encode_records(df: DataFrame, key: Sequence[str], fields: Sequence[str],
                   name: str = "payload", sort: bool = True) -> DataFrame:
    """One row per ``key`` with its rows' ``fields`` as a JSON array of objects.

    Each group becomes one payload, so groups must be bounded (a request
    batch, a call); ``sort`` orders the elements for a repeatable payload.
    """
    records = F.collect_list(F.struct(*fields))
    if sort:
        records = F.array_sort(records)
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_records"),
                                F.to_json(records).alias(name))


def decode_records(df: DataFrame, column: str, schema: T.StructType,
                   keep: Sequence[str] = ()) -> DataFrame:
    """One row per object of the JSON array in ``column`` (rows whose text is
    not an array of objects give none), typed by ``schema``."""
    parsed = F.from_json(column, T.ArrayType(schema), {"mode": "PERMISSIVE"})
    return df.select(*keep, F.inline_outer(F.coalesce(parsed, F.array().cast(
        T.ArrayType(schema)))))
