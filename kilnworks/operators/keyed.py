"""Keyed updates: set columns of matching rows, as a SQL UPDATE by key would.

A Parquet table cannot be updated in place, so the update is one left join of
the table with the new values followed by a projection. Stored tables keep the new
values beside them and join when they are read (see
:func:`kilnworks.sources.warehouse.update`). Both sides hold one row per key,
so the join cannot multiply rows and no key can skew it; adaptive execution
broadcasts the update side when it turns out small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when the new values hold a key more than once."""


def require_unique(df: DataFrame, key: str) -> None:
    """Raise :class:`DuplicateKeyError` naming a few keys that repeat."""
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).limit(5).collect())
    if repeated:
        keys = ", ".join(repr(r[key]) for r in repeated)
        raise DuplicateKeyError(f"{key} repeated among the updates: {keys}")


def update_by_key(target: DataFrame, updates: DataFrame, key: str,
                  columns: Sequence[str], check_unique: bool = True) -> DataFrame:
    """``target`` with ``columns`` taken from ``updates`` where ``key`` matches.

    Other rows and columns are untouched, unknown keys are ignored and NULL
    keys never match. An update to NULL is applied (a match flag decides,
    not the value).
    """
    if check_unique:
        require_unique(updates, key)
    new = updates.select(F.col(key), *[F.col(c).alias(f"_new_{c}") for c in columns],
                         F.lit(True).alias("_matched"))
    joined = target.join(new, key, "left")
    hit = F.col("_matched").isNotNull()
    return joined.select(*[
        F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns
        else F.col(c) for c in target.columns])
