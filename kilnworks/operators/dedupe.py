"""Repeated loads: find and remove copies of loaded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnworks.schemas import READING_COLUMNS


def duplicate_groups(readings: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Groups of two or more rows equal in ``key`` (NULLs equal), with size and
    smallest and largest id. The partial aggregate collapses copies map-side."""
    key = key or READING_COLUMNS
    return (readings.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"))
        .where(F.col("copies") > 1))


def keep_first_copy(readings: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per group of copies: the row with the smallest id, unchanged.

    The smallest id per key is a hash aggregate of key columns and id only
    (combined map-side, so a heavily copied reading costs one partial row per
    task); the rows are then selected by a semi-join on the unique id.
    """
    key = key or READING_COLUMNS
    first_ids = readings.groupBy(*key).agg(F.min("id").alias("id")).select("id")
    return readings.join(first_ids, "id", "left_semi").select(*readings.columns)
