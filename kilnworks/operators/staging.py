"""Typed reading of staged CSV rows (text fields bound by header name)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnworks.functions.readings import (
    celsius_to_fahrenheit, parse_reading_time, render_reading_time,
)
from kilnworks.schemas import STAGED_TEXT

# A decimal or exponent number: digits with an optional point and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def number_text(text: Column | str) -> Column:
    """DOUBLE from decimal or exponent text; NULL for empty or other text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(F.coalesce(t.rlike(NUMBER_PATTERN), F.lit(False)), t.try_cast("double"))


def drop_stray_headers(staged: DataFrame) -> DataFrame:
    """Remove rows whose text fields all equal their column names."""
    is_header = F.lit(True)
    for f in STAGED_TEXT.fields:
        is_header = is_header & (F.col(f.name) == F.lit(f.name))
    return staged.where(~F.coalesce(is_header, F.lit(False)))


def typed_staged_readings(staged: DataFrame) -> DataFrame:
    """Staged text rows as typed readings with a ``bad`` flag.

    ``bad`` is true when a non-empty temperature or temperature_f is not a
    number, or the time does not parse. Nothing is recomputed or filtered.
    """
    def non_number(c: str) -> Column:
        return (F.col(c).isNotNull() & (F.col(c) != "") & number_text(c).isNull())

    ts = parse_reading_time("timestamp")
    bad = non_number("temperature") | non_number("temperature_f") | ts.isNull()
    return drop_stray_headers(staged).select(
        "sensor_id", ts.alias("timestamp"),
        number_text("temperature").alias("temperature"), "status",
        number_text("temperature_f").alias("temperature_f"), "ds",
        F.coalesce(bad, F.lit(False)).alias("bad"))


def staged_rows(normal_raw: DataFrame) -> DataFrame:
    """The transform stage's rows for normal raw readings: the time re-rendered
    (NULL when it does not parse), Fahrenheit added, other fields as given."""
    return normal_raw.select(
        "sensor_id",
        render_reading_time(parse_reading_time("timestamp")).alias("timestamp"),
        "temperature", "status",
        celsius_to_fahrenheit("temperature").alias("temperature_f"), "ds")


def loaded_from_staged(staged: DataFrame) -> DataFrame:
    """Staged text rows in the loaded shape: temperatures converted as staged
    (Fahrenheit is never recomputed) and narrowed to float."""
    return drop_stray_headers(staged).select(
        "sensor_id", parse_reading_time("timestamp").alias("timestamp"),
        number_text("temperature").cast("float").alias("temperature_c"),
        number_text("temperature_f").cast("float").alias("temperature_f"), "ds")
