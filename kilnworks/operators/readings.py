"""Operators over raw sensor readings.

All of them are narrow projections and filters (fused into the scan stage),
or aggregations whose map-side partial step collapses hot keys before the
shuffle, so a sensor or a day holding a large share of the rows does not
overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnworks.operators.common import route_rows
from kilnworks.functions.readings import (
    anomaly_reason, celsius_to_fahrenheit, is_normal, parse_reading_time,
    render_reading_time, with_round_half_even,
)


def filter_normal_readings(raw: DataFrame, temperature: str = "temperature") -> DataFrame:
    """Keep readings whose temperature is a number below 100 (NULL and NaN fail)."""
    return raw.where(is_normal(temperature))


def project_loaded_shape(readings: DataFrame, ds=None) -> DataFrame:
    """Readings in the loaded table's shape: sensor_id, parsed timestamp,
    temperature_c and temperature_f narrowed to float, and ds.

    ``readings`` needs ``sensor_id``, ``timestamp`` (text) and ``temperature``
    (double); ``ds`` overrides the run date when given.
    """
    t = F.col("temperature")
    return readings.select(
        F.col("sensor_id"),
        parse_reading_time(F.col("timestamp")).alias("timestamp"),
        t.cast("float").alias("temperature_c"),
        celsius_to_fahrenheit(t).cast("float").alias("temperature_f"),
        (F.lit(ds).cast("date") if ds is not None else F.col("ds")).alias("ds"),
    )


def normal_readings(raw: DataFrame) -> DataFrame:
    """Normal readings with Fahrenheit, in the loaded table's column shape."""
    return project_loaded_shape(filter_normal_readings(raw))


def quarantine_anomalies(raw: DataFrame) -> DataFrame:
    """Every reading the normal filter drops, with reason missing / nan / high."""
    return (raw.where(~is_normal("temperature"))
            .select("sensor_id", "timestamp", "temperature", "status", "ds",
                    anomaly_reason("temperature").alias("reason")))


def route_readings(raw: DataFrame) -> DataFrame:
    """Send each reading down a 'process' or a 'skip' path.

    Normal readings take the process path, where they get ``temperature_f``; it is
    NULL for the rest. No row is lost or added.
    """
    return route_rows(raw, is_normal("temperature"), {"temperature_f": celsius_to_fahrenheit("temperature")})


def daily_anomaly_share(raw: DataFrame) -> DataFrame:
    """Per run date: raw, normal and each kind of anomaly, and the share kept."""
    t = F.col("temperature")
    reason = anomaly_reason(t)
    return (raw.groupBy("ds").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_normal(t)).alias("normal_rows"),
        F.count_if(reason == "missing").alias("missing_rows"),
        F.count_if(reason == "nan").alias("nan_rows"),
        F.count_if(reason == "high").alias("high_rows"))
        .withColumn("normal_share", F.col("normal_rows") / F.col("raw_rows")))


def approx_daily_active_sensors(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run date, row count and a HyperLogLog estimate of distinct sensors.

    Sketches merge map-side, so the shuffle carries one small sketch per day
    and task instead of every sensor id.
    """
    return (raw.groupBy("ds").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct("sensor_id", rsd).cast("double")
        .alias("active_sensors_estimate")))


def late_readings(raw: DataFrame) -> DataFrame:
    """Readings whose event date differs from their run date, and by how many days."""
    ts = parse_reading_time("timestamp")
    return (raw.select("sensor_id", ts.alias("timestamp"), "temperature", "ds")
            .withColumn("event_date", F.to_date("timestamp"))
            .where(F.col("timestamp").isNotNull() & (F.col("event_date") != F.col("ds")))
            .withColumn("days_late", F.datediff("ds", "event_date").cast("int")))


def round_readings(raw: DataFrame, digits: int = 2) -> DataFrame:
    """Round temperatures to ``digits`` decimals and flag values that changed."""
    t = F.col("temperature")
    rounded = with_round_half_even(raw, "temperature", "rounded", digits)
    return rounded.select(
        "sensor_id", "timestamp", "ds", "temperature", "rounded",
        F.when(t.isNull() | F.isnan(t), F.lit(None).cast("boolean"))
        .otherwise(F.col("rounded") != t).alias("changed"))


def parse_reading_times(raw: DataFrame) -> DataFrame:
    """Distinct reading-time texts with their parse, rendering and row count."""
    counted = raw.groupBy(F.col("timestamp").alias("timestamp_text")).agg(
        F.count(F.lit(1)).alias("rows"))
    parsed = parse_reading_time("timestamp_text")
    return counted.select("timestamp_text", parsed.alias("parsed"),
                          render_reading_time(parsed).alias("rendered"), "rows")
