"""Overheating episodes: runs of hot seconds of one oven sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnworks.functions.readings import is_normal, parse_reading_time


def overheating_episodes(raw: DataFrame) -> DataFrame:
    """One row per longest run of a sensor's hot seconds with no normal second between.

    A second is hot when its highest temperature is 100 or more. An episode is
    named by the number of normal seconds before it, which the normal second that
    ends it shares. That number is counted within a sensor's day (at most 86,400
    seconds) and added to the count of the days before, so no task sorts a
    sensor's whole history.
    """
    at = parse_reading_time("timestamp")
    seconds = (raw.select("sensor_id", at.alias("at"), "temperature")
               .where(F.col("sensor_id").isNotNull() & F.col("at").isNotNull()
                      & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
               .groupBy("sensor_id", "at").agg(F.max("temperature").alias("peak"))
               .select("sensor_id", "at", "peak", F.to_date("at").alias("day"),
                       is_normal("peak").cast("long").alias("normal")))
    earlier_days = (Window.partitionBy("sensor_id").orderBy("day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    days = seconds.groupBy("sensor_id", "day").agg(F.sum("normal").alias("normals")).select(
        "sensor_id", "day",
        F.coalesce(F.sum("normals").over(earlier_days), F.lit(0)).alias("before"))
    earlier_seconds = (Window.partitionBy("sensor_id", "day").orderBy("at")
                       .rowsBetween(Window.unboundedPreceding, -1))
    numbered = (seconds.withColumn("today", F.coalesce(F.sum("normal").over(earlier_seconds),
                                                       F.lit(0)))
                .join(days, ["sensor_id", "day"])
                .withColumn("episode", F.col("before") + F.col("today")))
    hot = F.col("normal") == 0
    return (numbered.groupBy("sensor_id", "episode").agg(
        F.min(F.when(hot, F.col("at"))).alias("started_at"),
        F.max(F.when(hot, F.col("at"))).alias("last_hot_at"),
        F.count_if(hot).alias("hot_seconds"),
        F.max(F.when(hot, F.col("peak"))).alias("peak_c"),
        F.min(F.when(~hot, F.col("at"))).alias("recovered_at"))
        .where(F.col("hot_seconds") > 0).drop("episode"))
