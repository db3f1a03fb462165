"""Surrogate ids: exactly start+1..start+n, repeatable, over many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from kilnworks.operators.ids import assign_ids
from kilnworks.plans import sensor_reports


def test_ids_are_consecutive_and_repeatable(spark, scratch):
    # Identical rows on purpose: copies must still get distinct ids.
    rows = [("SENSOR_1", i % 7) for i in range(5000)] + [("SENSOR_2", 1)] * 300
    path = f"{scratch}/batch"
    spark.createDataFrame(rows, "s string, v int").repartition(13).write.parquet(path)
    batch = spark.read.parquet(path)
    first = assign_ids(batch, 41).collect()
    ids = sorted(r.id for r in first)
    assert ids == list(range(42, 42 + len(rows)))
    again = assign_ids(spark.read.parquet(path), 41).collect()
    assert sorted((r.id, r.s, r.v) for r in first) == sorted((r.id, r.s, r.v) for r in again)


def test_assign_ids_on_empty_input(spark, scratch):
    spark.createDataFrame([], "s string").write.parquet(f"{scratch}/empty")
    assert assign_ids(spark.read.parquet(f"{scratch}/empty"), 10).count() == 0


def test_assign_reading_ids_continue_after_loaded_max(spark, data_dir):
    lake = f"{data_dir}/sf0.001"
    out = sensor_reports.assign_reading_ids(spark, lake)
    loaded_max = spark.read.parquet(f"{lake}/sensor_readings.parquet").agg(F.max("id")).first()[0]
    n = sensor_reports.normal_readings(spark, lake).count()
    assert sorted(r.id for r in out.select("id").collect()) == \
        list(range(loaded_max + 1, loaded_max + n + 1))
