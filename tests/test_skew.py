"""Hot keys: one reading, customer or batch holding a third of all rows.

The operators must stay exact; partial aggregation collapses the hot group
before any shuffle (checked in the plans of the aggregating operators)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kilnworks.operators.dedupe import duplicate_groups, keep_first_copy
from kilnworks.operators.ids import assign_ids
from kilnworks.operators.replies import latest_scores
from kilnworks.operators.requests import validate_score_requests
from kilnworks.schemas import SCORE_REQUESTS

N = 30_000


def test_copies_of_one_reading_holding_a_third(spark, scratch):
    day = dt.date(2026, 3, 1)
    ts = dt.datetime(2026, 3, 1, 8)
    df = spark.range(N).select(
        (F.col("id") + 1).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("SENSOR_1"))
         .otherwise(F.concat(F.lit("SENSOR_"), (F.col("id") + 2).cast("string"))).alias("sensor_id"),
        F.lit(ts).cast("timestamp_ntz").alias("timestamp"),
        F.lit(20.5).cast("float").alias("temperature_c"),
        F.lit(68.9).cast("float").alias("temperature_f"),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(day).alias("ds")).repartition(8)
    groups = duplicate_groups(df).collect()
    assert [(g.sensor_id, g.copies, g.first_id) for g in groups] == [("SENSOR_1", N // 3, 1)]
    kept = keep_first_copy(df)
    assert kept.count() == N - N // 3 + 1
    assert kept.where("sensor_id = 'SENSOR_1'").select("id").first()[0] == 1
    plan = duplicate_groups(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_ids_over_a_hot_partition_set(spark, scratch):
    path = f"{scratch}/batch"
    spark.range(N).select(F.when(F.col("id") % 3 == 0, F.lit("SENSOR_1"))
                          .otherwise(F.lit("x")).alias("s")).repartition(7).write.parquet(path)
    ids = [r.id for r in assign_ids(spark.read.parquet(path), 100).select("id").collect()]
    assert sorted(ids) == list(range(101, 101 + N))


def test_latest_score_of_a_customer_scored_very_often(spark):
    t0 = dt.datetime(2026, 3, 1)
    df = spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit("C001")).otherwise(
            F.concat(F.lit("C"), (F.col("id") + 1000).cast("string"))).alias("user_id"),
        (F.lit(t0).cast("timestamp") + F.make_interval(secs=F.col("id").cast("int")))
        .alias("received_at"),
        F.col("id").alias("batch_id"), F.lit(1).alias("position"),
        (F.col("id") % 1000).cast("int").alias("credit_score"), F.lit("B").alias("grade"))
    hot = latest_scores(df).where("user_id = 'C001'").first()
    last = ((N - 1) // 3) * 3
    assert hot.credit_score == last % 1000


def test_one_batch_holding_a_third_of_requests(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(0 if i % 3 == 0 else i, f"C{i:05d}", "5000" if i != 3 else "bad", "100", t)
            for i in range(3000)]
    out = validate_score_requests(spark.createDataFrame(rows, SCORE_REQUESTS))
    hot = out.where("batch_id = 0").groupBy("batch_ok").count().collect()
    assert [(r.batch_ok, r["count"]) for r in hot] == [(False, 1000)]
    assert out.where("batch_id <> 0").where(~F.col("batch_ok")).count() == 0
