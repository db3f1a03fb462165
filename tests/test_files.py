"""Landing JSON and staging CSV folders: round trips, empty days, header checks."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from kilnworks.operators.scoring import score_customers
from kilnworks.plans import sensor_jobs
from kilnworks.schemas import CUSTOMERS, RAW_READINGS_TABLE
from kilnworks.sources import files

DAY1, DAY2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)

# Made-up readings with odd values: padded ids, NULLs, NaN, an empty status.
RAW = [(" SENSOR_1 ", "2026-03-01 00:00:00", 20.0, "", DAY1),
       (None, None, None, None, DAY1),
       ("SENSOR_2", "bad", float("nan"), "ON", DAY1),
       ("SENSOR_3", "2026-03-01 01:00:00", 150.0, "on", DAY1),
       ("SENSOR_4", "2026-03-02 01:00:00", 30.5, "on", DAY2)]


def _key(r):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else str(x) for x in r)


def test_landing_json_round_trip_and_day_replacement(spark, scratch):
    raw = spark.createDataFrame(RAW, RAW_READINGS_TABLE)
    root = f"{scratch}/landing"
    files.write_landing_json(raw, root, DAY1)
    files.write_landing_json(raw, root, DAY2)
    back = files.read_landing_json(spark, root, DAY1).collect()
    assert sorted(map(_key, back)) == sorted(_key(r) for r in RAW if r[4] == DAY1)
    files.write_landing_json(raw.where(F.lit(False)), root, DAY1)
    assert files.read_landing_json(spark, root, DAY1).count() == 0
    assert files.read_landing_json(spark, root, DAY2).count() == 1


def test_empty_stage_writes_header_only(spark, scratch):
    raw = spark.createDataFrame(RAW, RAW_READINGS_TABLE)
    landing, stage = f"{scratch}/landing", f"{scratch}/stage"
    files.write_landing_json(raw.where(F.col("temperature") >= 100), landing, DAY1)
    path = sensor_jobs.stage_sensor_day(spark, landing, stage, DAY1)
    text = "".join(open(f"{path}/{name}").read()
                   for name in __import__("os").listdir(path) if name.endswith(".csv"))
    assert text.splitlines()[0] == "sensor_id,timestamp,temperature,status,temperature_f"
    assert files.read_stage_csv(spark, stage, DAY1).count() == 0


def test_stage_keeps_padding_and_empty_status(spark, scratch):
    raw = spark.createDataFrame(RAW, RAW_READINGS_TABLE)
    landing, stage = f"{scratch}/landing", f"{scratch}/stage"
    files.write_landing_json(raw, landing, DAY1)
    sensor_jobs.stage_sensor_day(spark, landing, stage, DAY1)
    rows = files.read_stage_csv(spark, stage, DAY1).collect()
    assert [(r.sensor_id, r.timestamp, r.status, r.temperature_f) for r in rows] == \
        [(" SENSOR_1 ", "2026-03-01 00:00:00", "", "68.0")]


def test_stage_csv_with_other_header_fails(spark, scratch):
    path = f"{scratch}/stage/ds={DAY1.isoformat()}"
    import os
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as out:
        out.write("sensor,timestamp,temperature,status,temperature_f\nS,x,1,on,33.8\n")
    with pytest.raises(Exception):
        files.read_stage_csv(spark, f"{scratch}/stage", DAY1).collect()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.text(min_size=1, max_size=8),
                          st.integers(min_value=-10 ** 7, max_value=10 ** 7)),
                min_size=1, max_size=30, unique_by=lambda t: t[0]),
       st.integers(min_value=1, max_value=7))
def test_scores_ignore_partitioning(spark, people, parts):
    rows = [(u, i, 1000, None, None, None) for u, i in people]
    df = spark.createDataFrame(rows, CUSTOMERS)
    one = sorted(tuple(r) for r in score_customers(df.coalesce(1)).collect())
    many = sorted(tuple(r) for r in score_customers(df.repartition(parts)).collect())
    assert one == many
