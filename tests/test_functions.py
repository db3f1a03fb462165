"""Column functions against boundary values and brute-force Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from kilnworks.functions import (
    base_score, celsius_to_fahrenheit, credit_grade, credit_score, floor_div,
    format_entity_id, income_bonus, is_customer_id, is_normal, is_sensor_id,
    parse_reading_time, render_reading_time, run_date_keys, shift_run_date,
    strict_long, with_round_half_even,
)


def test_fahrenheit_and_normal_rule(spark):
    temps = [(-40.0,), (20.0,), (36.6,), (99.99,), (100.0,), (150.0,), (None,), (float("nan"),)]
    df = spark.createDataFrame(temps, "t double")
    out = df.select("t", is_normal("t").alias("ok"),
                    celsius_to_fahrenheit("t").alias("f")).collect()
    got = {(r.t if r.t is None or not math.isnan(r.t) else "nan"): (r.ok, r.f) for r in out}
    assert got[-40.0] == (True, -40.0)
    assert got[20.0] == (True, 68.0)
    assert got[36.6] == (True, 97.88000000000001)
    assert got[99.99] == (True, 211.982)
    for t in (100.0, 150.0, None, "nan"):
        assert got[t][0] is False


def _python_base(uid: str, seed: int = 42) -> int:
    return 300 + int(hashlib.md5(f"{seed}:score:{uid}".encode()).hexdigest()[:8], 16) % 301


def test_base_score_known_keys(spark):
    df = spark.createDataFrame([("C001",), ("C002",), ("C003",), ("고객",), (None,)], "u string")
    got = {r.u: r.b for r in df.select("u", base_score("u").alias("b")).collect()}
    assert got["C001"] == 520 and got["C002"] == 344 and got["C003"] == 574
    assert got["고객"] == _python_base("고객")
    assert got[None] is None


@pytest.mark.parametrize("income,base,score,grade", [
    (999, 599, 599, "C"), (1000, 590, 600, "B"), (10000, 600, 700, "B"),
    (19999, 600, 790, "B"), (20000, 600, 800, "A"), (39000, 600, 990, "A"),
    (40000, 600, 990, "A"), (-1, 300, 290, "C"), (-40000, 300, -100, "C"),
])
def test_score_and_grade_boundaries(spark, income, base, score, grade):
    df = spark.createDataFrame([(income, base)], "income long, base int")
    r = df.select(credit_score("income", F.col("base")).alias("s")).withColumn(
        "g", credit_grade("s")).first()
    assert (r.s, r.g) == (score, grade)


def test_null_income_gives_null_score(spark):
    df = spark.createDataFrame([(None, 500)], "income long, base int")
    r = df.select(credit_score("income", F.col("base")).alias("s")).withColumn(
        "g", credit_grade("s")).first()
    assert r.s is None and r.g is None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1), min_size=1,
                max_size=40))
def test_floor_div_matches_python(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x long")
    got = [r.q for r in df.select(floor_div("x", 1000).alias("q")).collect()]
    assert got == [x // 1000 for x in xs]
    bonus = [r.b for r in df.select(income_bonus("x").alias("b")).collect()]
    assert bonus == [(x // 1000) * 10 for x in xs]


def test_strict_long(spark):
    cases = {"12": 12, "-5": -5, "007": 7, "-0": 0, " 12": None, "12 ": None, "1e0": None,
             "7000.5": None, "7000.0": None, "5,000": None, "+5": None, "": None, "abc": None,
             "N/A": None, "99999999999999999999": None, "9223372036854775807": 2 ** 63 - 1,
             "-9223372036854775808": -(2 ** 63), "12\n": None, "٣": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.v for r in df.select("t", strict_long("t").alias("v")).collect()}
    for text, value in cases.items():
        assert got[text] == value, text
    assert got[None] is None


def test_reading_time_parse_and_render(spark):
    texts = ["2026-03-01 08:19:57", "2026-02-30 10:00:00", "2026-3-1 1:2:3",
             "2026-03-01T08:19:57", "2026/03/01 08:19:57", "", "N/A", None,
             "2026-03-01 24:00:00", "2026-03-01 23:59:60", " 2026-03-01 08:19:57",
             "2024-02-29 00:00:00", "2023-02-29 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = {r.t: (r.p, r.s) for r in df.select(
        "t", parse_reading_time("t").alias("p"),
        render_reading_time(parse_reading_time("t")).alias("s")).collect()}
    assert out["2026-03-01 08:19:57"] == (dt.datetime(2026, 3, 1, 8, 19, 57),
                                          "2026-03-01 08:19:57")
    assert out["2024-02-29 00:00:00"][0] == dt.datetime(2024, 2, 29)
    for t in texts:
        if t not in ("2026-03-01 08:19:57", "2024-02-29 00:00:00"):
            assert out[t] == (None, None), t


def test_reading_time_is_not_shifted_by_session_zone(spark):
    # A wall-clock time that does not exist in New York (clocks jump forward).
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:00",)], "t string")
        assert df.select(parse_reading_time("t")).first()[0] == dt.datetime(2026, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True), min_size=1, max_size=50))
def test_round_half_even_matches_python_round(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for x, r in with_round_half_even(df, "x", "r").collect():
        if math.isnan(x):
            assert math.isnan(r)
        elif math.isinf(x):
            assert r == x
        else:
            assert r == round(x, 2), x


def test_round_half_even_known_values(spark):
    cases = {2.675: 2.67, 0.125: 0.12, 0.375: 0.38, 1.005: 1.0, 9999.99: 9999.99,
             -2.675: -2.67, 123456.785: round(123456.785, 2)}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "x double")
    got = {x: r for x, r in with_round_half_even(df, "x", "r").collect()}
    for x, r in cases.items():
        assert got[x] == r
    assert got[None] is None


def test_entity_ids_and_dates(spark):
    df = spark.createDataFrame([(7,), (1000,)], "n long")
    assert [r[0] for r in df.select(format_entity_id("n", "C", 3)).collect()] == ["C007", "C1000"]
    assert [r[0] for r in df.select(format_entity_id("n", "SENSOR_")).collect()] == \
        ["SENSOR_7", "SENSOR_1000"]
    ds, nodash = run_date_keys("2024-03-07")
    r = spark.range(1).select(ds, nodash, shift_run_date("2024-03-07", -7)).first()
    assert tuple(r) == ("2024-03-07", "20240307", dt.date(2024, 2, 29))
    keys = ["SENSOR_1", "SENSOR_0", "SENSOR_01", "sensor_1", " SENSOR_1", "SENSOR_",
            "C001", "C1000", "C0100", "C01", "c001", "C12345", "C 001", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: (r.s, r.c) for r in df.select("k", is_sensor_id("k").alias("s"),
                                              is_customer_id("k").alias("c")).collect()}
    assert [k for k in keys if got[k][0]] == ["SENSOR_1", "SENSOR_0"]
    assert [k for k in keys if got[k][1]] == ["C001", "C1000", "C12345"]
