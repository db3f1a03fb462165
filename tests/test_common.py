"""Generic operators: defaults, guards, routing, JSON record round trips."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from kilnworks.operators.common import (
    EmptyResultError, decode_records, encode_records, fill_defaults, require_rows, route_rows,
)
from kilnworks.operators.requests import RejectedRequestsError, check_score_requests
from kilnworks.schemas import CUSTOMERS, SCORE_REQUEST, SCORE_REQUESTS


def test_fill_defaults(spark):
    now = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("C001", 650, "B")], "user_id string, credit_score long, grade string")
    r = fill_defaults(df, CUSTOMERS, now).first()
    assert r.asDict() == {"user_id": "C001", "income": None, "loan_amt": None,
                          "credit_score": 650, "grade": "B",
                          "created_at": now.replace(tzinfo=None)}


def test_require_rows(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert require_rows(df, "none") is df
    with pytest.raises(EmptyResultError):
        require_rows(df.where("x > 1"), "nothing to store")


def test_route_rows_keeps_every_row(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    out = route_rows(df, F.col("x") < 3, {"y": F.col("x") * 2}).collect()
    assert sorted((r.x, r.route, r.y) for r in out if r.x is not None) == \
        [(1, "process", 2), (5, "skip", None)]
    assert [r.route for r in out if r.x is None] == ["skip"]


def test_records_round_trip(spark):
    rows = [(1, "C1", 5000, 10), (1, "C2", -1, 0), (1, "C1", 5000, 10), (2, "C3", 7, 7)]
    df = spark.createDataFrame(rows, "batch_id long, user_id string, income long, loan_amt long")
    encoded = encode_records(df, ["batch_id"], ["user_id", "income", "loan_amt"])
    got = {r.batch_id: (r.n_records, sorted(map(lambda e: tuple(e.values()),
                                                json.loads(r.payload)))) for r in encoded.collect()}
    assert got == {1: (3, sorted([("C1", 5000, 10), ("C2", -1, 0), ("C1", 5000, 10)])),
                   2: (1, [("C3", 7, 7)])}
    decoded = decode_records(encoded, "payload", SCORE_REQUEST, keep=["batch_id"])
    assert sorted(tuple(r) for r in decoded.collect()) == sorted(
        (b, u, i, lo) for b, u, i, lo in rows)


def test_check_score_requests_raises_or_quarantines(spark, scratch):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "C001", "5000", "2000", t), (1, "C002", "5,000", "2000", t),
            (2, None, "1", "1", t)]
    df = spark.createDataFrame(rows, SCORE_REQUESTS)
    with pytest.raises(RejectedRequestsError):
        check_score_requests(df)
    valid = check_score_requests(df, on_reject="quarantine", quarantine=f"{scratch}/q")
    assert [tuple(r) for r in valid.collect()] == [(1, "C001", 5000, 2000)]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/q").collect())
    assert reasons == ["income not an integer", "user_id missing"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.integers(0, 9)),
                max_size=25),
       st.dictionaries(st.sampled_from(["a", "b", "x"]), st.one_of(st.none(), st.integers(0, 9)),
                       max_size=3))
def test_update_by_key_keeps_rows_and_matches_a_dict_update(spark, rows, updates):
    from kilnworks.operators.keyed import update_by_key
    target = spark.createDataFrame(rows, "k string, v int")
    new = spark.createDataFrame(list(updates.items()), "k string, v int")
    out = sorted(update_by_key(target, new, "k", ["v"]).collect(), key=lambda r: (str(r.k), str(r.v)))
    want = sorted(((k, updates[k] if k in updates else v) for k, v in rows),
                  key=lambda r: (str(r[0]), str(r[1])))
    assert [tuple(r) for r in out] == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.just(100.0),
                          st.floats(min_value=-1e6, max_value=1e6)), max_size=30))
def test_route_rows_loses_nothing(spark, temps):
    from kilnworks.functions.readings import is_normal
    df = spark.createDataFrame([(t,) for t in temps], "temperature double")
    out = route_rows(df, is_normal("temperature")).collect()
    assert len(out) == len(temps)
    assert sum(r.route == "process" for r in out) == sum(
        t is not None and t == t and t < 100 for t in temps)
