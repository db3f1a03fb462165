"""Inputs at the edge of what each format allows, with their written results."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from kilnworks.functions.readings import parse_reading_time
from kilnworks.operators.replies import decode_replies
from kilnworks.operators.requests import encode_request_batches, find_key_conflicts, predict_batches
from kilnworks.plans import sensor_jobs, sensor_reports
from kilnworks.schemas import RAW_READINGS_TABLE, SCORE_REQUESTS, STAGED_TEXT
from kilnworks.sources import files
from kilnworks.sources.landing import explode_readings, with_decoded_payload

SENT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_a_batch_of_150000_rows_is_encoded_and_answered(spark):
    rows = spark.range(150_000).selectExpr(
        "1L as batch_id", "concat('C', id) as user_id", "'5000' as income", "'1' as loan_amt",
        "timestamp'2026-03-01' as sent_at")
    payload = encode_request_batches(rows).first()
    assert payload["n_requests"] == len(json.loads(payload["payload"])) == 150_000
    answer = predict_batches(rows).first()
    assert (answer["status_code"], answer["n_scored"], len(json.loads(answer["body"]))) == (
        200, 150_000, 150_000)


def test_the_lowest_income_is_scored_exactly(spark):
    rows = [(1, "C001", "-9223372036854775808", "1", SENT), (2, "C002", "5000.5", "1", SENT),
            (2, "C003", "1", "1", SENT)]
    replies = {r["batch_id"]: r for r in predict_batches(spark.createDataFrame(rows, SCORE_REQUESTS)).collect()}
    score = json.loads(replies[1]["body"])[0]["credit_score"]
    assert -92233720368547760 + 300 <= score <= -92233720368547760 + 600
    assert (replies[2]["status_code"], replies[2]["n_scored"], replies[2]["body"]) == (422, 0, None)


def test_key_conflicts(spark):
    requests = spark.createDataFrame(
        [(1, u, "1", "1", SENT) for u in ("a", "a", "b", None, "c")], SCORE_REQUESTS)
    customers = spark.createDataFrame([("a",), ("b",)], "user_id string")
    assert sorted(map(tuple, find_key_conflicts(requests, customers).collect()), key=str) == [
        (1, "a", "repeated", 2), (1, "a", "stored", 2), (1, "b", "stored", 1), (1, None, "null", 1)]


@pytest.mark.parametrize("payload, layout, temperatures", [
    ('[{"temperature": 1}]', "array", [1.0]),
    ('[\n {"temperature": "97.5"},\n {"temperature": NaN} ]', "array", [97.5, math.nan]),
    ('[{"temperature": "NaN"}, {"temperature": "-Infinity"}, {"temperature": "12.5d"}]',
     "array", [None, None, None]),
    ('[{"temperature": 1}] [{"temperature": 2}]', "invalid", []),
    ('[{"temperature": 1}] trailing]', "invalid", []),
    ('{"temperature": 1}\n\n{"temperature": 2}', "lines", [1.0, 2.0]),
    ('{"temperature": 1} {"temperature": 2}', "invalid", []),
    ("[]", "array", []),
    ('[{"temperature": 1}, 5, "x", null, {"temperature": NaN}, {"temperature": "NaN"}, [2]]',
     "array", [1.0, math.nan, None]),
    ('[{"temperature": 1, "temperature": 2}, {"temperature": 3}]', "array", [2.0, 3.0]),
    ('[{"temperature": 1, "temperature": 2}, {"temperature": 3}, 5]', "array", [2.0, 3.0]),
    ("[{'temperature': 1}]", "invalid", []),
    ("{'temperature': 1}", "invalid", []),
    ("", "invalid", []),
])
def test_landed_payloads(spark, payload, layout, temperatures):
    decoded = with_decoded_payload(spark.createDataFrame([(payload,)], "payload string"))
    assert decoded.first()["layout"] == layout
    assert [str(r["temperature"]) for r in explode_readings(decoded).collect()] == [
        str(t) for t in temperatures]


def test_a_reply_followed_by_text_fails(spark):
    one = '[{"user_id": "C1", "credit_score": 700, "grade": "B"}]'
    rows = [(i, SENT, 200, body) for i, body in enumerate([one, one + one, one + " x]"])]
    replies = spark.createDataFrame(rows, "batch_id long, received_at timestamp, status_code int, body string")
    assert {r["batch_id"]: r["reason"] for r in decode_replies(replies).collect()} == {
        0: None, 1: "reply failed", 2: "reply failed"}


def test_reply_bodies_are_strict_json(spark):
    """Single quotes fail; a repeated name and values that aren't objects cost no other element."""
    one, named = '{"user_id": "C1", "credit_score": "700", "grade": "B"}', '{"user_id": "C0", "user_id": "C2"}'
    rows = [(i, SENT, 200, body) for i, body in enumerate([
        "[{'user_id': 'C1', 'credit_score': 700, 'grade': 'B'}]", f"[{one}, {named}]", f"[5, {one}, null]"])]
    replies = spark.createDataFrame(rows, "batch_id long, received_at timestamp, status_code int, body string")
    missing = "user_id missing, credit_score invalid, grade missing"
    assert sorted((r["batch_id"], r["position"], r["user_id"], r["reason"]) for r in decode_replies(replies).collect()
                  if r["batch_id"]) == [(1, 1, "C1", None), (1, 2, "C2", missing.partition(", ")[2]),
                                        (2, 1, None, missing), (2, 2, "C1", None), (2, 3, None, missing)]
    assert decode_replies(replies).filter("batch_id = 0").first()["reason"] == "reply failed"


def test_reading_times_have_four_digit_years(spark):
    df = spark.createDataFrame([("+12026-01-01 00:00:00",), ("2026-01-01 00:00:00",)], "t string")
    assert [r[0] for r in df.select(parse_reading_time("t")).collect()] == [None, dt.datetime(2026, 1, 1)]


def test_staged_text_survives(spark, scratch):
    texts = ['a\nb', 'a\r\nb', 'say "on"', 'back\\slash', '\\"', ' padded ', 'x,y', '', None]
    rows = [(f"SENSOR_{i}", "2026-03-01 00:00:00", "1.0", text, "33.8") for i, text in enumerate(texts)]
    files.write_stage_csv(spark.createDataFrame(rows, STAGED_TEXT), scratch, "2026-03-01")
    back = files.read_stage_csv(spark, scratch, "2026-03-01").orderBy("sensor_id").collect()
    assert [r["status"] for r in back] == texts


def test_a_renamed_staged_column_fails(spark, scratch):
    rows = [("SENSOR_1", "2026-03-01 00:00:00", "1.0", "on", "33.8", dt.date(2026, 3, 1))]
    spark.createDataFrame(rows, "sensor_id string, timestamp string, celsius string, status string, "
                                "temperature_f string, ds date").write.parquet(f"{scratch}/staged_readings.parquet")
    with pytest.raises(ValueError, match="temperature"):
        sensor_reports.read_stage_csv(spark, scratch)


def test_quarantine_follows_corrections(spark, scratch):
    day = dt.date(2026, 3, 1)
    raw = lambda t: spark.createDataFrame([("SENSOR_1", "2026-03-01 00:00:00", t, "on", day)], RAW_READINGS_TABLE)
    folder = f"{scratch}/quarantine"
    assert [sensor_jobs.quarantine_anomalies(spark, raw(t), folder).count() for t in (20.0, 200.0, 20.0)] == [0, 1, 0]


def test_ids_of_an_interrupted_load_are_not_given_again(spark, scratch, monkeypatch):
    """The load stops after its rows are written and before it has cleaned up."""
    day = dt.date(2026, 3, 1)
    raw = spark.createDataFrame([("SENSOR_1", "2026-03-01 00:00:00", float(i), "on", day) for i in range(3)],
                                RAW_READINGS_TABLE)
    batch, target = sensor_jobs.normal_day_batch(raw, day), f"{scratch}/readings"

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(sensor_jobs.wh, "remove_staging", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            sensor_jobs.append_batch(spark, batch, target)
    sensor_jobs.append_batch(spark, batch, target)
    ids = sensor_jobs.read_readings(spark, target).select(F.collect_list("id")).first()[0]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6]
