"""Score log, renewal, the learned model, partial loads and interrupted replacements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kilnworks.operators.episodes import overheating_episodes
from kilnworks.operators.ids import assign_ids
from kilnworks.operators.replies import decode_replies
from kilnworks.plans import credit_model, customer_jobs, score_upkeep, sensor_jobs
from kilnworks.schemas import CUSTOMERS, RAW_READINGS_TABLE, SCORE_REPLIES, SCORE_REQUESTS

DAY = dt.date(2026, 3, 1)
T0 = dt.datetime(2026, 3, 1, 12)


def reply(*elements: tuple[str, int, str]) -> str:
    return "[" + ", ".join(f'{{"user_id": "{u}", "credit_score": {s}, "grade": "{g}"}}'
                           for u, s, g in elements) + "]"


@pytest.fixture()
def customers(spark, scratch) -> str:
    rows = [("C001", 5000, 1000, 500, "C", T0), ("C002", 5000, 1000, None, None, T0),
            ("C003", None, 1000, None, None, T0)]
    spark.createDataFrame(rows, CUSTOMERS).write.parquet(f"{scratch}/customers")
    return f"{scratch}/customers"


def test_each_applied_score_is_logged_once(spark, customers, scratch, monkeypatch):
    one = (1, T0, 200, reply(("C001", 700, "B"), ("C001", 810, "A"), ("unknown", 1, "C")))
    later = (2, T0 + dt.timedelta(days=1), 200, reply(("C001", 600, "B")))
    replies = spark.createDataFrame([later, one, one], SCORE_REPLIES)
    log = f"{scratch}/log"

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(score_upkeep, "apply_updates", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            score_upkeep.apply_and_log_scores(spark, replies, customers, log)
    for _ in range(2):
        entries = score_upkeep.apply_and_log_scores(spark, replies, customers, log)
    rows = entries.where("source = 'reply'").orderBy("received_at", "position").collect()
    assert [(r.user_id, r.previous_score, r.previous_grade, r.credit_score, r.grade) for r in rows] == [
        ("C001", 500, "C", 700, "B"), ("C001", 700, "B", 810, "A"), ("C001", 810, "A", 600, "B")]
    assert [r.user_id for r in entries.where("source = 'run'").collect()] == ["C002"]
    stored = {r.user_id: r.credit_score for r in customer_jobs.read_customers(spark, customers).collect()}
    assert (stored["C001"], stored["C003"]) == (600, None) and stored["C002"] >= 350


def test_renewed_scores_are_not_due_again(spark, customers, scratch):
    replies = spark.createDataFrame([(1, T0 + dt.timedelta(days=30), 500, "error")], SCORE_REPLIES)
    renew = lambda: {r.user_id: r.reason for r in score_upkeep.renew_due_scores(
        spark, replies, customers, f"{scratch}/times").collect()}
    assert renew() == {"C001": "due", "C002": "unscored"}
    assert renew() == {}


def test_learned_scores(spark, scratch):
    people = spark.range(3000).select(
        F.format_string("C%04d", "id").alias("user_id"), (F.col("id") * 37 % 40_000).cast("int").alias("income"),
        F.lit(1000).alias("loan_amt"), (300 + F.xxhash64("id") % 150 + F.col("id") * 37 % 40_000 / 100)
        .cast("int").alias("credit_score"))
    predicted = credit_model.train_credit_model(people, f"{scratch}/model")
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("credit_score") - guess, 2)))
    mean = people.agg(F.avg("credit_score")).first()[0]
    model, constant = people.join(predicted, "user_id").agg(error(F.col("predicted_score")), error(F.lit(mean))).first()
    assert model < 0.9 * constant
    raised = people.withColumn("credit_score", F.col("credit_score") + 100)
    again = credit_model.train_credit_model(raised, f"{scratch}/raised")
    average = lambda df: df.agg(F.avg("predicted_score")).first()[0]
    assert average(again) - average(predicted) == pytest.approx(100, abs=1)
    loaded = credit_model.predict_scores(people, credit_model.load_credit_model(f"{scratch}/model"))
    assert average(loaded) == pytest.approx(average(predicted))
    with pytest.raises(ValueError, match="too few"):
        credit_model.train_credit_model(people.limit(10), f"{scratch}/small")


def test_partial_loads_are_completed_once(spark, scratch):
    items = ['{"sensor_id": "S", "timestamp": "2026-03-01 00:00:00", "temperature": %s}' % t
             for t in ("1.5", "1.5", "2.5", "100", "null")]
    landing = spark.createDataFrame([("a.json", DAY, T0, f"[{', '.join(items)}]")],
                                    "file_name string, ds date, landed_at timestamp, payload string")
    loaded = spark.createDataFrame([("S", "2026-03-01 00:00:00", t, "on", DAY) for t in (1.5, 9.5)],
                                   RAW_READINGS_TABLE)
    target = f"{scratch}/readings"
    sensor_jobs.append_readings(spark, loaded, target, DAY)
    added = sensor_jobs.complete_partial_loads(spark, landing, target)
    assert sorted((r.id, r.temperature_c) for r in added.collect())[0][0] == 3
    assert sorted(r.temperature_c for r in added.collect()) == [1.5, 2.5]
    assert sensor_jobs.complete_partial_loads(spark, landing, target).count() == 0
    assert sensor_jobs.read_readings(spark, target).count() == 4


def test_episodes_span_days_and_pauses(spark):
    times = [("01 10:00:00", 20.0), ("01 10:00:01", 100.0), ("01 10:00:01", 50.0), ("03 00:00:00", 130.0),
             ("03 00:00:00", 130.0), ("04 09:00:00", 99.9), ("04 09:00:01", 200.0), ("04 10:00:00", None)]
    raw = spark.createDataFrame([("S", f"2026-03-{at}", t, "on", DAY) for at, t in times], RAW_READINGS_TABLE)
    at = lambda day, *time: dt.datetime(2026, 3, day, *time)
    assert [tuple(r) for r in overheating_episodes(raw).orderBy("started_at").collect()] == [
        ("S", at(1, 10, 0, 1), at(3), 2, 130.0, at(4, 9)),
        ("S", at(4, 9, 0, 1), at(4, 9, 0, 1), 1, 200.0, None)]


def test_ids_do_not_depend_on_how_the_scan_is_split(spark, scratch):
    spark.range(20_000).repartition(3).write.option("parquet.block.size", 4096).parquet(f"{scratch}/t")

    def numbered(split: str) -> list:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            kept = spark.read.parquet(f"{scratch}/t").withColumnRenamed("id", "v").where("v % 3 = 0")
            return sorted(map(tuple, assign_ids(kept, 5, filtered=True).select("id", "v").collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert numbered("10000") == numbered("128MB")
    assert [i for i, _ in numbered("10000")] == list(range(6, 6 + 6667))


def test_reply_fields_keep_their_json_types(spark):
    body = ('[{"user_id": 123, "credit_score": 700, "grade": "B"}, 5, null, '
            '{"user_id": "C1", "credit_score": "700", "grade": 1}, {"user_id": "C1", "credit_score": 1.5, "grade": "A"}]')
    rows = decode_replies(spark.createDataFrame([(1, T0, 200, body), (2, T0, 200, "[]")], SCORE_REPLIES)).collect()
    everything = "user_id missing, credit_score invalid, grade missing"
    assert [(r.position, r.reason) for r in sorted(rows, key=lambda r: r.position)] == [
        (1, "user_id missing"), (2, everything), (3, everything), (4, "grade missing"), (5, "credit_score invalid")]


def test_keys_taken_by_an_earlier_batch_are_reported(spark, scratch):
    rows = [(1, "a", "1", "1", T0), (2, "a", "1", "1", T0), (2, "b", "1", "1", T0)]
    customer_jobs.score_and_insert(spark, spark.createDataFrame(rows, SCORE_REQUESTS), f"{scratch}/new",
                                   quarantine=f"{scratch}/rejected")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/rejected/key_conflicts").collect()] == [
        (2, "a", "inserted by an earlier batch", 1)]
