"""Write jobs on small tables built by the tests (values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kilnworks.operators.keyed import DuplicateKeyError, update_by_key
from kilnworks.operators.scoring import formula_model, score_batches
from kilnworks.plans import customer_jobs, sensor_jobs
from kilnworks.schemas import CUSTOMERS, RAW_READINGS_TABLE, READING_COLUMNS, SCORE_REQUESTS

DAY1, DAY2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
NOW = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

RAW = [
    ("SENSOR_1", "2026-03-01 08:00:00", 20.0, "on", DAY1),
    ("SENSOR_1", "2026-03-01 08:00:00", 20.0, "on", DAY1),        # exact repeat
    ("SENSOR_2", "2026-02-27 23:59:59", 99.99, "off", DAY1),      # late reading
    ("SENSOR_3", "2026-03-01T08:00:00", 36.6, None, DAY1),        # unparseable time
    (" sensor_4 ", "2026-03-01 09:00:00", -40.0, "ON", DAY1),
    ("SENSOR_5", "2026-03-01 10:00:00", 100.0, "on", DAY1),       # exactly 100: anomaly
    ("SENSOR_6", "2026-03-01 10:00:00", None, "on", DAY1),
    ("SENSOR_7", "2026-03-01 10:00:00", float("nan"), "on", DAY1),
    ("SENSOR_8", "2026-03-02 10:00:00", 55.5, "on", DAY2),
    ("SENSOR_9", "2026-03-02 11:00:00", 150.0, "on", DAY2),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(RAW, RAW_READINGS_TABLE)


def _readings(df):
    return sorted((tuple(r[c] for c in READING_COLUMNS) for r in df.collect()),
                  key=lambda t: tuple(str(x) for x in t))


def test_append_twice_duplicates_with_distinct_ids(spark, raw, scratch):
    target = f"{scratch}/sensor_readings"
    first = sensor_jobs.append_readings(spark, raw, target, DAY1, NOW)
    assert first.count() == 5
    sensor_jobs.append_readings(spark, raw, target, DAY1, NOW)
    table = sensor_jobs.read_readings(spark, target)
    ids = [r.id for r in table.collect()]
    assert len(ids) == 10 and sorted(ids) == list(range(1, 11))
    assert table.select(*READING_COLUMNS).distinct().count() == 4


def test_replace_day_is_idempotent_and_clears(spark, raw, scratch):
    target = f"{scratch}/sensor_readings"
    sensor_jobs.append_readings(spark, raw, target, DAY2, NOW)
    sensor_jobs.replace_reading_day(spark, raw, target, DAY1, NOW)
    once = _readings(sensor_jobs.read_readings(spark, target))
    sensor_jobs.replace_reading_day(spark, raw, target, DAY1, NOW)
    assert _readings(sensor_jobs.read_readings(spark, target)) == once
    day2 = sensor_jobs.read_readings(spark, target).where(F.col("ds") == DAY2).collect()
    only_anomalies = raw.where(F.col("temperature") >= 100)
    sensor_jobs.replace_reading_day(spark, only_anomalies, target, DAY1, NOW)
    table = sensor_jobs.read_readings(spark, target)
    assert table.where(F.col("ds") == DAY1).count() == 0
    assert sorted(table.where(F.col("ds") == DAY2).collect()) == sorted(day2)


def _landing(spark, raw):
    """Landing files built from the raw rows: one JSON array per day."""
    import json
    files = []
    for d in (DAY1, DAY2):
        items = [{"sensor_id": r[0], "timestamp": r[1], "temperature": r[2], "status": r[3]}
                 for r in RAW if r[4] == d]
        text = json.dumps(items)
        files.append((f"sensor_data_{d:%Y%m%d}_0.json", d,
                      dt.datetime.combine(d, dt.time(23)), text))
    files.append(("sensor_data_20260301_1.json", DAY1, dt.datetime(2026, 3, 1, 23), "oops"))
    return spark.createDataFrame(files, "file_name string, ds date, landed_at timestamp, "
                                        "payload string")


def test_etl_day_equals_staged_pipeline(spark, raw, scratch):
    landing = _landing(spark, raw)
    day = sensor_jobs.sensor_etl_day(spark, landing, f"{scratch}/a", DAY1,
                                     quarantine=f"{scratch}/bad", now=NOW)
    staged = sensor_jobs.sensor_etl_staged(spark, raw, f"{scratch}/landing",
                                           f"{scratch}/stage", f"{scratch}/b", DAY1, NOW)
    assert _readings(day) == _readings(staged)
    assert len(_readings(day)) == 5
    assert spark.read.parquet(f"{scratch}/bad").count() == 1


def test_backfill_replaces_landed_days_only(spark, raw, scratch):
    target = f"{scratch}/sensor_readings"
    other = raw.withColumn("ds", F.lit(dt.date(2026, 2, 1)))
    sensor_jobs.append_readings(spark, other, target, dt.date(2026, 2, 1), NOW)
    before = sensor_jobs.read_readings(spark, target).collect()
    out = sensor_jobs.sensor_etl_backfill(spark, _landing(spark, raw), target, now=NOW)
    assert out.where(F.col("ds") == DAY1).count() == 5
    assert out.where(F.col("ds") == DAY2).count() == 1
    assert sorted(out.where(F.col("ds") == dt.date(2026, 2, 1)).collect()) == sorted(before)


def test_stages_fail_on_missing_input(spark, scratch):
    with pytest.raises(FileNotFoundError):
        sensor_jobs.stage_sensor_day(spark, f"{scratch}/nothing", f"{scratch}/stage", DAY1)
    with pytest.raises(FileNotFoundError):
        sensor_jobs.load_staged_day(spark, f"{scratch}/nothing", f"{scratch}/t", DAY1)


def test_dedupe_keeps_smallest_id_and_is_idempotent(spark, raw, scratch):
    target = f"{scratch}/sensor_readings"
    sensor_jobs.append_readings(spark, raw, target, DAY1, NOW)
    sensor_jobs.append_readings(spark, raw, target, DAY1, NOW)
    sensor_jobs.append_readings(spark, raw, target, DAY2, NOW)
    once = sensor_jobs.dedupe_sensor_readings(spark, target).collect()
    assert len(once) == 4 + 1
    assert max(r.id for r in once if r.ds == DAY1) <= 5
    twice = sensor_jobs.dedupe_sensor_readings(spark, target).collect()
    assert sorted(once) == sorted(twice)


# -- customers -------------------------------------------------------------------

CUSTOMER_ROWS = [
    ("C001", 5000, 2000, None, None), ("C002", 4000, 5000, None, None),
    ("C003", 8000, 1000, 650, "B"), ("C004", None, 1000, None, None),
    ("C005", 40000, None, None, None), ("c006", -1, 100, 700, "b"),
]


@pytest.fixture()
def customers(spark, scratch):
    path = f"{scratch}/customers"
    created = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [r + (created,) for r in CUSTOMER_ROWS]
    spark.createDataFrame(rows, CUSTOMERS).write.parquet(path)
    return path


def test_score_pending_updates_only_pending_and_is_idempotent(spark, customers, scratch):
    out = {r.user_id: r for r in customer_jobs.score_pending(
        spark, customers, quarantine=f"{scratch}/q").collect()}
    assert (out["C001"].credit_score, out["C001"].grade) == (570, "C")
    assert (out["C002"].credit_score, out["C002"].grade) == (384, "C")
    assert (out["C003"].credit_score, out["C003"].grade) == (650, "B")
    assert out["C004"].credit_score is None and out["C005"].credit_score is None
    assert out["c006"].grade == "b"
    rejects = {r.user_id: r.reason for r in spark.read.parquet(f"{scratch}/q").collect()}
    assert rejects == {"C004": "income missing", "C005": "loan_amt missing"}
    again = {r.user_id: r for r in customer_jobs.score_pending(spark, customers).collect()}
    assert again == out


def test_custom_model_matches_formula(spark, customers, scratch):
    import shutil
    copy = f"{scratch}/copy"
    shutil.copytree(customers, copy)
    by_formula = customer_jobs.score_pending(spark, customers).collect()
    by_model = customer_jobs.score_pending(spark, copy, model=formula_model()).collect()
    assert sorted(by_formula) == sorted(by_model)


def test_update_by_key_semantics(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 3, "z")],
                                   "k string, v int, w string")
    updates = spark.createDataFrame([("a", None), ("zz", 9)], "k string, v int")
    out = sorted(update_by_key(target, updates, "k", ["v"]).collect(),
                 key=lambda r: str(r.k))
    assert [tuple(r) for r in out] == [(None, 3, "z"), ("a", None, "x"), ("b", 2, "y")]
    with pytest.raises(DuplicateKeyError):
        update_by_key(target, updates.unionByName(updates), "k", ["v"])


def test_reload_checks_keys_before_writing(spark, customers):
    before = sorted(customer_jobs.read_customers(spark, customers).collect())
    bad = spark.createDataFrame([("C001", 1, 1), ("C001", 2, 2)],
                                "user_id string, income int, loan_amt int")
    with pytest.raises(DuplicateKeyError):
        customer_jobs.reload_customers(spark, bad, customers)
    assert sorted(customer_jobs.read_customers(spark, customers).collect()) == before
    src = customer_jobs.read_customers(spark, customers).select("user_id", "income", "loan_amt")
    out = customer_jobs.reload_and_score_customers(spark, src, customers, now=NOW).collect()
    assert len(out) == 6 and {r.created_at for r in out} == {NOW.replace(tzinfo=None)}
    assert {r.user_id for r in out if r.credit_score is None} == {"C004", "C005"}


def _requests(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "N001", "5000", "100", t), (1, "N002", "6000", "100", t),   # accepted
        (2, "N003", "5,000", "100", t),                                 # invalid field
        (3, "N004", "5000", "100", t), (3, "N004", "5000", "100", t),   # repeated key
        (4, "C001", "5000", "100", t),                                  # already stored
        (5, "N001", "7000", "100", t), (5, "N005", "7000", "100", t),   # taken by batch 1
        (6, "N005", "8000", "100", t),                                  # N005 free again
        (7, None, "1", "1", t),                                         # null key
    ]
    return spark.createDataFrame(rows, SCORE_REQUESTS)


def test_score_and_insert_acceptance(spark, customers, scratch):
    out = customer_jobs.score_and_insert(spark, _requests(spark), customers,
                                         quarantine=f"{scratch}/rej", now=NOW)
    assert sorted((r.batch_id, r.user_id) for r in out.collect()) == \
        [(1, "N001"), (1, "N002"), (6, "N005")]
    table = {r.user_id: r for r in customer_jobs.read_customers(spark, customers).collect()}
    assert table["N001"].income is None and table["N001"].credit_score is not None
    rejected = {r.batch_id for r in spark.read.parquet(f"{scratch}/rej/batches").collect()}
    assert rejected == {2, 3, 4, 5, 7}
    with pytest.raises(customer_jobs.RejectedBatchError):
        customer_jobs.score_and_insert(spark, _requests(spark), customers, on_reject="raise")


def test_score_and_insert_without_accepted_batches_fails(spark, customers):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    only_bad = spark.createDataFrame([(1, "C001", "1", "1", t)], SCORE_REQUESTS)
    with pytest.raises(customer_jobs.NoScoresError):
        customer_jobs.score_and_insert(spark, only_bad, customers)


def test_updates_write_only_changed_rows(spark, customers):
    pending = customer_jobs.read_customers(spark, customers).where(
        "credit_score IS NULL AND income IS NOT NULL AND loan_amt IS NOT NULL").count()
    customer_jobs.score_pending(spark, customers)
    assert spark.read.parquet(f"{customers}/_updates").count() == pending
    t = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    replies = spark.createDataFrame(
        [(1, t, 200, '[{"user_id": "C003", "credit_score": 901, "grade": "A"}, '
                     '{"user_id": "nobody", "credit_score": 901, "grade": "A"}]')],
        "batch_id long, received_at timestamp, status_code int, body string")
    out = {r.user_id: r for r in customer_jobs.apply_score_replies(spark, replies, customers)
           .collect()}
    assert (out["C003"].credit_score, out["C003"].grade) == (901, "A")
    assert len(out) == len(CUSTOMER_ROWS)
    assert spark.read.parquet(f"{customers}/_updates").count() == pending + 1


def test_custom_model_answers_are_validated(spark, customers):
    import pandas as pd
    from kilnworks.operators.scoring import score_with_model
    requests = spark.createDataFrame([("C1", 5000, 1), ("C2", 7000, 1)],
                                     "user_id string, income long, loan_amt long").coalesce(1)

    def shuffled(frame):
        return pd.DataFrame({"user_id": frame["user_id"][::-1].values,
                             "credit_score": 500, "grade": "C"})

    def fractional(frame):
        return pd.DataFrame({"user_id": frame["user_id"], "credit_score": 500.5, "grade": "C"})

    for model in (shuffled, fractional):
        with pytest.raises(Exception):
            score_with_model(requests, model).collect()
    ok = score_with_model(requests, formula_model()).collect()
    assert [r.user_id for r in ok] == ["C1", "C2"]


def test_reload_and_insert(spark, customers, scratch):
    created = f"{scratch}/created"
    customer_jobs.create_customers_table(spark, created)
    src = customer_jobs.read_customers(spark, customers).select("user_id", "income", "loan_amt")
    out = customer_jobs.reload_and_score_customers(spark, src, created, now=NOW).collect()
    plain = customer_jobs.reload_and_score_customers(spark, src, customers, now=NOW).collect()
    assert sorted(out) == sorted(plain)
    inserted = customer_jobs.score_and_insert(spark, _requests(spark), created, now=NOW)
    assert sorted(r.user_id for r in inserted.collect()) == ["N001", "N002", "N005"]
    table = customer_jobs.read_customers(spark, created)
    assert table.count() == len(CUSTOMER_ROWS) + 3
    assert table.columns == [f.name for f in CUSTOMERS.fields]


def test_answered_calls_are_not_repeated(spark, customers, scratch):
    """The job stops after the model has answered; the next run asks for nothing again."""
    def silent(frame):
        raise RuntimeError("called again")

    answers = f"file://{scratch}/answers"
    requests = customer_jobs.pending_inputs(customer_jobs.read_customers(spark, customers))[0]
    first = {r.user_id: r.credit_score for r in score_batches(requests, formula_model(), answers=answers).collect()}
    table = customer_jobs.score_pending(spark, customers, model=silent, answers=answers)
    assert first and first.items() <= {r.user_id: r.credit_score for r in table.collect()}.items()


def _in_order(batches):
    taken, accepted = set(), set()
    for batch, keys in sorted(batches.items()):
        if taken.isdisjoint(keys):
            accepted.add(batch)
            taken |= keys
    return accepted


@pytest.mark.parametrize("task_pairs", [20, 100_000])
def test_batches_are_decided_as_one_after_the_other(spark, task_pairs):
    """Random conflicts, and a chain in which each batch shares a key with the next."""
    draw = random.Random(task_pairs)
    batches = {batch: {f"k{draw.randrange(90)}" for _ in range(draw.randrange(1, 4))} for batch in range(60)}
    length = 1000 if task_pairs > 1000 else 18
    batches |= {1000 + i: {f"c{i}", f"c{i + 1}"} for i in range(length)}
    pairs = spark.createDataFrame([(batch, key) for batch, keys in batches.items() for key in keys],
                                  "batch_id long, user_id string")
    found = {r.batch_id: r.accepted for r in customer_jobs.decide_in_order(pairs, task_pairs).collect()}
    assert found.keys() == batches.keys()
    assert {batch for batch, accepted in found.items() if accepted} == _in_order(batches)
