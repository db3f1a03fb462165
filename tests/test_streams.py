"""Streams: first delivery only, no duplicates after restarts, equal to batch."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException

from kilnworks.operators.requests import parse_requests
from kilnworks.operators.scoring import score_columns
from kilnworks.schemas import LANDING_FILES, SCORE_REQUESTS
from kilnworks.streaming import score_stream, sensor_stream


def _payload(*temps):
    # Made-up readings for the test.
    return json.dumps([{"sensor_id": f"SENSOR_{i}", "timestamp": "2026-03-01 01:00:00",
                        "temperature": t, "status": "on"} for i, t in enumerate(temps)])


def _drop(spark, rows, inbox):
    spark.createDataFrame(rows, LANDING_FILES).write.mode("append").parquet(inbox)


def test_sensor_ingest_first_delivery_and_restart(spark, scratch):
    d = dt.date(2026, 3, 1)
    t = dt.datetime(2026, 3, 1, 2)
    inbox, sink = f"{scratch}/inbox", f"{scratch}/sink"

    def run():
        sensor_stream.start_sensor_ingest(spark, inbox, sink, f"{scratch}/ckpt").awaitTermination()

    _drop(spark, [("a.json", d, t, _payload(10.0, 200.0)),
                  ("b.json", d, t + dt.timedelta(hours=2), _payload(30.0)),
                  ("b.json", d, t + dt.timedelta(hours=1), _payload(20.0)),   # earlier copy
                  ("empty.json", d, t, "[]"), ("bad.json", d, t, "[{")], inbox)
    run()
    _drop(spark, [("a.json", d, t + dt.timedelta(days=3), _payload(40.0)),  # redelivery
                  ("c.json", d, t + dt.timedelta(days=3), "{\"sensor_id\": \"S\", "
                   "\"temperature\": 50.0}")], inbox)
    run()
    run()   # nothing new: adds nothing
    normal = sensor_stream.read_route(spark, sink, "normal").collect()
    assert sorted((r.temperature_c, r.temperature_f) for r in normal) == [(10.0, 50.0), (20.0, 68.0), (50.0, 122.0)]
    assert [(r.file_name, r.temperature, r.reason) for r in
            sensor_stream.read_route(spark, sink, "anomaly").collect()] == [("a.json", 200.0, "high")]
    assert [(r.file_name, r.payload, r.sensor_id) for r in
            sensor_stream.read_route(spark, sink, "invalid").collect()] == [("bad.json", "[{", None)]


@pytest.mark.parametrize("stop_after", ["nothing", "readings", "names"])
def test_a_repeated_micro_batch_changes_nothing(spark, scratch, monkeypatch, stop_after):
    """The second micro-batch stops before, between or after its writes, and runs again."""
    d, t = dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 2)
    inbox, sink, ingest = f"{scratch}/inbox", f"{scratch}/sink", sensor_stream.ingest_batch

    def run():
        sensor_stream.start_sensor_ingest(spark, inbox, sink, f"{scratch}/ckpt").awaitTermination()

    def stopping(deliveries, number, sink, seen, routes):
        if stop_after == "names":
            ingest(deliveries, number, sink, seen, routes)
        elif stop_after == "readings":
            # The names go to a folder that nobody reads, as if they had not been written.
            ingest(deliveries, number, sink, f"{scratch}/lost", routes)
        raise RuntimeError("stopped")

    _drop(spark, [("a.json", d, t, _payload(10.0, 200.0))], inbox)
    run()
    _drop(spark, [("a.json", d, t, _payload(1.0)), ("b.json", d, t, _payload(20.0, 300.0))], inbox)
    if stop_after == "readings":
        # That folder starts with what the first micro-batch noted.
        spark.createDataFrame([("a.json",)], "file_name string").write.parquet(f"{scratch}/lost/stream_batch=0")
    with monkeypatch.context() as patched:
        patched.setattr(sensor_stream, "ingest_batch", stopping)
        with pytest.raises(StreamingQueryException, match="stopped"):
            run()
    run()
    assert sorted(r.temperature for r in spark.read.parquet(sink).collect()) == [10.0, 20.0, 200.0, 300.0]


def test_request_stream_equals_batch_after_restart(spark, scratch):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "C001", "5000", "2000", t), (1, None, "1", "1", t),
            (2, "C002", "4000", "x", t), (3, "C003", "8000", "1000", t),
            (3, "C003", "8000", "1000", t)]
    inbox, sink = f"{scratch}/inbox", f"{scratch}/scores"

    def run():
        for q in score_stream.start_request_scoring(spark, inbox, sink, f"{scratch}/rejects",
                                                    f"{scratch}/ckpt"):
            q.awaitTermination()

    spark.createDataFrame(rows[:2], SCORE_REQUESTS).write.mode("append").parquet(inbox)
    run()
    spark.createDataFrame(rows[2:], SCORE_REQUESTS).write.mode("append").parquet(inbox)
    run()
    run()
    streamed = sorted(tuple(r) for r in spark.read.parquet(sink).select(
        "batch_id", "user_id", "credit_score", "grade").collect())
    batch = score_columns(parse_requests(spark.createDataFrame(rows, SCORE_REQUESTS))
                          .where("reason IS NULL"))
    assert streamed == sorted(tuple(r) for r in batch.select(
        "batch_id", "user_id", "credit_score", "grade").collect())
    assert streamed[0][2] == 570
    assert spark.read.parquet(f"{scratch}/rejects").count() == 2


def test_folder_ingest_reads_each_file_once(spark, scratch):
    # Made-up landing files for the test.
    folder, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    import os
    os.makedirs(folder)

    def land(name, text):
        with open(f"{folder}/{name}", "w") as out:
            out.write(text)

    def run():
        sensor_stream.start_folder_ingest(spark, folder, sink, ckpt).awaitTermination()

    land("sensor_data_20260301_000.json", "[\n" + _payload(10.0, 150.0)[1:-1] + "\n]")
    land("sensor_data_20260301_001.json", "not json")
    run()
    land("sensor_data_20260302_000.json", '{"sensor_id": "S", "temperature": 20.0}\n')
    land("sensor_data_20260301_000.json", _payload(99.0))    # redelivery: ignored
    run()
    run()
    rows = sorted((r.temperature_c, str(r.ds)) for r in sensor_stream.read_route(spark, sink, "normal").collect())
    assert rows == [(10.0, "2026-03-01"), (20.0, "2026-03-02")]
    assert [r.file_name for r in sensor_stream.read_route(spark, sink, "invalid").collect()] == \
        ["sensor_data_20260301_001.json"]
