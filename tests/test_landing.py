"""Landing payload decoding on hand-written payloads (made up for the test)."""

from __future__ import annotations

import math

from kilnworks.sources.landing import (
    explode_readings, first_deliveries, latest_deliveries, with_decoded_payload,
)

PAYLOADS = {
    "array": '[{"sensor_id": "SENSOR_1", "timestamp": "2026-03-01 00:00:00", '
             '"temperature": 20.5, "status": "on"}, {"sensor_id": "SENSOR_2", '
             '"timestamp": "2026-03-01T00:00:01", "temperature": "125.66", "battery": 3}]',
    "pretty": '[\n  {"sensor_id": "SENSOR_3", "temperature": NaN},\n'
              '  {"sensor_id": "SENSOR_4", "temperature": null}\n]\n',
    "lines": '{"sensor_id": "SENSOR_5", "temperature": 1.0}\n\n'
             '{"sensor_id": "SENSOR_6", "temperature": "abc", "status": "off"}\r\n',
    "one_line": '{"sensor_id": "SENSOR_7", "temperature": 99.99}',
    "empty_array": "[]",
    "truncated": '[{"sensor_id": "SENSOR_8", "temperature": 1.0}, {"sensor_id": "SENS',
    "bad_line": '{"sensor_id": "SENSOR_9", "temperature": 1.0}\n{"sensor_id": ',
    "error_text": "Internal Server Error",
    "blank": "",
    "scalars": "[1, 2]",
}


def _files(spark):
    import datetime as dt
    rows = [(name, dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 1, i), text)
            for i, (name, text) in enumerate(PAYLOADS.items())]
    return spark.createDataFrame(rows, "file_name string, ds date, landed_at timestamp, "
                                       "payload string")


def test_layouts(spark):
    out = {r.file_name: (r.layout, len(r.elements))
           for r in with_decoded_payload(_files(spark)).collect()}
    assert out == {
        "array": ("array", 2), "pretty": ("array", 2), "lines": ("lines", 2),
        "one_line": ("lines", 1), "empty_array": ("array", 0), "truncated": ("invalid", 0),
        "bad_line": ("invalid", 0), "error_text": ("invalid", 0), "blank": ("invalid", 0),
        "scalars": ("array", 2),
    }


def test_reading_fields(spark):
    readings = explode_readings(with_decoded_payload(_files(spark)), keep=["file_name"]).collect()
    by_sensor = {r.sensor_id: r for r in readings}
    assert len(readings) == 7
    assert by_sensor["SENSOR_1"].temperature == 20.5
    assert by_sensor["SENSOR_1"].timestamp is not None
    assert by_sensor["SENSOR_2"].temperature == 125.66      # quoted number
    assert by_sensor["SENSOR_2"].timestamp is None          # ISO 'T' is not the format
    assert by_sensor["SENSOR_2"].status is None             # missing key
    assert math.isnan(by_sensor["SENSOR_3"].temperature)    # bare NaN
    assert by_sensor["SENSOR_4"].temperature is None
    assert by_sensor["SENSOR_6"].temperature is None        # quoted text
    assert by_sensor["SENSOR_6"].status == "off"


def test_delivery_choice(spark):
    import datetime as dt
    rows = [("f1", dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 1), "old"),
            ("f1", dt.date(2026, 3, 1), dt.datetime(2026, 3, 5, 1), "new"),
            ("f2", dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 1), "only")]
    df = spark.createDataFrame(rows, "file_name string, ds date, landed_at timestamp, "
                                     "payload string")
    assert {r.file_name: r.payload for r in latest_deliveries(df).collect()} == \
        {"f1": "new", "f2": "only"}
    assert {r.file_name: r.payload for r in first_deliveries(df).collect()} == \
        {"f1": "old", "f2": "only"}


def test_read_landing_folder(spark, scratch):
    from kilnworks.sources.landing import read_landing_folder
    # Made-up landing files for the test.
    with open(f"{scratch}/sensor_data_20260301_000.json", "w") as out:
        out.write(PAYLOADS["pretty"])
    with open(f"{scratch}/sensor_data_20260302_007.json", "w") as out:
        out.write(PAYLOADS["lines"])
    rows = {r.file_name: r for r in with_decoded_payload(read_landing_folder(spark, scratch))
            .collect()}
    assert {n: (str(r.ds), r.layout, len(r.elements)) for n, r in rows.items()} == {
        "sensor_data_20260301_000.json": ("2026-03-01", "array", 2),
        "sensor_data_20260302_007.json": ("2026-03-02", "lines", 2)}


def test_delivery_choice_compares_within_each_file(spark):
    import datetime as dt
    t1, t2, t3 = (dt.datetime(2026, 3, 1, h) for h in (1, 2, 3))
    rows = [("a", dt.date(2026, 3, 1), t1, "a-old"), ("a", dt.date(2026, 3, 1), t3, "a-new"),
            ("b", dt.date(2026, 3, 1), t1, "b-only"), ("c", dt.date(2026, 3, 1), t3, "c-only"),
            ("c", dt.date(2026, 3, 1), t2, "c-mid")]
    df = spark.createDataFrame(rows, "file_name string, ds date, landed_at timestamp, "
                                     "payload string")
    assert sorted(r.payload for r in latest_deliveries(df).collect()) == \
        ["a-new", "b-only", "c-only"]
    assert sorted(r.payload for r in first_deliveries(df).collect()) == \
        ["a-old", "b-only", "c-mid"]
