"""Landing-file reports against a plain-Python decoder of the same payloads."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from kilnworks.plans import sensor_reports
from tests import landing_reference as ref


def _landing(spark, lake):
    return spark.read.parquet(f"{lake}/landing_files.parquet").collect()


def _f32(x):
    import struct
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_read_and_audit_match_python(spark, data_dir, folder):
    lake = f"{data_dir}/{folder}"
    files = _landing(spark, lake)
    expected_rows = collections.Counter()
    expected_audit = {}
    for f in files:
        layout, items = ref.decode(f.payload)
        temps = [ref.temperature(e.get("temperature")) if e is not None else None for e in items]
        normal = sum(ref.is_normal(t) for t in temps)
        expected_audit[(f.file_name, f.landed_at)] = (layout, len(items), normal,
                                                       len(items) - normal)
        for e, t in zip(items, temps):
            if e is None:
                continue
            expected_rows[(f.file_name, f.landed_at, e.get("sensor_id"),
                           ref.reading_time(e.get("timestamp")),
                           "nan" if t is not None and math.isnan(t) else t,
                           e.get("status"))] += 1
    audit = {(r.file_name, r.landed_at): (r.layout, r.records, r.normal_records,
                                          r.anomaly_records)
             for r in sensor_reports.audit_landing_files(spark, lake).collect()}
    assert audit == expected_audit
    got = collections.Counter()
    for r in sensor_reports.read_sensor_json(spark, lake).collect():
        t = r.temperature
        got[(r.file_name, r.landed_at, r.sensor_id, r.timestamp,
             "nan" if t is not None and math.isnan(t) else t, r.status)] += 1
    assert got == expected_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconcile_matches_python(spark, data_dir, folder):
    lake = f"{data_dir}/{folder}"
    latest = {}
    for f in _landing(spark, lake):
        if f.file_name not in latest or f.landed_at > latest[f.file_name].landed_at:
            latest[f.file_name] = f
    expected = collections.Counter()
    days = {f.ds for f in latest.values()}
    for f in latest.values():
        for e in filter(None, ref.decode(f.payload)[1]):
            t = ref.temperature(e.get("temperature"))
            if ref.is_normal(t):
                expected[(f.ds, e.get("sensor_id"), ref.reading_time(e.get("timestamp")),
                          _f32(t))] += 1
    loaded = collections.Counter()
    for r in spark.read.parquet(f"{lake}/sensor_readings.parquet").select(
            "ds", "sensor_id", "timestamp", F.col("temperature_c")).collect():
        loaded[(r.ds, r.sensor_id, r.timestamp, r.temperature_c)] += 1
        days.add(r.ds)
    want = {}
    for d in days:
        e = {k: v for k, v in expected.items() if k[0] == d}
        lo = {k: v for k, v in loaded.items() if k[0] == d}
        keys = set(e) | set(lo)
        want[d] = (sum(e.values()), sum(lo.values()),
                   sum(max(e.get(k, 0) - lo.get(k, 0), 0) for k in keys),
                   sum(max(lo.get(k, 0) - e.get(k, 0), 0) for k in keys))
    got = {r.ds: (r.expected_rows, r.loaded_rows, r.missing_rows, r.extra_rows)
           for r in sensor_reports.reconcile_loaded_days(spark, lake).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unparseable_deliveries_match_python(spark, data_dir, folder):
    lake = f"{data_dir}/{folder}"
    want = sorted((f.file_name, f.landed_at) for f in _landing(spark, lake)
                  if ref.decode(f.payload)[0] == "invalid")
    got = sorted((r.file_name, r.landed_at)
                 for r in sensor_reports.unparseable_deliveries(spark, lake).collect())
    assert got == want
