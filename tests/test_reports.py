"""Every report with reference SQL equals it, on the small and the odd tables."""

from __future__ import annotations

import pytest

from kilnworks.plans import customer_reports, sensor_reports
from tests.helpers import LAKE_TABLES, duck, rows_of, sql_rows

REPORTS = [
    (sensor_reports, "normal_readings"), (sensor_reports, "daily_anomaly_share"),
    (sensor_reports, "quarantine_anomalies"), (sensor_reports, "route_readings"),
    (sensor_reports, "late_readings"), (sensor_reports, "parse_reading_times"),
    (sensor_reports, "lookback_readings"), (sensor_reports, "duplicate_loaded_readings"),
    (sensor_reports, "check_loaded_fahrenheit"), (sensor_reports, "redelivered_landing_files"),
    (sensor_reports, "read_stage_csv"), (sensor_reports, "sensor_daily_profile"),
    (sensor_reports, "landing_delays"), (sensor_reports, "overheating_episodes"), (customer_reports, "grade_migration"),
    (sensor_reports, "read_sensor_json"), (sensor_reports, "audit_landing_files"),
    (sensor_reports, "reconcile_loaded_days"), (sensor_reports, "round_readings"),
    (sensor_reports, "sensor_hourly_anomaly_rate"), (customer_reports, "scoring_backlog"), (sensor_reports, "unparseable_deliveries"),
    (customer_reports, "grade_counts"), (customer_reports, "select_unscored"),
    (customer_reports, "validate_customer_inputs"), (customer_reports, "check_customer_grades"),
    (customer_reports, "score_customers"), (customer_reports, "entity_id_format_check"),
    (customer_reports, "validate_score_requests"), (customer_reports, "encode_request_batches"),
    (customer_reports, "predict_batches"), (customer_reports, "find_key_conflicts"),
    (customer_reports, "validate_score_replies"), (customer_reports, "orphan_score_replies"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_report_equals_reference_sql(spark, data_dir, folder, module, name):
    lake = f"{data_dir}/{folder}"
    df = getattr(module, name)(spark, lake)
    con = duck(lake, LAKE_TABLES)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert list(df.columns) == [c for c in con.sql(sql).columns]
    assert rows_of(df) == sql_rows(con, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_anomaly_laws(spark, data_dir, folder):
    lake = f"{data_dir}/{folder}"
    raw = spark.read.parquet(f"{lake}/raw_readings.parquet").count()
    normal = sensor_reports.normal_readings(spark, lake).count()
    anomalies = sensor_reports.quarantine_anomalies(spark, lake).count()
    assert normal + anomalies == raw
    share = sensor_reports.daily_anomaly_share(spark, lake).collect()
    for r in share:
        assert r.normal_rows + r.missing_rows + r.nan_rows + r.high_rows == r.raw_rows
    routes = sensor_reports.route_readings(spark, lake)
    assert routes.count() == raw
    assert routes.where("route = 'process'").count() == normal


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_active_sensor_estimate_within_five_percent(spark, data_dir, folder):
    lake = f"{data_dir}/{folder}"
    con = duck(lake, ["raw_readings"])
    exact = dict(con.sql("SELECT ds, count(DISTINCT sensor_id) FROM raw_readings "
                         "GROUP BY ds").fetchall())
    rows = dict(con.sql("SELECT ds, count(*) FROM raw_readings GROUP BY ds").fetchall())
    for r in sensor_reports.approx_daily_active_sensors(spark, lake).collect():
        assert r.raw_rows == rows[r.ds]
        assert abs(r.active_sensors_estimate - exact[r.ds]) <= 0.05 * exact[r.ds]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_round_readings_matches_python(spark, data_dir, folder):
    import math
    for r in sensor_reports.round_readings(spark, f"{data_dir}/{folder}").collect():
        t = r.temperature
        if t is None:
            assert r.rounded is None and r.changed is None
        elif math.isnan(t):
            assert math.isnan(r.rounded) and r.changed is None
        else:
            assert r.rounded == round(t, 2) and r.changed == (round(t, 2) != t)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landing_audit_laws(spark, data_dir, folder):
    lake = f"{data_dir}/{folder}"
    audit = sensor_reports.audit_landing_files(spark, lake).collect()
    for r in audit:
        assert r.normal_records + r.anomaly_records == r.records
        assert r.layout in ("array", "lines", "invalid")
    read = sensor_reports.read_sensor_json(spark, lake).count()
    assert read == sum(r.records for r in audit)


def test_encoded_payload_decodes_to_valid_rows(spark, data_dir):
    import json
    lake = f"{data_dir}/odd"
    valid = [r for r in customer_reports.validate_score_requests(spark, lake).collect()
             if r.reason is None]
    expected: dict[int, list] = {}
    for r in valid:
        expected.setdefault(r.batch_id, []).append((r.user_id, r.income, r.loan_amt))
    for r in customer_reports.encode_request_batches(spark, lake).collect():
        decoded = [(e["user_id"], e["income"], e["loan_amt"]) for e in json.loads(r.payload)]
        assert sorted(decoded) == sorted(expected[r.batch_id])
        assert r.n_requests == len(decoded)
