"""Plan shape: filters reach the scan, the default scorer stays in the JVM."""

from __future__ import annotations

from kilnworks.plans import customer_reports, sensor_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(sensor_reports.lookback_readings(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ds), EqualTo(ds," in plan


def test_normal_filter_is_pushed_and_columns_pruned(spark, data_dir):
    plan = _plan(customer_reports.select_unscored(spark, f"{data_dir}/sf0.001"))
    assert "IsNull(credit_score)" in plan
    assert "ReadSchema: struct<user_id:string,income:int,loan_amt:int,credit_score:int>" in plan


def test_default_scorer_has_no_python(spark, data_dir):
    plan = _plan(customer_reports.score_customers(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_id_assignment_moves_no_data_rows(spark, data_dir):
    from kilnworks.operators.ids import assign_ids
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_readings.parquet")
    df = assign_ids(raw, 0)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    # The scan feeds a broadcast hash join directly (its side of the plan has
    # no exchange); only the per-partition counts are shuffled and broadcast.
    assert "BroadcastHashJoin" in plan
    data_side = plan.split("BroadcastHashJoin", 1)[1].split("BroadcastExchange", 1)[0]
    assert "FileScan parquet" in data_side
    assert "Exchange" not in data_side


def test_latest_delivery_is_a_semi_join(spark, data_dir):
    from kilnworks.sources.landing import latest_deliveries
    files = spark.read.parquet(f"{data_dir}/sf0.001/landing_files.parquet")
    plan = _plan(latest_deliveries(files))
    assert "LeftSemi" in plan
    assert "max_by" not in plan.lower()


def test_reconcile_counts_without_joining_readings(spark, data_dir):
    plan = _plan(sensor_reports.reconcile_loaded_days(spark, f"{data_dir}/sf0.001"))
    # Landed and loaded readings meet in a union and one aggregation; the only
    # joins attach per-day counts to the days (on ds) and pick the latest
    # delivery of each file (a semi-join).
    assert "Union" in plan
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("[ds#" in line or "LeftSemi" in line for line in joins)


def test_routing_reads_its_input_once(spark, data_dir):
    plan = _plan(sensor_reports.route_readings(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan") == 1 and "Union" not in plan
