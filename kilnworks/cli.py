"""Command line: run a report, a load or scoring job, or a stream.

    spark-submit -m kilnworks report daily_anomaly_share --lake /data/lake --out /data/out
    python -m kilnworks sensor-etl-day --lake /data/lake --target /tables/sensor_readings \\
        --ds 2026-05-29 --quarantine /quarantine/landing
    python -m kilnworks score-pending --customers /tables/customers

Reports read the lake folder; jobs change the tables named by their options.
Set ``spark.checkpoint.dir`` (``--conf`` or the cluster defaults) to a shared
folder: jobs stage data there.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from kilnworks.plans import (
    credit_model, customer_jobs, customer_reports, score_upkeep, sensor_jobs, sensor_reports,
)
from kilnworks.session import build_session
from kilnworks.sources.lake import read_table

REPORTS = {
    name: getattr(module, name)
    for module, names in (
        (sensor_reports, [
            "normal_readings", "daily_anomaly_share", "quarantine_anomalies", "route_readings",
            "late_readings", "round_readings", "parse_reading_times",
            "approx_daily_active_sensors", "lookback_readings", "assign_reading_ids",
            "duplicate_loaded_readings", "check_loaded_fahrenheit", "read_sensor_json",
            "audit_landing_files", "redelivered_landing_files", "reconcile_loaded_days",
            "read_stage_csv", "sensor_daily_profile", "landing_delays",
            "sensor_hourly_anomaly_rate", "unparseable_deliveries", "overheating_episodes"]),
        (customer_reports, [
            "grade_counts", "select_unscored", "validate_customer_inputs",
            "check_customer_grades", "score_customers", "entity_id_format_check",
            "validate_score_requests", "encode_request_batches", "predict_batches",
            "find_key_conflicts", "validate_score_replies", "orphan_score_replies",
            "grade_migration", "scoring_backlog"]),
    )
    for name in names
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="kilnworks", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                   help="extra Spark setting, repeatable")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="run a read-only report")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--lake", required=True)
    r.add_argument("--out", help="write the result as Parquet here (default: show it)")
    r.add_argument("--rows", type=int, default=20, help="rows to show without --out")

    for name, help_text in (("sensor-etl-day", "load one run date from the landing files"),
                            ("replace-day", "replace one run date from raw readings"),
                            ("append-day", "append one run date from raw readings")):
        c = sub.add_parser(name, help=help_text)
        c.add_argument("--lake", required=True)
        c.add_argument("--target", required=True)
        c.add_argument("--ds", required=True, type=_dt.date.fromisoformat)
        if name == "sensor-etl-day":
            c.add_argument("--quarantine")

    for name, help_text, folders in (
            ("land-day", "stage 1: write one run date's raw readings as JSON", ["lake", "landing"]),
            ("stage-day", "stage 2: write its normal readings as CSV", ["landing", "stage"]),
            ("load-day", "stage 3: append its CSV rows to the readings table", ["stage", "target"])):
        c = sub.add_parser(name, help=help_text)
        for folder in folders:
            c.add_argument(f"--{folder}", required=True)
        c.add_argument("--ds", required=True, type=_dt.date.fromisoformat)

    c = sub.add_parser("complete-loads", help="append landed readings that the table lacks")
    c.add_argument("--lake", required=True)
    c.add_argument("--target", required=True)

    c = sub.add_parser("reload-customers", help="empty customers and load them unscored")
    c.add_argument("--lake", required=True)
    c.add_argument("--customers", required=True)
    c.add_argument("--score", action="store_true", help="score the loaded customers as well")

    c = sub.add_parser("log-scores", help="apply replies, score the rest and log every score")
    c.add_argument("--lake", required=True)
    c.add_argument("--customers", required=True)
    c.add_argument("--history", required=True)

    c = sub.add_parser("renew-scores", help="score customers without a score or with an old one")
    c.add_argument("--lake", required=True)
    c.add_argument("--customers", required=True)
    c.add_argument("--scoring-times", required=True)
    c.add_argument("--period-days", type=int, default=30)

    c = sub.add_parser("train-model", help="learn a credit model from scored customers")
    c.add_argument("--customers", required=True)
    c.add_argument("--model", required=True, help="a new folder for the model")

    c = sub.add_parser("backfill", help="rebuild every landed run date")
    c.add_argument("--lake", required=True)
    c.add_argument("--target", required=True)
    c.add_argument("--quarantine")

    c = sub.add_parser("refresh", help="rebuild run dates with deliveries after a cutoff")
    c.add_argument("--lake", required=True)
    c.add_argument("--target", required=True)
    c.add_argument("--state", required=True, help="where the cutoff is recorded")
    c.add_argument("--cutoff", type=_dt.datetime.fromisoformat)

    c = sub.add_parser("dedupe", help="remove repeated loads from the readings table")
    c.add_argument("--target", required=True)

    c = sub.add_parser("score-pending", help="score customers without a score")
    c.add_argument("--customers", required=True)
    c.add_argument("--quarantine")
    c.add_argument("--seed", type=int, default=42)

    c = sub.add_parser("apply-replies", help="apply scoring-service replies by key")
    c.add_argument("--lake", required=True)
    c.add_argument("--customers", required=True)
    c.add_argument("--quarantine")

    c = sub.add_parser("score-and-insert", help="score request batches and insert them")
    c.add_argument("--lake", required=True)
    c.add_argument("--customers", required=True)
    c.add_argument("--quarantine")
    c.add_argument("--fail-on-reject", action="store_true")
    c.add_argument("--seed", type=int, default=42)

    c = sub.add_parser("ingest-stream", help="stream landed files into a readings folder")
    c.add_argument("--inbox", required=True)
    c.add_argument("--sink", required=True)
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--continuous", action="store_true",
                   help="keep running instead of processing what has landed and stopping")

    c = sub.add_parser("ingest-folder", help="stream landed JSON files from a landing folder")
    c.add_argument("--landing", required=True)
    c.add_argument("--sink", required=True)
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--continuous", action="store_true")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"kilnworks {args.command}", master=args.master, conf=conf)
    cmd = args.command
    if cmd == "report":
        df = REPORTS[args.name](spark, args.lake)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    elif cmd == "sensor-etl-day":
        sensor_jobs.sensor_etl_day(spark, read_table(spark, args.lake, "landing_files"),
                                   args.target, args.ds, args.quarantine)
    elif cmd == "replace-day":
        sensor_jobs.replace_reading_day(spark, read_table(spark, args.lake, "raw_readings"),
                                        args.target, args.ds)
    elif cmd == "append-day":
        sensor_jobs.append_readings(spark, read_table(spark, args.lake, "raw_readings"),
                                    args.target, args.ds)
    elif cmd == "land-day":
        sensor_jobs.land_raw_readings(read_table(spark, args.lake, "raw_readings"), args.landing,
                                      args.ds)
    elif cmd == "stage-day":
        sensor_jobs.stage_sensor_day(spark, args.landing, args.stage, args.ds)
    elif cmd == "load-day":
        sensor_jobs.load_staged_day(spark, args.stage, args.target, args.ds)
    elif cmd == "complete-loads":
        sensor_jobs.complete_partial_loads(spark, read_table(spark, args.lake, "landing_files"),
                                           args.target)
    elif cmd == "reload-customers":
        reload = (customer_jobs.reload_and_score_customers if args.score
                  else customer_jobs.reload_customers)
        reload(spark, read_table(spark, args.lake, "customers"), args.customers)
    elif cmd == "log-scores":
        score_upkeep.apply_and_log_scores(spark, read_table(spark, args.lake, "score_replies"),
                                          args.customers, args.history)
    elif cmd == "renew-scores":
        score_upkeep.renew_due_scores(spark, read_table(spark, args.lake, "score_replies"),
                                      args.customers, args.scoring_times,
                                      period_days=args.period_days)
    elif cmd == "train-model":
        credit_model.fit_credit_model(customer_jobs.read_customers(spark, args.customers), args.model)
    elif cmd == "backfill":
        sensor_jobs.sensor_etl_backfill(spark, read_table(spark, args.lake, "landing_files"),
                                        args.target, args.quarantine)
    elif cmd == "refresh":
        sensor_jobs.refresh_late_landed_days(
            spark, read_table(spark, args.lake, "landing_files"), args.target,
            cutoff=args.cutoff, state=args.state)
    elif cmd == "dedupe":
        sensor_jobs.dedupe_sensor_readings(spark, args.target)
    elif cmd == "score-pending":
        customer_jobs.score_pending(spark, args.customers, args.seed, args.quarantine)
    elif cmd == "apply-replies":
        customer_jobs.apply_score_replies(spark, read_table(spark, args.lake, "score_replies"),
                                          args.customers, args.quarantine)
    elif cmd == "score-and-insert":
        customer_jobs.score_and_insert(
            spark, read_table(spark, args.lake, "score_requests"), args.customers, args.seed,
            on_reject="raise" if args.fail_on_reject else "quarantine",
            quarantine=args.quarantine)
    elif cmd == "ingest-stream":
        from kilnworks.streaming.sensor_stream import start_sensor_ingest
        start_sensor_ingest(spark, args.inbox, args.sink, args.checkpoint,
                            available_now=not args.continuous).awaitTermination()
    elif cmd == "ingest-folder":
        from kilnworks.streaming.sensor_stream import start_folder_ingest
        start_folder_ingest(spark, args.landing, args.sink, args.checkpoint,
                            available_now=not args.continuous).awaitTermination()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
