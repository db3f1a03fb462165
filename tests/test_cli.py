"""The command line parses every command and knows every report."""

from __future__ import annotations

import datetime as dt

from kilnworks import cli
from kilnworks.plans import customer_reports, sensor_reports


def test_parser_accepts_commands():
    p = cli._parser()
    a = p.parse_args(["report", "grade_counts", "--lake", "/lake"])
    assert (a.command, a.name, a.lake) == ("report", "grade_counts", "/lake")
    a = p.parse_args(["sensor-etl-day", "--lake", "/l", "--target", "/t", "--ds", "2026-05-29"])
    assert a.ds == dt.date(2026, 5, 29)
    a = p.parse_args(["--conf", "spark.x=1", "score-and-insert", "--lake", "/l",
                      "--customers", "/c", "--fail-on-reject"])
    assert a.fail_on_reject and a.conf == ["spark.x=1"]
    a = p.parse_args(["ingest-folder", "--landing", "/in", "--sink", "/s", "--checkpoint", "/c"])
    assert (a.landing, a.continuous) == ("/in", False)
    a = p.parse_args(["stage-day", "--landing", "/in", "--stage", "/s", "--ds", "2026-05-29"])
    assert (a.landing, a.stage, a.ds) == ("/in", "/s", dt.date(2026, 5, 29))


def test_every_report_is_exposed():
    for name, fn in cli.REPORTS.items():
        assert fn is getattr(sensor_reports, name, None) or \
            fn is getattr(customer_reports, name, None)
    assert len(cli.REPORTS) == 36
