"""End-to-end CLI tests that chain commands as a real deployment would."""

import json
import shlex
from datetime import UTC, datetime

import pytest

from reqwatch import schemas
from reqwatch.cli import main, streams
from reqwatch.functions.clock import DAY, HOUR
from reqwatch.jobs.models import BaselineStore, ForestStore
from reqwatch.operators.parsing import parse_alerts
from reqwatch.sources.topics import FolderTopic
from reqwatch.sources.warehouse import Warehouse
from reqwatch.streaming.alert_feeds import EvidenceMatcher, LatestAlerts
from reqwatch.streaming.job import StreamJob
from tests.odd_data import write_tables
from tests.rows import (
    make_alert,
    at,
    failures,
    make_df,
    payload,
    request,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows

LONG_ADDRESS = "fd00:1111:2222:3333:4444:5555:6666:7777"


def reqwatch(command_line: str) -> None:
    main(shlex.split(command_line))


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Create a directory with input tables, a warehouse loaded from them, a request topic, a model and baselines."""
    root = tmp_path_factory.mktemp("site")
    dead_letters = [
        {"raw_payload": text, "ingestion_time": at(0)}
        for text in ("noise", payload(request(7)))
    ]
    logs = [*failures(11, 100, LONG_ADDRESS), *[request(HOUR)] * 2, request(DAY)]
    write_tables(
        root,
        raw_api_logs=logs,
        threat_alerts=[make_alert(-9 * DAY, "old")],
        dead_letter_events=dead_letters,
    )
    reqwatch(f"load --data {root} --warehouse {root}/warehouse")
    reqwatch(f"publish --warehouse {root}/warehouse --topic {root}/requests")
    reqwatch(f"train-forest --warehouse {root}/warehouse --models {root}/models")
    reqwatch(
        f"learn-baselines --warehouse {root}/warehouse --baselines {root}/baselines --last-day 2025-01-10"
    )
    return root


def test_trains_models_and_baselines_on_selected_date_range(spark, site):
    assert ForestStore(spark, f"{site}/models").latest_version() == 1
    baselines = BaselineStore(spark, f"{site}/baselines").load()
    assert collect_sorted_tuples(baselines, "client_ip", "sample_count") == [
        ("a", 1),
        (LONG_ADDRESS, 1),
    ]


def test_streaming_jobs_chain_through_topics(spark, site, tmp_path):
    trigger_option = "--trigger available-now"
    reqwatch(
        f"stream to-warehouse --source {site}/requests --warehouse {tmp_path} {trigger_option}"
    )
    reqwatch(
        f"stream forward-alerts --warehouse {tmp_path} --folder {tmp_path}/f --alert-topic {tmp_path}/feed {trigger_option}"
    )
    reqwatch(
        f"stream latest-alerts --alert-source {tmp_path}/feed --folder {tmp_path}/l {trigger_option}"
    )
    reqwatch(
        f"stream evidence --source {site}/requests --alert-source {tmp_path}/feed --folder {tmp_path}/e {trigger_option}"
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_rows(
        warehouse.logs.read(), Warehouse(spark, f"{site}/warehouse").logs.read()
    )
    assert_same_rows(
        parse_alerts(FolderTopic(spark, f"{tmp_path}/feed").read()),
        warehouse.alerts.read().drop("dt"),
    )
    assert_same_rows(
        LatestAlerts(spark, f"{tmp_path}/l").result(), warehouse.alerts.read()
    )
    assert (
        collect_sorted_tuples(
            EvidenceMatcher(spark, f"{tmp_path}/e").result(),
            "endpoint",
            "failed_logins",
        )
        == [("/login", 11)] * 6
    )


def test_console_prints_alerts_without_truncation(site, tmp_path, capsys):
    reqwatch(
        f"stream console --source {site}/requests --folder {tmp_path} --trigger available-now"
    )
    assert capsys.readouterr().out.count(f"\t{LONG_ADDRESS}\t11\t") == 6


@pytest.mark.parametrize(
    "job",
    [
        command.action
        for command in streams.COMMANDS
        if command.action != streams.console
    ],
)
def test_streaming_jobs_build_with_default_ten_second_trigger(
    site, tmp_path, monkeypatch, job
):
    run_calls = []
    monkeypatch.setattr(
        StreamJob,
        "run",
        lambda self, *sources, trigger: run_calls.append(
            (self.flows(*sources), trigger)
        ),
    )
    values = {
        "source": site / "requests",
        "alert_source": tmp_path / "feed",
        "folder": tmp_path,
    }
    values |= {name: site / name for name in ("warehouse", "models", "baselines")}
    options = [
        f"--{name.replace('_', '-')}={value}"
        for name, value in values.items()
        if name in job.__annotations__
    ]
    main(["stream", job.__name__.replace("_", "-"), *options])
    ((flows, trigger),) = run_calls
    assert {flow.rows.isStreaming for flow in flows} == {True}
    assert trigger == "10 seconds"


def test_maintenance_commands(spark, site, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(
        alerts=make_df(
            spark,
            [make_alert(-9 * DAY, "old")] * 2 + [make_alert(0, "stale")],
            schemas.ARCHIVED_ALERT,
        )
    )
    reqwatch(f"merge-logs --source {site}/requests --warehouse {tmp_path}")
    reqwatch(f"compact --warehouse {tmp_path} --first-day 2025-01-11")
    assert warehouse.logs.read().count() == 13
    reqwatch(f"backfill --warehouse {tmp_path}")
    reqwatch(f"merge-alerts --warehouse {tmp_path}")
    assert collect_sorted_tuples(warehouse.alerts.read(), "client_ip") == [
        (LONG_ADDRESS,)
    ] * 6 + [("old",)]
    reqwatch(f"reports --warehouse {tmp_path} --output {tmp_path}/reports")
    assert spark.read.parquet(f"{tmp_path}/reports/brute_force_detail").count() == 6
    reqwatch(
        f"replay-dead-letters --warehouse {site}/warehouse --output {tmp_path}/replayed"
    )
    assert collect_sorted_tuples(
        Warehouse(spark, f"{tmp_path}/replayed").logs.read(), "event_timestamp"
    ) == [(7,)]
    reqwatch(f"declare --warehouse {tmp_path} --database upkeep")
    assert "|threat_alerts|2025-01-01|1 " in capsys.readouterr().out
    reqwatch(f"expire --warehouse {tmp_path} --first-kept 2025-01-11")
    assert warehouse.logs.partitions() == ["2025-01-11"]


def test_today_resolves_to_current_date_not_latest_partition(spark, tmp_path):
    days = {
        "old": "2025-01-10",
        "current": datetime.now(UTC).date().isoformat(),
        "misdated": "9999-01-01",
    }
    write_tables(
        tmp_path,
        threat_alerts=[make_alert(0, client, dt=day) for client, day in days.items()],
    )
    reqwatch(
        f"query critical_alerts_today --data {tmp_path} --day today --save {tmp_path}/result"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "client_ip"
    ) == [("current",)]


def test_query_reads_warehouse_and_applies_settings(spark, site, tmp_path):
    (tmp_path / "strict.json").write_text(
        json.dumps({"rule_thresholds": {"ddos_max_requests_per_min": 1}})
    )
    reqwatch(
        f"query alert_windows --data {site}/warehouse --settings {tmp_path}/strict.json --save {tmp_path}/result"
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/result"), "attack_type")
        == [("DDoS_ATTACK",)] * 12
    )


def test_sql_resolves_warehouse_tables_by_name(spark, site, capsys):
    try:
        reqwatch(
            f"sql 'SELECT max(client_ip) FROM raw_api_logs' --warehouse {site}/warehouse"
        )
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert LONG_ADDRESS in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("--conf oops query top_attackers --data {0}", "expected KEY=VALUE"),
        ("query no_such_query --data {0}", "invalid choice"),
        ("query top_attackers --data {0} --day 2025-01-10", "does not depend on --day"),
        ("query alert_windows --data {0} --settings {0}/missing.json", "No such file"),
        ("backfill --warehouse {0} --first-day yesterday", "invalid"),
        ("backfill --warehouse {0}", "holds no requests"),
        (
            "replay-dead-letters --warehouse {0} --output {0}/",
            "must not be the warehouse itself",
        ),
        ("stream hybrid --source {0} --folder {0} --models {0}", "holds no forest"),
        (
            "stream z-scores --source {0} --folder {0} --baselines {0}",
            "holds no baselines",
        ),
    ],
)
def test_invalid_usage_exits_with_error_message(
    spark, tmp_path, capsys, line, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        reqwatch(line.format(tmp_path))
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err
