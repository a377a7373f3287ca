"""Tests for the remaining streaming jobs with incremental input, most with a restart between batches."""

from random import Random

import pytest

from reqwatch import schemas
from reqwatch.functions.clock import DAY, HOUR
from reqwatch.jobs.models import BaselineStore, ForestStore
from reqwatch.operators.forest import build_forest_score, with_verdicts
from reqwatch.operators.parsing import parse_alerts, parse_valid_events
from reqwatch.operators.windows import window_metrics
from reqwatch.plans import streams, streams_sql
from reqwatch.settings import ForestSettings, Settings, Windowing
from reqwatch.sources.inputs import DataFolder
from reqwatch.sources.topics import FolderTopic
from reqwatch.streaming.alert_feeds import EvidenceMatcher, LatestAlerts
from reqwatch.streaming.correlation import DistributedLoginDetector, IncidentTracker
from reqwatch.streaming.counters import HeavyHitters
from reqwatch.streaming.requests import KnownAttackerTagger, RequestDeduplicator
from reqwatch.streaming.scoring import (
    BaselineScorer,
    CombinedDetector,
    HybridDetector,
    SelfTrainingDetector,
)
from tests.inbox import Inbox, await_batches
from tests.rows import (
    make_alert,
    burst,
    failures,
    make_df,
    records,
    request,
    collect_sorted_tuples,
)
from tests.support import assert_matches_sql, assert_same_rows, dying_before_move


@pytest.mark.parametrize(
    "job, sql",
    [
        (IncidentTracker, streams_sql.STREAMED_INCIDENTS),
        (DistributedLoginDetector, streams_sql.DISTRIBUTED_LOGINS),
        (RequestDeduplicator, streams_sql.DEDUPLICATED_REQUESTS),
    ],
    ids=["incidents", "botnet logins", "duplicates"],
)
def test_results_are_independent_of_order_and_batching_without_late_events(
    inbox, odd_dir, tmp_path, job, sql
):
    messages = records(DataFolder(inbox.spark, odd_dir).messages())
    for batch_index in range(3):
        inbox.put(messages[batch_index::3])
    high_lateness_settings = Settings(Windowing(lateness=60 * 365 * DAY))
    result_df = job(inbox.spark, str(tmp_path / "job"), high_lateness_settings).drain(
        inbox.stream(maxFilesPerTrigger="1")
    )
    assert_matches_sql(result_df, sql, odd_dir)


def test_incidents_merge_across_hour_boundary_and_split_when_linking_alerts_are_retracted(
    inbox,
):
    def run_and_collect(events):
        return collect_sorted_tuples(
            run(events),
            "incident_start",
            "incident_end",
            "window_count",
            "first_attack_type",
        )

    run = inbox.runs_of(IncidentTracker)
    separate_incidents = [(-160, -50, 6, "BRUTE_FORCE"), (60, 170, 6, "DDoS_ATTACK")]
    assert run_and_collect(failures(11, -110) + burst(101, 110)) == separate_incidents
    assert run_and_collect(burst(11, 0, status_code=500)) == [
        (-160, 170, 18, "BRUTE_FORCE")
    ]
    with dying_before_move(lambda target: "/incidents/period=" in target):
        run(burst(44, 0))
    assert run_and_collect([]) == separate_incidents


def test_botnet_finding_is_retracted_when_member_exceeds_per_client_threshold(inbox):
    def make_bot_failures(bot_ids):
        return [
            row
            for bot_id in bot_ids
            for row in failures(2, 0, f"bot-{bot_id}", country=[None, "XA"][bot_id % 2])
        ]

    run = inbox.runs_of(DistributedLoginDetector)
    assert run(make_bot_failures(range(10))).count() == 0
    assert (
        collect_sorted_tuples(
            run(make_bot_failures([0, 10])),
            "quiet_clients",
            "failed_logins",
            "country_count",
        )
        == [(11, 24, 1)] * 6
    )
    assert run(failures(7, 0, "bot-0", country="XB")).count() == 0


def test_deduplicates_across_restart_and_batch_replay(inbox):
    first = request(0, request_id="first", country=None)
    later = request(1, request_id="later")
    without_id = request(-HOUR, request_id=None)
    old = request(-DAY, request_id="old")
    late_events = [
        request(-HOUR, request_id="late"),
        request(-600, request_id="on the edge"),
    ]
    run = inbox.runs_of(RequestDeduplicator)
    run([first, first, without_id, old])
    with dying_before_move(lambda target: "/.writes/ready" in target):
        run([first, first | {"country": "XB"}, without_id, later, old, *late_events])
    deduplicated = [
        ("first", None),
        ("first", "XB"),
        *((name, "XA") for name in ("late", "later", "old", "on the edge")),
    ]
    assert collect_sorted_tuples(run(), "request_id", "country") == [
        (None, "XA"),
        (None, "XA"),
        *deduplicated,
    ]


def test_known_attacker_requests_are_tagged_regardless_of_lateness(spark, inbox):
    alert_history = [
        make_alert(0),
        make_alert(0, attack_type="BRUTE_FORCE"),
        make_alert(5 * HOUR),
    ]
    run = inbox.runs_of(
        KnownAttackerTagger, alerts=make_df(spark, alert_history * 2, schemas.ALERT)
    )
    run([request(9 * HOUR), request(9 * HOUR, "stranger")])
    tagged = collect_sorted_tuples(
        run([request(59.999999), request(60)]),
        "event_timestamp",
        "last_alert_end",
        "last_attack_type",
    )
    assert tagged == [(60, 60, "BRUTE_FORCE"), (9 * HOUR, 5 * HOUR + 60, "DDoS_ATTACK")]


def test_heavy_hitter_is_retained_in_bounded_state_under_high_ip_cardinality(
    spark, inbox, tmp_path
):
    job = HeavyHitters(spark, str(tmp_path / "job"), share=0.1)
    for batch_index in range(3):
        new_client_events = [
            row for i in range(200) for row in burst(1 + i % 2, 0, f"{batch_index}-{i}")
        ]
        inbox.send(new_client_events + burst(40, 0, "steady") + burst(15, 0, "minor"))
        result_df = job.drain(inbox.stream())
        assert job.summaries.read().count() <= job.capacity + 1
    ((_, client, estimate, total),) = collect_sorted_tuples(result_df)
    assert (client, total) == ("steady", 1065)
    assert 120 - total / job.capacity <= estimate <= 120


def test_alert_upsert_keeps_version_with_most_requests(spark, tmp_path):
    feed = Inbox(spark, tmp_path / "feed", schemas.ARCHIVED_ALERT)
    feed.put(
        [
            make_alert(0, total_requests=200, total_bytes=None),
            make_alert(10, total_requests=120),
            make_alert(9 * HOUR),
        ]
    )
    feed.runs_of(LatestAlerts)()
    feed.put([make_alert(0, total_requests=199), make_alert(10, total_requests=121)])
    latest_alerts = collect_sorted_tuples(
        feed.runs_of(LatestAlerts)(), "window_start", "total_requests", "total_bytes"
    )
    assert latest_alerts == [
        (0, 200, None),
        (10, 121, 150_000),
        (9 * HOUR, 150, 150_000),
    ]


@pytest.mark.parametrize("alerts_first", [True, False])
def test_evidence_is_independent_of_stream_arrival_order(spark, tmp_path, alerts_first):
    def run():
        return EvidenceMatcher(spark, str(tmp_path / "job")).drain(
            alerts.stream(), requests.stream()
        )

    alerts = Inbox(spark, tmp_path / "alerts", schemas.ALERT)
    requests = Inbox(spark, tmp_path / "logs", schemas.EVENT)
    batches = [
        (alerts, [make_alert(30), make_alert(30), make_alert(40, severity="MEDIUM")]),
        (requests, failures(2, 30)),
    ]
    # Advance event time on both streams by just under the allowed lateness.
    alerts.put([make_alert(629, "clock")])
    requests.put([request(629, "other"), *failures(1, 89), *failures(1, 90)])
    for source, rows in batches if alerts_first else reversed(batches):
        source.put(rows)
        result_df = run()
        alerts.put([make_alert(30, total_requests=999)])
    assert collect_sorted_tuples(result_df) == [(30, 90, "a", "/login", 3, 3, 3000)]


def test_scores_cumulative_minute_total_across_restart_and_baseline_retraining(
    spark, inbox, tmp_path
):
    history_df = make_df(
        spark, burst(1, -180) + burst(2, -120) + burst(3, -60), schemas.EVENT
    )
    store = BaselineStore(spark, str(tmp_path / "baselines"))
    run = inbox.runs_of(BaselineScorer, baselines=store.learn(history_df))
    columns = ["client_ip", "has_baseline", "requests_z", "is_outlier"]
    assert collect_sorted_tuples(run(burst(5)), *columns) == [("a", True, 3.0, False)]
    store.learn(history_df.limit(1))
    assert collect_sorted_tuples(run(burst(1) + burst(99, 0, "new")), *columns) == [
        ("a", True, 4.0, True),
        ("new", False, 0, False),
    ]


def make_client_requests(start, mean_latency_ms):
    rng = Random(start)
    return [
        request(
            start + rng.uniform(0, 1800),
            f"c{i}",
            response_time_ms=int(rng.gauss(mean_latency_ms, 10)),
        )
        for i in range(150)
    ]


@pytest.fixture
def models(spark, tmp_path):
    store = ForestStore(spark, str(tmp_path / "models"))
    store.train(
        window_metrics(make_df(spark, make_client_requests(-HOUR, 100), schemas.EVENT))
    )
    return store


def test_hybrid_detector_matches_batch_scoring_and_resumes_with_initial_model(
    spark, inbox, models, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    run = inbox.runs_of(HybridDetector, models=models, alert_topic=topic)
    run(make_client_requests(0, 100) + failures(6, 1800, response_time_ms=100))
    models.train(
        window_metrics(parse_valid_events(inbox.everything())),
        Settings(forest=ForestSettings(trees=3)),
    )
    verdicts_df = run([*failures(5, 1800), request(1800, "slow", response_time_ms=900)])
    windows_df = window_metrics(parse_valid_events(inbox.everything()))
    assert_same_rows(
        verdicts_df, with_verdicts(windows_df, build_forest_score(models.load(1)))
    )
    findings_df = verdicts_df.filter("attack_type <> 'NONE'").drop("rule_type")
    assert {("a", "BRUTE_FORCE"), ("slow", "ML_ANOMALY")} <= set(
        collect_sorted_tuples(findings_df, "client_ip", "attack_type")
    )
    assert_same_rows(parse_alerts(topic.read()), findings_df)


def test_baseline_only_anomaly_is_alerted_and_archived_once(spark, inbox, tmp_path):
    def read_archived_alerts():
        closed_df = CombinedDetector(
            spark, str(tmp_path / "job"), **model_stores
        ).closed_alerts.read()
        return collect_sorted_tuples(
            closed_df, "window_end", "total_requests", "attack_type"
        )

    baselines = BaselineStore(spark, str(tmp_path / "baselines"))
    baselines.learn(
        make_df(spark, burst(1, -180) + burst(2, -120) + burst(3, -60), schemas.EVENT)
    )
    model_stores = {
        "models": ForestStore(spark, str(tmp_path / "no-models")),
        "baselines": baselines,
    }
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    run = inbox.runs_of(CombinedDetector, alert_topic=topic, **model_stores)
    run([*burst(6, 5), *burst(6, 5, "stranger"), request(630, "clock")])
    assert (
        collect_sorted_tuples(parse_alerts(topic.read()), "client_ip", "attack_type")
        == [("a", "ZSCORE_ANOMALY")] * 6
    )
    assert read_archived_alerts() == [
        (end, 6, "ZSCORE_ANOMALY") for end in (10, 20, 30)
    ]

    baselines.learn(make_df(spark, [request(0)], schemas.EVENT))
    with dying_before_move(lambda target: "/threat_alerts/dt=" in target):
        run([request(5), request(HOUR, "clock")])
    run()
    assert read_archived_alerts() == [
        (end, 6 + (end > 30), "ZSCORE_ANOMALY") for end in range(10, 70, 10)
    ]


def test_baselines_add_anomalies_without_overriding_rule_or_forest_verdicts(
    spark, odd_dir
):
    combined_df = streams.combined_verdict_stream(spark, odd_dir)
    scores_df = combined_df.select(*schemas.WINDOW_KEY, "max_abs_z", "is_outlier")
    assert_matches_sql(scores_df, streams_sql.MAX_WINDOW_ZSCORES, odd_dir)
    assert combined_df.filter(
        "is_outlier AND attack_type = 'NONE' OR NOT is_outlier AND attack_type LIKE 'Z%'"
    ).isEmpty()
    hybrid_df = streams.hybrid_alert_stream(spark, odd_dir)
    assert_same_rows(
        combined_df.replace("ZSCORE_ANOMALY", "NONE", "attack_type").select(
            *hybrid_df.columns
        ),
        hybrid_df,
    )


def test_running_detector_retrains_after_drift_and_preserves_window_state(
    spark, inbox, models, tmp_path
):
    job = SelfTrainingDetector(
        spark, str(tmp_path / "job"), models=models, refresh_seconds=HOUR
    )
    probe = request(1.5 * HOUR, "probe", response_time_ms=500)
    inbox.send([*make_client_requests(60, 500), probe])
    (query,) = job.start(inbox.stream(), trigger="1 second")

    def get_probe_verdicts():
        return set(
            collect_sorted_tuples(
                job.result().filter("client_ip = 'probe'"),
                "total_requests",
                "attack_type",
                "model_version",
            )
        )

    try:
        await_batches(query, 1)
        assert get_probe_verdicts() == {(1, "ML_ANOMALY", 1)}
        job.await_training()
        inbox.send([probe])
        await_batches(query, 2)
        assert get_probe_verdicts() == {(2, "NONE", models.latest_version())}
    finally:
        query.stop()
    published_df = parse_alerts(job.alert_topic.read()).filter("client_ip = 'probe'")
    assert (
        collect_sorted_tuples(published_df, "total_requests", "attack_type")
        == [(1, "ML_ANOMALY")] * 6
    )
