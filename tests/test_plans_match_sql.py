"""Compare columns, types and rows against DuckDB for every job that can be expressed in SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reqwatch.plans import (
    anomalies,
    anomalies_sql,
    detection,
    detection_sql,
    forensics,
    forensics_sql,
    hunting,
    hunting_sql,
    investigation,
    investigation_sql,
    messages,
    messages_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from reqwatch.plans.catalog import PLANS
from tests.support import assert_matches_sql, physical_plan

REFERENCE_SQL = {
    streams.threat_alert_stream: streams_sql.STREAMED_ALERTS,
    streams.stream_to_warehouse: streams_sql.STORED_ROW_COUNTS,
    streams.archive_raw_logs: streams_sql.ARCHIVED_LOGS,
    streams.archive_alerts: streams_sql.ARCHIVED_ALERTS,
    streams.capture_dead_letters: streams_sql.CAPTURED_DEAD_LETTERS,
    streams.dashboard_counters_stream: streams_sql.DASHBOARD_COUNTERS,
    streams.incident_stream: streams_sql.STREAMED_INCIDENTS,
    streams.distributed_login_stream: streams_sql.DISTRIBUTED_LOGINS,
    streams.dedup_requests_stream: streams_sql.DEDUPLICATED_REQUESTS,
    streams.known_attacker_stream: streams_sql.KNOWN_ATTACKER_REQUESTS,
    streams.baseline_zscore_stream: streams_sql.BASELINE_ZSCORES,
    streams.latest_alerts_stream: warehouse_sql.DEDUPLICATED_ALERTS,
    streams.alert_evidence_stream: streams_sql.ALERT_EVIDENCE,
    messages.parse_log_events: messages_sql.PARSED_LOG_EVENTS,
    messages.ingest_quality_report: messages_sql.INGEST_QUALITY,
    messages.lateness_audit: messages_sql.LATE_EVENTS_PER_ALLOWANCE,
    messages.topic_partition_audit: messages_sql.PARTITION_AUDIT,
    messages.alert_update_replay: messages_sql.ALERT_UPDATES,
    detection.window_metrics: detection_sql.WINDOW_METRICS,
    detection.classify_windows: detection_sql.CLASSIFIED_WINDOWS,
    detection.alert_windows: detection_sql.ALERT_WINDOWS,
    detection.large_payload_events: detection_sql.LARGE_PAYLOAD_EVENTS,
    detection.rule_overlap: detection_sql.RULE_OVERLAP,
    detection.threshold_profile_alerts: detection_sql.ALERTS_PER_PROFILE,
    detection.detection_coverage: detection_sql.DETECTION_COVERAGE,
    anomalies.client_baselines: anomalies_sql.CLIENT_BASELINES,
    anomalies.clipped_baselines: anomalies_sql.CLIPPED_BASELINES,
    anomalies.zscore_outliers: anomalies_sql.ZSCORE_OUTLIERS,
    anomalies.normalized_features: anomalies_sql.NORMALIZED_FEATURES,
    anomalies.feature_drift_report: anomalies_sql.FEATURE_DRIFT,
    forensics.top_attackers: forensics_sql.TOP_ATTACKERS,
    forensics.attacker_ranking: forensics_sql.ATTACKER_RANKING,
    forensics.brute_force_history: forensics_sql.BRUTE_FORCE_HISTORY,
    forensics.brute_force_detail: forensics_sql.BRUTE_FORCE_DETAIL,
    forensics.hourly_attack_distribution: forensics_sql.HOURLY_ATTACK_DISTRIBUTION,
    forensics.targeted_endpoints: forensics_sql.TARGETED_ENDPOINTS,
    forensics.daily_severity_report: forensics_sql.DAILY_SEVERITY,
    forensics.geo_threat_matrix: forensics_sql.GEO_THREAT_MATRIX,
    forensics.critical_alerts_today: forensics_sql.LATEST_CRITICAL_ALERTS,
    forensics.attacker_summary: forensics_sql.ATTACKER_SUMMARY,
    forensics.console_attacker_filters: forensics_sql.ATTACKER_VIEWS,
    forensics.severity_counts: forensics_sql.SEVERITY_COUNTS,
    forensics.traffic_totals: forensics_sql.TRAFFIC_TOTALS,
    forensics.request_rate_series: forensics_sql.REQUEST_RATE_SERIES,
    forensics.recent_logs: forensics_sql.RECENT_LOGS,
    forensics.recent_alerts: forensics_sql.RECENT_ALERTS,
    investigation.attack_incidents: investigation_sql.ATTACK_INCIDENTS,
    investigation.incident_evidence: investigation_sql.INCIDENT_EVIDENCE,
    investigation.targeted_endpoints_in_window: investigation_sql.ENDPOINTS_UNDER_ATTACK,
    investigation.geo_threat_matrix_in_window: investigation_sql.ATTACK_ORIGINS,
    investigation.attack_user_agents: investigation_sql.ATTACK_USER_AGENTS,
    investigation.client_dossiers: investigation_sql.CLIENT_DOSSIERS,
    investigation.repeat_offenders: investigation_sql.REPEAT_OFFENDERS,
    investigation.attack_campaigns: investigation_sql.ATTACK_CAMPAIGNS,
    hunting.sensitive_endpoint_abuse: hunting_sql.SENSITIVE_ROUTE_ABUSE,
    hunting.subnet_attacks: hunting_sql.SUBNET_ATTACKS,
    hunting.slow_brute_force: hunting_sql.SLOW_BRUTE_FORCE,
    hunting.slow_exfiltration: hunting_sql.SLOW_EXFILTRATION,
    hunting.login_breakthroughs: hunting_sql.LOGIN_BREAKTHROUGHS,
    hunting.endpoint_scanners: hunting_sql.ENDPOINT_SCANNERS,
    hunting.endpoint_error_spikes: hunting_sql.ENDPOINT_ERROR_SPIKES,
    hunting.endpoint_sequence_anomalies: hunting_sql.SEQUENCE_SURPRISE,
    warehouse.warehouse_setup: warehouse_sql.WAREHOUSE_CONTENTS,
    warehouse.forensic_report_run: warehouse_sql.REPORT_TOTALS,
    warehouse.backfill_alerts: warehouse_sql.BACKFILLED_ALERTS,
    warehouse.merge_recomputed_alerts: warehouse_sql.MERGED_ALERTS,
    warehouse.merge_replayed_logs: warehouse_sql.REPLAY_MERGE_COUNTS,
    warehouse.compact_raw_logs: warehouse_sql.COMPACTION_COUNTS,
    warehouse.expire_raw_logs: warehouse_sql.HOURLY_TRAFFIC_HISTORY,
    warehouse.replay_dead_letters: warehouse_sql.DEAD_LETTER_OUTCOMES,
    warehouse.reconcile_alerts: warehouse_sql.RECONCILED_ALERTS,
}

# Run the edge-case dataset in a time zone far from UTC, with shuffle settings that mimic a large workload.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Physical operators that evaluate every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def check(session, plan, data_dir):
    result = plan(session, data_dir)
    if plan in REFERENCE_SQL:
        assert_matches_sql(result, REFERENCE_SQL[plan], data_dir)
    else:
        assert result.collect() == []
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in physical_plan(result)
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future per selected test. Checks run concurrently because one small job leaves most cores idle."""
    non_default_session = spark.newSession()
    for key, value in NON_DEFAULT_SESSION_CONF.items():
        non_default_session.conf.set(key, value)

    def submit(data, name):
        session = non_default_session if data == "odd" else spark
        return pool.submit(
            check, session, PLANS[name], request.getfixturevalue(f"{data}_dir")
        )

    pool = ThreadPoolExecutor(5)
    yield {
        test: submit(**test.callspec.params)
        for test in request.session.items
        if test.module is request.module
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name, plan in PLANS.items() if plan in REFERENCE_SQL]
)
def test_result_matches_reference_sql(request, outcomes, data, name):
    outcomes[request.node].result()


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name, plan in PLANS.items() if plan not in REFERENCE_SQL]
)
def test_jobs_without_reference_sql_return_no_rows_for_empty_input(
    request, outcomes, data, name
):
    outcomes[request.node].result()
