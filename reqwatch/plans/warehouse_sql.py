"""DuckDB SQL equivalents of ``plans.warehouse``. The connection time zone must be UTC."""

from reqwatch.plans import forensics_sql
from reqwatch.plans.detection_sql import ALERT_WINDOWS, METRIC_COLUMNS
from reqwatch.plans.messages_sql import EVENT_COLUMNS, VALID_EVENTS, parse_payloads_sql

WAREHOUSE_CONTENTS = """
SELECT 'raw_api_logs' AS table_name, dt,
    count(*) AS row_count, min(event_timestamp) AS first_time, max(event_timestamp) AS last_time
FROM raw_api_logs GROUP BY dt
UNION ALL
SELECT 'threat_alerts', dt, count(*), min(window_start), max(window_start) FROM threat_alerts GROUP BY dt
UNION ALL
SELECT 'dead_letter_events', 'ALL', count(*), min(ingestion_time), max(ingestion_time)
FROM dead_letter_events HAVING count(*) > 0
"""

REPORT_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count, coalesce(sum({measure}), 0)::BIGINT AS measure_total
    FROM ({report_sql})"""
    for name, measure, report_sql in [
        ("top_attackers", "total_volume", forensics_sql.TOP_ATTACKERS),
        ("brute_force_detail", "failed_logins", forensics_sql.BRUTE_FORCE_DETAIL),
        (
            "hourly_attack_distribution",
            "incident_count",
            forensics_sql.HOURLY_ATTACK_DISTRIBUTION,
        ),
        ("targeted_endpoints", "total_hits", forensics_sql.TARGETED_ENDPOINTS),
        ("daily_severity_report", "impacted_requests", forensics_sql.DAILY_SEVERITY),
        ("geo_threat_matrix", "unique_attackers", forensics_sql.GEO_THREAT_MATRIX),
    ]
)

BACKFILLED_ALERTS = (
    f"SELECT *, strftime(window_start, '%Y-%m-%d') AS dt FROM ({ALERT_WINDOWS})"
)

DEDUPLICATED_ALERTS = """
SELECT * FROM threat_alerts
QUALIFY row_number() OVER (
    PARTITION BY window_start, client_ip
    ORDER BY total_requests DESC, window_end DESC, failed_logins DESC, error_5xx_count DESC,
        avg_response_time DESC NULLS LAST, total_bytes DESC NULLS LAST,
        attack_type DESC, severity DESC, anomaly_score DESC, dt DESC
) = 1
"""

MERGED_ALERTS = f"""
WITH stored AS ({DEDUPLICATED_ALERTS}), recomputed AS MATERIALIZED ({BACKFILLED_ALERTS})
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN recomputed USING (window_start, client_ip)
UNION ALL SELECT *, 'inserted' FROM recomputed ANTI JOIN stored USING (window_start, client_ip)
UNION ALL SELECT *, 'replaced' FROM recomputed SEMI JOIN stored USING (window_start, client_ip)
"""

REPLAY_MERGE_COUNTS = f"""
WITH replayed AS MATERIALIZED (
    SELECT {EVENT_COLUMNS} FROM ({VALID_EVENTS})
), tally AS (
    SELECT dt, 'stored' AS kind FROM raw_api_logs
    UNION ALL
    SELECT strftime(event_timestamp, '%Y-%m-%d'), 'replayed' FROM replayed
    UNION ALL
    SELECT strftime(event_timestamp, '%Y-%m-%d'), 'inserted'
    FROM (FROM replayed EXCEPT SELECT {EVENT_COLUMNS} FROM raw_api_logs)
)
SELECT dt, count(*) FILTER (kind = 'stored') AS stored_rows, count(*) FILTER (kind = 'inserted') AS inserted_rows,
    count(*) FILTER (kind = 'replayed') - inserted_rows AS skipped_rows, stored_rows + inserted_rows AS final_rows
FROM tally
GROUP BY dt
"""

COMPACTION_COUNTS = """
WITH kept AS (
    SELECT DISTINCT * FROM raw_api_logs WHERE request_id IS NOT NULL
    UNION ALL
    SELECT * FROM raw_api_logs WHERE request_id IS NULL
)
SELECT dt, (SELECT count(*) FROM raw_api_logs r WHERE r.dt = kept.dt) AS rows_before,
    count(*) AS rows_after, count(DISTINCT client_ip) AS client_count, sum(bytes_sent)::BIGINT AS total_bytes
FROM kept
GROUP BY dt
"""

DEAD_LETTER_OUTCOMES = f"""
SELECT ingestion_time, error_reason AS old_reason, coalesce(reason, 'RECOVERED') AS outcome,
    if(reason IS NULL, request_id, NULL) AS request_id,
    if(reason IS NULL, client_ip, NULL) AS client_ip,
    if(reason IS NULL, endpoint, NULL) AS endpoint,
    if(reason IS NULL, event_timestamp, NULL) AS event_timestamp
FROM {parse_payloads_sql("FROM dead_letter_events")}
"""

RECONCILED_ALERTS = f"""
WITH stored AS (
    SELECT window_start, client_ip, attack_type AS stored_type, total_requests AS stored_requests
    FROM threat_alerts
    WHERE window_end > (SELECT min(event_timestamp) FROM raw_api_logs)
        AND window_start <= (SELECT max(event_timestamp) FROM raw_api_logs)
    QUALIFY row_number() OVER (PARTITION BY window_start, client_ip ORDER BY total_requests DESC, attack_type DESC) = 1
), recomputed AS (
    SELECT window_start, client_ip, attack_type AS recomputed_type, total_requests AS recomputed_requests
    FROM ({ALERT_WINDOWS})
)
SELECT *, CASE
    WHEN stored_type IS NULL THEN 'MISSED'
    WHEN recomputed_type IS NULL THEN 'UNSUPPORTED'
    WHEN stored_type <> recomputed_type THEN 'TYPE_DIFFERS'
    WHEN stored_requests <> recomputed_requests THEN 'COUNT_DIFFERS'
    ELSE 'MATCH'
END AS finding
FROM stored FULL JOIN recomputed USING (window_start, client_ip)
"""

HOURLY_TRAFFIC_HISTORY = f"""
SELECT dt, date_trunc('hour', event_timestamp) AS hour_start, client_ip,
    if(dt < '2025-03-30', 'summary', 'archive') AS held_in, {METRIC_COLUMNS}
FROM raw_api_logs
GROUP BY ALL
"""
