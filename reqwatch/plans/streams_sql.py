"""DuckDB SQL equivalents of the final ``plans.streams`` outputs. The connection time zone must be UTC."""

from reqwatch.plans.anomalies_sql import CLIENT_BASELINES, feature_samples_sql
from reqwatch.plans.detection_sql import (
    METRIC_COLUMNS,
    classify_windows_sql,
    explode_windows_sql,
)
from reqwatch.plans.forensics_sql import dashboard_counters_sql
from reqwatch.plans.investigation_sql import TOP_SEVERITY, with_incident_start
from reqwatch.plans.messages_sql import EVENT_COLUMNS, PARSED_MESSAGES, VALID_EVENTS
from reqwatch.schemas import FEATURE_STEMS, FEATURES

_EVENTS = f"({VALID_EVENTS})"

STREAMED_WINDOW_METRICS = f"""
SELECT window_start, window_end, client_ip, {METRIC_COLUMNS} FROM {explode_windows_sql(_EVENTS)} GROUP BY ALL
"""

STREAMED_ALERTS = f"SELECT * FROM {classify_windows_sql(STREAMED_WINDOW_METRICS)} WHERE attack_type <> 'NONE'"

ARCHIVED_LOGS = f"SELECT {EVENT_COLUMNS}, strftime(event_timestamp, '%Y-%m-%d') AS dt FROM {_EVENTS}"

ARCHIVED_ALERTS = f"""
SELECT *, strftime(window_start, '%Y-%m-%d') AS dt
FROM ({STREAMED_ALERTS})
WHERE window_end <= (SELECT max(event_timestamp) FROM {_EVENTS}) - INTERVAL 10 MINUTE
"""

CAPTURED_DEAD_LETTERS = f"""
SELECT message_id, raw_payload, arrived_at AS ingestion_time, reason AS error_reason
FROM {PARSED_MESSAGES}
WHERE reason IS NOT NULL
"""

STORED_ROW_COUNTS = f"""
SELECT target_table, dt, count(*) AS row_count, count(DISTINCT client_ip) AS client_count
FROM (
    SELECT 'raw_api_logs' AS target_table, dt, client_ip FROM ({ARCHIVED_LOGS})
    UNION ALL
    SELECT 'threat_alerts', dt, client_ip FROM ({ARCHIVED_ALERTS})
    UNION ALL
    SELECT 'dead_letter_events', strftime(ingestion_time, '%Y-%m-%d'), NULL FROM ({CAPTURED_DEAD_LETTERS})
)
GROUP BY ALL
"""

DASHBOARD_COUNTERS = dashboard_counters_sql(_EVENTS, f"({STREAMED_ALERTS})")

STREAMED_INCIDENTS = f"""
SELECT client_ip, incident_start, max(window_end) AS incident_end,
    count(*) AS window_count, max(total_requests) AS peak_requests,
    arg_min(attack_type, window_start) AS first_attack_type, {TOP_SEVERITY} AS top_severity
FROM {with_incident_start(STREAMED_ALERTS)}
GROUP BY client_ip, incident_start
"""

DISTRIBUTED_LOGINS = f"""
WITH quiet_failures AS (
    SELECT * FROM {explode_windows_sql(_EVENTS)}
    WHERE status_code = 401
    QUALIFY count(*) OVER (PARTITION BY window_start, endpoint, client_ip) <= 10
)
SELECT window_start, endpoint,
    count(DISTINCT client_ip) AS quiet_clients, count(*) AS failed_logins, count(DISTINCT country) AS country_count
FROM quiet_failures
GROUP BY ALL
HAVING quiet_clients > 10
"""

DEDUPLICATED_REQUESTS = f"""
SELECT {EVENT_COLUMNS} FROM {_EVENTS}
QUALIFY request_id IS NULL OR row_number() OVER (PARTITION BY {EVENT_COLUMNS}) = 1
"""

KNOWN_ATTACKER_REQUESTS = f"""
SELECT message_id, e.client_ip, endpoint, event_timestamp, window_end AS last_alert_end, last_attack_type
FROM {_EVENTS} e
ASOF JOIN (SELECT client_ip, window_end, min(attack_type) AS last_attack_type FROM threat_alerts GROUP BY ALL) a
    ON e.client_ip = a.client_ip AND event_timestamp >= window_end
"""

_Z_COLUMNS = ", ".join(
    f"max(z) FILTER (feature = '{name}') AS {prefix}_z"
    for name, prefix in FEATURE_STEMS.items()
)

BASELINE_ZSCORES = f"""
SELECT window_start, client_ip, bool_or(sample_count IS NOT NULL) AS has_baseline, {_Z_COLUMNS},
    bool_or(round(abs(z), 6) > 3) AS is_outlier
FROM (
    SELECT *, coalesce((feature_value - baseline_mean) / nullif(baseline_stddev, 0), 0) AS z
    FROM {feature_samples_sql(_EVENTS)} LEFT JOIN ({CLIENT_BASELINES}) USING (client_ip, feature)
)
GROUP BY window_start, client_ip
"""

ALERT_EVIDENCE = """
SELECT window_start, window_end, client_ip, endpoint, count(*) AS request_count,
    count(*) FILTER (status_code = 401) AS failed_logins, sum(bytes_sent)::BIGINT AS total_bytes
FROM (SELECT DISTINCT window_start, window_end, client_ip FROM threat_alerts WHERE severity IN ('CRITICAL', 'HIGH'))
JOIN raw_api_logs USING (client_ip)
WHERE event_timestamp >= window_start AND event_timestamp < window_end
GROUP BY ALL
"""

MAX_WINDOW_ZSCORES = f"""
SELECT window_start, client_ip,
    coalesce(max(abs(feature_value - baseline_mean) / nullif(baseline_stddev, 0)), 0) AS max_abs_z,
    round(max_abs_z, 6) > 3 AS is_outlier
FROM (
    SELECT window_start, client_ip, unnest({FEATURES}) AS feature,
        unnest([{", ".join(f"coalesce({name}, 0)" for name in FEATURES)}]) AS feature_value
    FROM ({STREAMED_WINDOW_METRICS})
) LEFT JOIN ({CLIENT_BASELINES}) USING (client_ip, feature)
GROUP BY window_start, client_ip
"""
