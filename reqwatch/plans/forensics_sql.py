"""DuckDB SQL equivalents of ``plans.forensics``. The connection time zone must be UTC."""

ATTACKER_RANKING = """
SELECT client_ip, attack_type, count(*) AS attack_instances, sum(total_requests)::BIGINT AS total_volume
FROM threat_alerts
GROUP BY ALL
ORDER BY total_volume DESC, client_ip, attack_type
"""

TOP_ATTACKERS = f"{ATTACKER_RANKING} LIMIT 5"

BRUTE_FORCE_HISTORY = """
SELECT window_start, window_end, client_ip, failed_logins, anomaly_score
FROM threat_alerts
WHERE attack_type = 'BRUTE_FORCE'
"""

BRUTE_FORCE_DETAIL = f"{BRUTE_FORCE_HISTORY} AND failed_logins > 10"

HOURLY_ATTACK_DISTRIBUTION = """
SELECT hour(window_start)::INT AS attack_hour, attack_type, count(*) AS incident_count FROM threat_alerts GROUP BY ALL
"""

TARGETED_ENDPOINTS = """
SELECT endpoint, count(*) AS attacking_ips, sum(total_requests)::BIGINT AS total_hits
FROM threat_alerts JOIN raw_api_logs USING (client_ip)
WHERE attack_type IN ('DDoS_ATTACK', 'ENDPOINT_ABUSE')
GROUP BY ALL
"""

DAILY_SEVERITY = """
SELECT dt, severity, count(*) AS total_alerts, sum(total_requests)::BIGINT AS impacted_requests
FROM threat_alerts
GROUP BY ALL
"""

GEO_THREAT_MATRIX = """
SELECT country, attack_type, count(DISTINCT client_ip) AS unique_attackers
FROM threat_alerts JOIN raw_api_logs USING (client_ip)
GROUP BY ALL
"""

LATEST_CRITICAL_ALERTS = """
SELECT * FROM threat_alerts WHERE severity = 'CRITICAL' AND dt = (SELECT max(dt) FROM threat_alerts)
"""

ATTACKER_SUMMARY = """
SELECT client_ip, attack_type, severity,
    count(*) AS alert_count, sum(total_requests)::BIGINT AS total_volume, min(window_start) AS first_seen
FROM threat_alerts
GROUP BY ALL
"""

ATTACKER_VIEWS = f"""
WITH summary AS ({ATTACKER_SUMMARY})
SELECT 'severe' AS view_name, * FROM summary WHERE severity IN ('CRITICAL', 'HIGH')
UNION ALL SELECT 'ddos', * FROM summary WHERE contains(attack_type, 'DDoS')
UNION ALL SELECT 'brute', * FROM summary WHERE contains(attack_type, 'BRUTE')
"""

SEVERITY_COUNTS = """
SELECT severity, count(client_ip) AS alert_count
FROM (SELECT unnest(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW']) AS severity) LEFT JOIN threat_alerts USING (severity)
GROUP BY ALL
"""


def dashboard_counters_sql(events: str, alerts: str) -> str:
    """Build the dashboard counters query. ``events`` and ``alerts`` can be table names or subqueries."""
    return f"""
        SELECT (SELECT count(*) FROM {events}) AS events_streamed,
            count(*) AS alerts_triggered,
            count(*) FILTER (severity = 'CRITICAL') AS critical_alerts,
            count(*) FILTER (severity = 'HIGH') AS high_alerts,
            count(*) FILTER (severity = 'MEDIUM') AS medium_alerts,
            count(*) FILTER (severity = 'LOW') AS low_alerts
        FROM {alerts}
    """


TRAFFIC_TOTALS = dashboard_counters_sql("raw_api_logs", "threat_alerts")

REQUEST_RATE_SERIES = """
WITH minutes AS (
    SELECT newest - to_minutes(unnest(range(12))) AS minute_start
    FROM (SELECT date_trunc('minute', max(event_timestamp)) AS newest FROM raw_api_logs)
    WHERE newest IS NOT NULL
)
SELECT minute_start, strftime(minute_start, '%H:%M:%S') AS clock_label, count(event_timestamp) AS request_count
FROM minutes LEFT JOIN raw_api_logs ON date_trunc('minute', event_timestamp) = minute_start
GROUP BY ALL
"""

RECENT_LOGS = """
SELECT row_number() OVER (
        ORDER BY event_timestamp DESC, client_ip, endpoint, status_code NULLS FIRST, response_time_ms NULLS FIRST
    )::INT AS feed_rank,
    event_timestamp, client_ip, endpoint, status_code, response_time_ms
FROM raw_api_logs
QUALIFY feed_rank <= 30
"""

RECENT_ALERTS = """
WITH explained AS (
    SELECT window_start, client_ip, attack_type, severity,
        CASE attack_type
            WHEN 'DDoS_ATTACK' THEN total_requests
            WHEN 'BRUTE_FORCE' THEN failed_logins
            WHEN 'ENDPOINT_ABUSE' THEN avg_response_time
            WHEN 'HTTP_5XX_SPIKE' THEN floor(100 * error_5xx_count / nullif(total_requests, 0))
            WHEN 'PAYLOAD_EXFILTRATION' THEN floor(total_bytes / 1048576)
        END::BIGINT AS headline_value
    FROM threat_alerts
)
SELECT row_number() OVER (
        ORDER BY window_start DESC, client_ip, attack_type, severity, headline_value NULLS FIRST
    )::INT AS feed_rank, *
FROM explained
QUALIFY feed_rank <= 15
"""
