"""DuckDB SQL equivalents of ``plans.investigation``. The connection time zone must be UTC."""

_DURING_ALERT = "a.client_ip = r.client_ip AND event_timestamp >= window_start AND event_timestamp < window_end"

TOP_SEVERITY = """CASE
    WHEN bool_or(severity = 'CRITICAL') THEN 'CRITICAL'
    WHEN bool_or(severity = 'HIGH') THEN 'HIGH'
    WHEN bool_or(severity = 'MEDIUM') THEN 'MEDIUM'
    WHEN bool_or(severity = 'LOW') THEN 'LOW'
END"""


def with_incident_start(alerts_query: str) -> str:
    """Build a subquery that tags each alert with the start of its client's run of overlapping or adjacent windows."""
    return f"""(
        WITH alerts AS MATERIALIZED (
            SELECT * FROM ({alerts_query}) WHERE window_end > window_start
        ), starts AS (
            SELECT DISTINCT client_ip, window_start AS incident_start
            FROM alerts a
            WHERE NOT EXISTS (
                FROM alerts b
                WHERE b.client_ip = a.client_ip AND b.window_start < a.window_start AND b.window_end >= a.window_start
            )
        )
        SELECT a.*, incident_start
        FROM alerts a ASOF JOIN starts s ON a.client_ip = s.client_ip AND a.window_start >= s.incident_start
    )"""


ATTACK_INCIDENTS = f"""
SELECT client_ip, incident_start, max(window_end) AS incident_end,
    count(DISTINCT window_start) AS window_count, max(total_requests) AS peak_requests,
    string_agg(DISTINCT attack_type, ',' ORDER BY attack_type) AS attack_types, {TOP_SEVERITY} AS top_severity
FROM {with_incident_start("FROM threat_alerts")}
GROUP BY client_ip, incident_start
"""

INCIDENT_EVIDENCE = f"""
WITH matched AS (
    SELECT i.client_ip, incident_start, incident_end, endpoint, status_code, bytes_sent,
        count(*) OVER (PARTITION BY i.client_ip, incident_start, endpoint) AS calls
    FROM ({ATTACK_INCIDENTS}) i
    LEFT JOIN raw_api_logs r
        ON r.client_ip = i.client_ip AND event_timestamp >= incident_start AND event_timestamp < incident_end
)
SELECT client_ip, incident_start, incident_end,
    count(endpoint) AS request_count,
    count(*) FILTER (status_code = 401) AS failed_logins,
    count(*) FILTER (status_code >= 500) AS error_5xx_count,
    coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes,
    count(DISTINCT endpoint) AS endpoint_count,
    first(endpoint ORDER BY calls DESC, endpoint) AS top_endpoint
FROM matched
GROUP BY ALL
"""

ENDPOINTS_UNDER_ATTACK = f"""
SELECT endpoint, count(*) AS pair_count, sum(total_requests)::BIGINT AS total_hits,
    count(DISTINCT request_number) AS attack_requests, count(DISTINCT r.client_ip) AS unique_attackers
FROM (SELECT *, row_number() OVER () AS request_number FROM raw_api_logs) r
JOIN threat_alerts a ON {_DURING_ALERT}
WHERE attack_type IN ('DDoS_ATTACK', 'ENDPOINT_ABUSE')
GROUP BY ALL
"""

ATTACK_ORIGINS = f"""
SELECT country, attack_type,
    count(DISTINCT r.client_ip) AS unique_attackers, count(DISTINCT request_number) AS attack_requests
FROM (SELECT *, row_number() OVER () AS request_number FROM raw_api_logs) r
JOIN threat_alerts a ON {_DURING_ALERT}
GROUP BY ALL
"""

ATTACK_USER_AGENTS = f"""
SELECT user_agent, count(*) AS request_count, count(*) FILTER (attacks) AS attack_requests,
    count(DISTINCT client_ip) FILTER (attacks) AS attack_clients, attack_requests / request_count AS attack_share
FROM (SELECT *, EXISTS (FROM threat_alerts a WHERE {_DURING_ALERT}) AS attacks FROM raw_api_logs r)
GROUP BY user_agent
HAVING bool_or(attacks)
"""


def _most_frequent_sql(column: str) -> str:
    return f"""(
        SELECT client_ip, first({column} ORDER BY uses DESC, {column}) AS main_{column}
        FROM (SELECT client_ip, {column}, count(*) AS uses FROM raw_api_logs WHERE {column} IS NOT NULL GROUP BY ALL)
        GROUP BY ALL
    )"""


CLIENT_DOSSIERS = f"""
WITH traffic AS (
    SELECT client_ip, count(*) AS requests, count(*) FILTER (status_code = 401) AS failures,
        sum(bytes_sent) AS bytes, count(DISTINCT endpoint) AS endpoints,
        min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
    FROM raw_api_logs
    GROUP BY ALL
), history AS (
    SELECT client_ip, count(DISTINCT window_start) AS windows, max(window_start) AS last_alert
    FROM threat_alerts
    GROUP BY ALL
)
SELECT client_ip, coalesce(requests, 0) AS request_count, coalesce(failures, 0) AS failed_logins,
    coalesce(bytes, 0)::BIGINT AS total_bytes, coalesce(endpoints, 0) AS endpoint_count,
    first_seen, last_seen, main_country, main_user_agent, coalesce(windows, 0) AS alert_windows, last_alert
FROM traffic
LEFT JOIN {_most_frequent_sql("country")} USING (client_ip)
LEFT JOIN {_most_frequent_sql("user_agent")} USING (client_ip)
FULL JOIN history USING (client_ip)
"""

REPEAT_OFFENDERS = """
WITH RECURSIVE days AS (
    SELECT DISTINCT client_ip, window_start::DATE AS day FROM threat_alerts
), runs AS (
    SELECT client_ip, day AS start, 1 AS length FROM days
    UNION ALL
    SELECT client_ip, start, length + 1 FROM runs JOIN days USING (client_ip) WHERE day = start + length
), longest AS (
    SELECT client_ip, max(length)::BIGINT AS longest_streak, first(start ORDER BY length DESC, start) AS streak_start
    FROM runs
    GROUP BY ALL
)
SELECT client_ip, count(DISTINCT window_start::DATE) AS alert_days,
    min(window_start)::DATE AS first_day, max(window_start)::DATE AS last_day,
    longest_streak, streak_start, count(DISTINCT attack_type) AS type_count
FROM threat_alerts JOIN longest USING (client_ip)
GROUP BY client_ip, longest_streak, streak_start
HAVING alert_days > 1
"""

ATTACK_CAMPAIGNS = """
WITH RECURSIVE rare_uses AS (
    SELECT user_agent, client_ip
    FROM raw_api_logs
    WHERE client_ip NOT IN ('', 'unknown') AND user_agent <> ''
    GROUP BY user_agent, client_ip
    QUALIFY count(*) OVER (PARTITION BY user_agent) <= 20
), links AS (
    SELECT DISTINCT a.client_ip, b.client_ip AS other FROM rare_uses a JOIN rare_uses b USING (user_agent)
), reachable AS (
    FROM links
    UNION
    SELECT r.client_ip, l.other FROM reachable r JOIN links l ON r.other = l.client_ip
)
SELECT client_ip, min(other) AS campaign_id, count(*) AS campaign_size,
    client_ip IN (SELECT client_ip FROM threat_alerts) AS is_alerted
FROM reachable
GROUP BY client_ip
HAVING count(*) > 1 AND bool_or(other IN (SELECT client_ip FROM threat_alerts))
"""
