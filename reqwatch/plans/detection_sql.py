"""DuckDB SQL equivalents of ``plans.detection``. The connection time zone must be UTC."""

METRIC_COLUMNS = """
    count(*) AS total_requests,
    count(*) FILTER (status_code = 401) AS failed_logins,
    count(*) FILTER (status_code >= 500) AS error_5xx_count,
    trunc(avg(response_time_ms))::INT AS avg_response_time,
    sum(bytes_sent)::BIGINT AS total_bytes
"""


def explode_windows_sql(events: str) -> str:
    """Build a subquery that explodes each row of ``events`` into its six sliding windows."""
    return f"""(
        SELECT *, window_start + INTERVAL 60 SECOND AS window_end
        FROM (
            SELECT *, time_bucket(INTERVAL 10 SECOND, event_timestamp) - to_seconds(unnest(range(0, 60, 10)))
                AS window_start
            FROM {events}
        )
    )"""


def attack_type(
    max_requests="100",
    max_failed_logins="10",
    max_abuse_requests="50",
    max_error_rate="0.20",
    max_payload_bytes="10485760",
) -> str:
    return f"""CASE
        WHEN total_requests > {max_requests} THEN 'DDoS_ATTACK'
        WHEN failed_logins > {max_failed_logins} THEN 'BRUTE_FORCE'
        WHEN total_requests > {max_abuse_requests} AND avg_response_time > 1000 THEN 'ENDPOINT_ABUSE'
        WHEN total_requests > 10 AND error_5xx_count / total_requests > {max_error_rate} THEN 'HTTP_5XX_SPIKE'
        WHEN total_bytes > {max_payload_bytes} THEN 'PAYLOAD_EXFILTRATION'
        ELSE 'NONE'
    END"""


def classify_windows_sql(metrics_query: str) -> str:
    """Build a subquery that adds attack type, severity and anomaly score to ``metrics_query``."""
    return f"""(
        SELECT *,
            {attack_type()} AS attack_type,
            CASE
                WHEN attack_type = 'DDoS_ATTACK' THEN 'CRITICAL'
                WHEN attack_type IN ('BRUTE_FORCE', 'PAYLOAD_EXFILTRATION') THEN 'HIGH'
                WHEN attack_type = 'NONE' THEN 'LOW'
                ELSE 'MEDIUM'
            END AS severity,
            if(attack_type = 'NONE', 0.05, 0.95)::DOUBLE AS anomaly_score
        FROM ({metrics_query})
    )"""


WINDOW_METRICS = f"""
SELECT window_start, window_end, client_ip, {METRIC_COLUMNS} FROM {explode_windows_sql("raw_api_logs")} GROUP BY ALL
"""

CLASSIFIED_WINDOWS = f"""
SELECT window_start, window_end, client_ip,
    total_requests > 100 AS is_ddos,
    failed_logins > 10 AS is_brute_force,
    coalesce(total_requests > 50 AND avg_response_time > 1000, false) AS is_endpoint_abuse,
    total_requests > 10 AND error_5xx_count / total_requests > 0.20 AS is_error_spike,
    coalesce(total_bytes > 10485760, false) AS is_large_payload,
    attack_type, severity, anomaly_score
FROM {classify_windows_sql(WINDOW_METRICS)}
"""

ALERT_WINDOWS = (
    f"SELECT * FROM {classify_windows_sql(WINDOW_METRICS)} WHERE attack_type <> 'NONE'"
)

LARGE_PAYLOAD_EVENTS = """
SELECT request_id, client_ip, endpoint, event_timestamp, bytes_sent, bytes_sent // 1048576 AS megabytes,
    'PAYLOAD_EXFILTRATION' AS attack_type, 'HIGH' AS severity
FROM raw_api_logs
WHERE bytes_sent > 10485760
"""

RULE_OVERLAP = f"""
SELECT is_ddos, is_brute_force, is_endpoint_abuse, is_error_spike, is_large_payload, attack_type,
    count(*) AS window_count, count(DISTINCT client_ip) AS client_count
FROM ({CLASSIFIED_WINDOWS})
GROUP BY ALL
"""


def _rule_limit_sql(key: str, default: str) -> str:
    json_path = f"'$.rule_thresholds.{key}'"
    return f"""CASE WHEN json_type(document, {json_path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract(document, {json_path})::DOUBLE ELSE {default} END"""


ALERTS_PER_PROFILE = f"""
WITH limits AS (
    SELECT profile_name,
        {_rule_limit_sql("ddos_max_requests_per_min", "100")} AS flood,
        {_rule_limit_sql("brute_force_failed_logins_per_min", "10")} AS logins,
        {_rule_limit_sql("endpoint_abuse_max_hits_per_min", "50")} AS abuse,
        {_rule_limit_sql("http_5xx_error_rate_threshold", "0.20")} AS error_rate,
        {_rule_limit_sql("max_payload_bytes", "10485760")} AS payload
    FROM (SELECT profile_name, if(json_valid(config_json), config_json, NULL) AS document FROM threshold_profiles)
    WHERE json_type(document) = 'OBJECT'
), expected AS (
    SELECT *, unnest(['DDoS_ATTACK', 'BRUTE_FORCE', 'ENDPOINT_ABUSE', 'HTTP_5XX_SPIKE', 'PAYLOAD_EXFILTRATION'])
        AS attack_type
    FROM limits
)
SELECT profile_name, attack_type, count(client_ip) AS alert_count, count(DISTINCT client_ip) AS client_count
FROM expected
LEFT JOIN ({WINDOW_METRICS}) ON attack_type = {attack_type("flood", "logins", "abuse", "error_rate", "payload")}
GROUP BY ALL
"""

DETECTION_COVERAGE = f"""
WITH delays AS (
    SELECT label_id, scenario, min(epoch_us(window_end) - epoch_us(started_at)) / 1e6 AS delay
    FROM attack_labels l
    LEFT JOIN ({ALERT_WINDOWS}) a
        ON a.client_ip = l.client_ip AND window_start < ended_at AND window_end > started_at
    WHERE scenario IS NOT NULL
    GROUP BY ALL
)
SELECT scenario, count(*) AS label_count, count(delay) AS detected_count,
    count(delay) / count(*) AS detected_share, avg(delay) AS mean_delay_seconds
FROM delays
GROUP BY ALL
"""
