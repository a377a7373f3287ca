"""DuckDB SQL equivalents of ``plans.hunting``. The connection time zone must be UTC."""

from reqwatch.plans.detection_sql import (
    WINDOW_METRICS,
    classify_windows_sql,
    explode_windows_sql,
)

ROUTED_REQUESTS = """(
    SELECT r.*, split_part(r.endpoint, '?', 1) AS path, e.endpoint IS NOT NULL AS is_served,
        coalesce(e.endpoint, 'OTHER') AS route, is_sensitive
    FROM raw_api_logs r LEFT JOIN api_endpoints e ON e.endpoint = split_part(r.endpoint, '?', 1)
)"""

SENSITIVE_ROUTE_ABUSE = f"""
SELECT window_start, client_ip, route,
    count(*) AS total_requests, trunc(avg(response_time_ms))::INT AS avg_response_time
FROM {explode_windows_sql(ROUTED_REQUESTS)}
WHERE is_sensitive
GROUP BY ALL
HAVING total_requests > 50 AND avg_response_time > 1000
"""

SUBNET_ATTACKS = f"""
WITH networks AS (
    SELECT window_start, octets[1] || '.' || octets[2] || '.0.0/16' AS subnet, count(*) AS client_count,
        sum(total_requests)::BIGINT AS total_requests, sum(failed_logins)::BIGINT AS failed_logins
    FROM (SELECT *, string_split(client_ip, '.') AS octets FROM {classify_windows_sql(WINDOW_METRICS)})
    WHERE attack_type = 'NONE' AND len(octets) = 4 AND list_has_all(range(256)::VARCHAR[], octets)
    GROUP BY ALL
)
SELECT *, if(total_requests > 100, 'DDoS_ATTACK', 'BRUTE_FORCE') AS attack_type
FROM networks
WHERE total_requests > 100 OR failed_logins > 10
"""

SLOW_BRUTE_FORCE = """
WITH counted AS (
    SELECT client_ip, event_timestamp::DATE AS attack_day,
        count(*) OVER (in_time RANGE 3599999999 PRECEDING) AS in_hour,
        count(*) OVER (in_time RANGE 59999999 PRECEDING) AS in_minute
    FROM raw_api_logs
    WHERE status_code = 401
    WINDOW in_time AS (PARTITION BY client_ip ORDER BY epoch_us(event_timestamp))
)
SELECT client_ip, attack_day, count(*) AS failed_logins, max(in_hour) AS peak_hour, max(in_minute) AS peak_minute
FROM counted
GROUP BY ALL
HAVING peak_hour > 10 AND peak_minute <= 10
"""

SLOW_EXFILTRATION = f"""
WITH transfers AS (
    SELECT *, event_timestamp::DATE AS attack_day FROM raw_api_logs WHERE bytes_sent IS NOT NULL
), days AS (
    SELECT client_ip, attack_day, count(*) AS request_count, sum(bytes_sent)::BIGINT AS total_bytes
    FROM transfers
    GROUP BY ALL
), windows AS (
    SELECT client_ip, attack_day, window_start, sum(bytes_sent) AS bytes FROM {explode_windows_sql("transfers")} GROUP BY ALL
)
SELECT days.*, max(bytes)::BIGINT AS peak_window_bytes
FROM days JOIN windows USING (client_ip, attack_day)
WHERE total_bytes > 10485760
GROUP BY ALL
HAVING peak_window_bytes <= 10485760
"""

LOGIN_BREAKTHROUGHS = """
WITH successes AS (
    SELECT *, lag(success_time) OVER (PARTITION BY client_ip, endpoint ORDER BY success_time) AS previous
    FROM (
        SELECT DISTINCT client_ip, endpoint, event_timestamp AS success_time
        FROM raw_api_logs
        WHERE status_code BETWEEN 200 AND 299
    )
)
SELECT client_ip, endpoint, success_time, count(*) AS failed_logins, min(event_timestamp) AS first_failure
FROM successes JOIN raw_api_logs USING (client_ip, endpoint)
WHERE status_code = 401 AND event_timestamp < success_time AND event_timestamp >= success_time - INTERVAL 10 MINUTE
    AND (previous IS NULL OR event_timestamp > previous)
GROUP BY ALL
HAVING failed_logins > 10
"""

ENDPOINT_SCANNERS = f"""
SELECT client_ip, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS request_count,
    count(*) FILTER (NOT is_served) AS unknown_requests, count(DISTINCT path) FILTER (NOT is_served) AS unknown_paths
FROM {ROUTED_REQUESTS}
GROUP BY ALL
HAVING unknown_paths > 20 AND unknown_requests > request_count / 2
"""

ENDPOINT_ERROR_SPIKES = f"""
WITH per_client AS (
    SELECT window_start, endpoint, client_ip, count(*) AS requests, count(*) FILTER (status_code >= 500) AS errors
    FROM {explode_windows_sql("raw_api_logs")}
    GROUP BY ALL
)
SELECT window_start, endpoint, sum(requests)::BIGINT AS total_requests, sum(errors)::BIGINT AS error_5xx_count,
    sum(errors) / sum(requests) AS error_rate,
    count(*) FILTER (errors > 0) AS failing_clients, max(errors) AS top_client_errors
FROM per_client
GROUP BY ALL
HAVING total_requests > 10 AND error_rate > 0.20
"""

SEQUENCE_SURPRISE = f"""
WITH transitions AS (
    SELECT client_ip, event_timestamp, route, lag(route) OVER in_order AS previous
    FROM {ROUTED_REQUESTS}
    WINDOW in_order AS (PARTITION BY client_ip ORDER BY event_timestamp, route)
    QUALIFY event_timestamp <= lag(event_timestamp) OVER in_order + INTERVAL 30 MINUTE
), scored AS (
    SELECT *, -ln(count(*) OVER (PARTITION BY previous, route) / count(*) OVER (PARTITION BY previous)) AS surprise
    FROM transitions
)
SELECT client_ip, event_timestamp::DATE AS request_day,
    count(*) AS transition_count, avg(surprise) AS mean_surprise, max(surprise) AS max_surprise
FROM scored
GROUP BY ALL
"""
