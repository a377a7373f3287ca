"""DuckDB SQL equivalents of ``plans.messages``. The connection time zone must be UTC."""

from reqwatch.plans.detection_sql import classify_windows_sql, explode_windows_sql

EVENT_COLUMNS = """request_id, client_ip, endpoint, http_method, status_code, response_time_ms, bytes_sent,
    user_agent, country, event_timestamp"""

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?"
)


def _integer_field_sql(name: str, sql_type: str) -> str:
    return f"""if(json_type(object, '$.{name}') IN ('BIGINT', 'UBIGINT'),
        try_cast(object ->> '{name}' AS {sql_type}), NULL) AS {name}"""


def parse_payloads_sql(source_query: str) -> str:
    """Build a subquery that parses ``raw_payload`` and adds the event fields and a rejection ``reason``.

    DuckDB uses the first value of a duplicate JSON key. The object is assumed to end at the last closing brace.
    """
    return f"""(
        WITH objects AS (
            SELECT *, regexp_extract(raw_payload, '(?s)^\\s*\\{{.*\\}}') AS braced,
                if(json_valid(braced), braced, NULL) AS object
            FROM ({source_query})
        )
        SELECT *,
            object ->> 'request_id' AS request_id,
            object ->> 'client_ip' AS client_ip,
            object ->> 'endpoint' AS endpoint,
            object ->> 'http_method' AS http_method,
            {_integer_field_sql("status_code", "INT")},
            {_integer_field_sql("response_time_ms", "INT")},
            {_integer_field_sql("bytes_sent", "BIGINT")},
            object ->> 'user_agent' AS user_agent,
            object ->> 'country' AS country,
            if(regexp_full_match(object ->> 'timestamp', '{_ISO_TIMESTAMP_PATTERN}'),
                try_cast(object ->> 'timestamp' AS TIMESTAMPTZ), NULL) AS event_timestamp,
            CASE
                WHEN coalesce(raw_payload, '') = '' THEN 'EMPTY_PAYLOAD'
                WHEN object IS NULL THEN 'MALFORMED_JSON'
                WHEN client_ip IS NULL THEN 'MISSING_CLIENT_IP'
                WHEN endpoint IS NULL THEN 'MISSING_ENDPOINT'
                WHEN event_timestamp IS NULL THEN 'BAD_TIMESTAMP'
            END AS reason
        FROM objects
    )"""


PARSED_MESSAGES = parse_payloads_sql(
    "SELECT *, decode(payload) AS raw_payload FROM log_messages"
)

VALID_EVENTS = f"""
SELECT message_id, topic_partition, arrived_at, message_key, {EVENT_COLUMNS} FROM {PARSED_MESSAGES} WHERE reason IS NULL
"""

PARSED_LOG_EVENTS = f"SELECT message_id, {EVENT_COLUMNS}, reason IS NULL AS is_valid FROM {PARSED_MESSAGES}"

INGEST_QUALITY = f"""
SELECT date_trunc('hour', arrived_at) AS arrival_hour, coalesce(reason, 'VALID') AS outcome,
    count(*) AS message_count,
    count(*) / sum(count(*)) OVER (PARTITION BY arrival_hour) AS hour_share,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (reason IS NULL AND (status_code IS NULL OR response_time_ms IS NULL OR bytes_sent IS NULL))
        AS incomplete_count
FROM {PARSED_MESSAGES}
GROUP BY arrival_hour, outcome
"""

LATE_EVENTS_PER_ALLOWANCE = f"""
WITH delays AS MATERIALIZED (
    SELECT client_ip,
        max(epoch_us(event_timestamp)) OVER (ORDER BY arrived_at, message_id) - epoch_us(event_timestamp) AS delay
    FROM ({VALID_EVENTS})
)
SELECT allowance_seconds, (SELECT count(*) FROM delays) AS valid_events,
    count(delay) AS late_events, count(DISTINCT client_ip) AS late_clients
FROM (SELECT unnest([0, 10, 60, 600, 3600]) AS allowance_seconds)
LEFT JOIN delays ON delay > allowance_seconds * 1000000::BIGINT
GROUP BY allowance_seconds
"""

PARTITION_AUDIT = f"""
WITH per_key AS (
    SELECT topic_partition, message_key, count(*) AS messages, count(*) OVER (PARTITION BY message_key) AS partitions
    FROM log_messages
    GROUP BY topic_partition, message_key
), steps_back AS (
    SELECT topic_partition
    FROM ({VALID_EVENTS})
    WHERE message_key IS NOT NULL
    QUALIFY event_timestamp
        < lag(event_timestamp) OVER (PARTITION BY topic_partition, message_key ORDER BY arrived_at, message_id)
)
SELECT topic_partition,
    sum(messages)::BIGINT AS message_count,
    coalesce(sum(messages) FILTER (message_key IS NULL), 0)::BIGINT AS keyless_count,
    count(message_key) AS key_count,
    count(message_key) FILTER (partitions > 1) AS split_keys,
    coalesce(max(messages) FILTER (message_key IS NOT NULL), 0) AS top_key_messages,
    (SELECT count(*) FROM steps_back s WHERE s.topic_partition = per_key.topic_partition) AS out_of_order
FROM per_key
GROUP BY topic_partition
"""

_TOTALS_BY_BATCH = f"""
WITH events AS MATERIALIZED (
    SELECT *, time_bucket(INTERVAL 10 SECOND, arrived_at) AS batch_start FROM ({VALID_EVENTS})
), cutoffs AS (
    SELECT batch_start,
        max(max(event_timestamp)) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 MINUTE AS cutoff
    FROM events
    GROUP BY batch_start
)
SELECT DISTINCT batch_start, window_start, client_ip,
    count(*) OVER so_far AS total_requests,
    count(*) FILTER (status_code = 401) OVER so_far AS failed_logins,
    count(*) FILTER (status_code >= 500) OVER so_far AS error_5xx_count,
    trunc(avg(response_time_ms) OVER so_far)::INT AS avg_response_time,
    (sum(bytes_sent) OVER so_far)::BIGINT AS total_bytes
FROM {explode_windows_sql("events")} JOIN cutoffs USING (batch_start)
WHERE cutoff IS NULL OR window_end > cutoff
WINDOW so_far AS (PARTITION BY window_start, client_ip ORDER BY batch_start)
"""

ALERT_UPDATES = f"SELECT * EXCLUDE (anomaly_score) FROM {classify_windows_sql(_TOTALS_BY_BATCH)} WHERE attack_type <> 'NONE'"
