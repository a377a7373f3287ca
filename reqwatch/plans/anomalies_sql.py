"""DuckDB SQL equivalents of ``plans.anomalies``. The connection time zone must be UTC."""

from reqwatch.plans.detection_sql import (
    METRIC_COLUMNS,
    WINDOW_METRICS,
    attack_type,
    explode_windows_sql,
)
from reqwatch.plans.messages_sql import VALID_EVENTS
from reqwatch.schemas import FEATURE_STEMS, FEATURES


def feature_samples_sql(events: str) -> str:
    """Build a subquery that aggregates ``events`` to one row per client, minute and feature."""
    values = ", ".join(f"coalesce({name}, 0)" for name in FEATURES)
    return f"""(
        SELECT window_start, client_ip, unnest({FEATURES}) AS feature, unnest([{values}]) AS feature_value
        FROM (
            SELECT date_trunc('minute', event_timestamp) AS window_start, client_ip, {METRIC_COLUMNS}
            FROM {events}
            GROUP BY ALL
        )
    )"""


CLIENT_BASELINES = f"""
SELECT client_ip, feature, count(*) AS sample_count,
    avg(feature_value) AS baseline_mean, coalesce(stddev_samp(feature_value), 0) AS baseline_stddev
FROM {feature_samples_sql("raw_api_logs")}
GROUP BY ALL
"""

CLIPPED_BASELINES = f"""
WITH RECURSIVE remaining AS (
    SELECT client_ip, feature, feature_value, 0 AS passes FROM {feature_samples_sql("raw_api_logs")}
    UNION ALL
    SELECT client_ip, feature, feature_value, passes + 1
    FROM (
        SELECT *, coalesce(round(
            abs(feature_value - avg(feature_value) OVER series) / nullif(stddev_samp(feature_value) OVER series, 0), 6
        ) > 3, false) AS is_outlier
        FROM remaining
        WINDOW series AS (PARTITION BY client_ip, feature)
    )
    QUALIFY NOT is_outlier AND bool_or(is_outlier) OVER (PARTITION BY client_ip, feature)
)
SELECT client_ip, feature, count(*) AS kept_samples, max(count(*)) OVER series - count(*) AS removed_samples,
    passes AS rounds, avg(feature_value) AS baseline_mean, coalesce(stddev_samp(feature_value), 0) AS baseline_stddev
FROM remaining
GROUP BY client_ip, feature, passes
WINDOW series AS (PARTITION BY client_ip, feature)
QUALIFY passes = max(passes) OVER series
"""

ZSCORE_OUTLIERS = f"""
WITH compared AS (
    SELECT *, count(*) OVER earlier AS baseline_samples,
        avg(feature_value) OVER earlier AS baseline_mean,
        list_stddev_samp(list(feature_value) OVER earlier) AS baseline_stddev
    FROM {feature_samples_sql("raw_api_logs")}
    WINDOW earlier AS (PARTITION BY client_ip, feature ORDER BY window_start ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT *, (feature_value - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM compared
WHERE round(abs(z_score), 6) > 3
"""


def _min_max_scale_sql(name: str) -> str:
    value = f"coalesce({name}, 0)::BIGINT"
    value_range = f"max({value}) OVER () - min({value}) OVER ()"
    return f"coalesce(({value} - min({value}) OVER ()) / nullif({value_range}, 0), 0) AS {FEATURE_STEMS[name]}_norm"


NORMALIZED_FEATURES = f"SELECT window_start, client_ip, {', '.join(map(_min_max_scale_sql, FEATURES))} FROM ({WINDOW_METRICS})"


def _normal_features_sql(events: str) -> str:
    """Build a subquery with one row per feature for each window of ``events`` that triggers no rule."""
    values = ", ".join(f"coalesce({name}, 0)" for name in FEATURES)
    return f"""(
        SELECT date_trunc('hour', window_start) AS hour_start, unnest({FEATURES}) AS feature, unnest([{values}]) AS v
        FROM (SELECT window_start, client_ip, {METRIC_COLUMNS} FROM {explode_windows_sql(events)} GROUP BY ALL)
        WHERE {attack_type()} = 'NONE'
    )"""


FEATURE_DRIFT = f"""
WITH recent AS (
    SELECT hour_start, feature, v, count(*) AS r, 0 AS t FROM {_normal_features_sql(f"({VALID_EVENTS})")} GROUP BY ALL
), training AS (
    SELECT feature, v, 0 AS r, count(*) AS t FROM {_normal_features_sql("raw_api_logs")} GROUP BY ALL
), pooled AS (
    FROM recent UNION ALL BY NAME FROM training JOIN (SELECT DISTINCT hour_start, feature FROM recent) USING (feature)
), compared AS (
    SELECT *, sum(r) OVER up_to / sum(r) OVER whole - sum(t) OVER up_to / nullif(sum(t) OVER whole, 0) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY hour_start, feature), up_to AS (PARTITION BY hour_start, feature ORDER BY v)
)
SELECT hour_start, feature, sum(t)::BIGINT AS training_count, sum(r)::BIGINT AS recent_count,
    sum(v::DOUBLE * t) / nullif(sum(t), 0) AS training_mean, sum(v::DOUBLE * r) / sum(r) AS recent_mean,
    max(abs(gap)) AS drift
FROM compared
GROUP BY ALL
"""
