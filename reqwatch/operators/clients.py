"""Client profiles, repeat offenders and campaign detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqwatch.functions.clock import utc_date
from reqwatch.functions.numbers import or_zero, saturating_sum
from reqwatch.functions.requests import is_failed_login
from reqwatch.operators.components import connected_components
from reqwatch.sources.scratch import materialize

# Values that gateways log when the client IP is unknown.
PLACEHOLDER_ADDRESSES = ("", "unknown")


def build_client_profiles(logs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build one lookup record for each client IP that has requests or alerts."""
    alert_history = (
        alerts.select("client_ip", "window_start")
        .distinct()
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("alert_windows"),
            F.max("window_start").alias("last_alert"),
        )
    )
    count_columns = [
        "request_count",
        "failed_logins",
        "total_bytes",
        "endpoint_count",
        "alert_windows",
    ]
    profiles = _build_traffic_profiles(logs).join(alert_history, "client_ip", "full")
    return profiles.withColumns({name: or_zero(name) for name in count_columns})


def _build_traffic_profiles(logs: DataFrame) -> DataFrame:
    """Count each client's endpoints, countries and user agents in one scan; totals use the endpoint grouping set."""
    dimensions = ["endpoint", "country", "user_agent"]
    is_endpoint_group = F.grouping("endpoint") == 0
    dimension_stats = logs.groupingSets(
        [("client_ip", dim) for dim in dimensions], "client_ip", *dimensions
    ).agg(
        F.count("*").alias("uses"),
        F.when(is_endpoint_group, F.count("*")).alias("requests"),
        F.when(is_endpoint_group, F.count_if(is_failed_login())).alias("failures"),
        F.when(is_endpoint_group, saturating_sum("bytes_sent")).alias("bytes"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )

    def most_frequent(dim: str) -> Column:
        return F.min(F.when(F.col(dim).isNotNull(), F.struct(-F.col("uses"), dim)))[dim]

    return dimension_stats.groupBy("client_ip").agg(
        F.sum("requests").alias("request_count"),
        F.sum("failures").alias("failed_logins"),
        saturating_sum("bytes").alias("total_bytes"),
        F.count("endpoint").alias("endpoint_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        most_frequent("country").alias("main_country"),
        most_frequent("user_agent").alias("main_user_agent"),
    )


def find_repeat_offenders(alerts: DataFrame) -> DataFrame:
    """Return client IPs with alerts on multiple days, along with their longest streak of consecutive days."""
    daily_alerts = alerts.groupBy(
        "client_ip", utc_date("window_start").alias("day")
    ).agg(F.sort_array(F.collect_set("attack_type")).alias("types"))
    all_types = F.sort_array(F.array_distinct(F.flatten(F.collect_set("types"))))
    # Gaps and islands: date minus row number is constant within a streak of consecutive days.
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("client_ip").orderBy("day")
    )
    streaks = (
        daily_alerts.withColumn("run", streak_id)
        .groupBy("client_ip", "run")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
            all_types.alias("types"),
        )
    )
    offenders = streaks.groupBy("client_ip").agg(
        F.sum("days").alias("alert_days"),
        F.min("start").alias("first_day"),
        F.max("end").alias("last_day"),
        F.max("days").alias("longest_streak"),
        F.min(F.struct(-F.col("days"), "start"))["start"].alias("streak_start"),
        F.size(all_types).cast("long").alias("type_count"),
    )
    return offenders.filter(F.col("alert_days") > 1)


def detect_campaigns(
    logs: DataFrame, alerts: DataFrame, max_clients: int = 20
) -> DataFrame:
    """Return the members of each group of client IPs that is connected by rare user agents and has an alert.

    A user agent is rare if at most ``max_clients`` IPs use it. The campaign ID is the group's smallest IP.
    """
    alerted = alerts.select("client_ip", F.lit(True).alias("is_alerted")).distinct()
    components = connected_components(
        _build_rare_agent_edges(logs, max_clients)
    ).withColumnRenamed("node", "client_ip")
    members = materialize(
        components.join(alerted, "client_ip", "left").fillna({"is_alerted": False}),
        "members",
    )
    component_stats = members.groupBy("component").agg(
        F.min("client_ip").alias("campaign_id"),
        F.count("*").alias("campaign_size"),
        F.bool_or("is_alerted").alias("has_alert"),
    )
    return members.join(component_stats.filter("has_alert"), "component").select(
        "client_ip", "campaign_id", "campaign_size", "is_alerted"
    )


def _build_rare_agent_edges(logs: DataFrame, max_clients: int) -> DataFrame:
    """Build edges from the smallest client IP of each rare user agent to its other client IPs.

    ``max_clients + 1`` rows are enough to identify a common user agent. Spark applies that limit before the
    shuffle, so the millions of clients of a popular browser never end up in a single task.
    """
    has_ip_and_agent = ~F.col("client_ip").isin(*PLACEHOLDER_ADDRESSES) & (
        F.col("user_agent") != ""
    )
    agent_window = Window.partitionBy("user_agent")
    return (
        logs.filter(has_ip_and_agent)
        .select("user_agent", "client_ip")
        .distinct()
        .withColumn("position", F.row_number().over(agent_window.orderBy("client_ip")))
        .filter(F.col("position") <= max_clients + 1)
        .withColumns(
            {
                "users": F.count("*").over(agent_window),
                "a": F.min("client_ip").over(agent_window),
            }
        )
        .filter((F.col("users") <= max_clients) & (F.col("position") > 1))
        .select("a", F.col("client_ip").alias("b"))
    )
