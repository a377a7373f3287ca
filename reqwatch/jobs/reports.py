"""Generate and save the six standard reports in a single run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch.functions.numbers import or_zero
from reqwatch.operators import forensics
from reqwatch.session import run_concurrently
from reqwatch.sources.tables import TableLayout, Table
from reqwatch.sources.warehouse import Warehouse

# Metric column to sum for each report in the run summary.
REPORT_METRICS = {
    "top_attackers": "total_volume",
    "brute_force_detail": "failed_logins",
    "hourly_attack_distribution": "incident_count",
    "targeted_endpoints": "total_hits",
    "daily_severity_report": "impacted_requests",
    "geo_threat_matrix": "unique_attackers",
}


def save_reports(warehouse: Warehouse, output_dir: str) -> dict[str, Table]:
    """Write each report to a Parquet directory named after it, overwriting the previous run's output.

    Reading a report's files in filename order preserves its sort order.
    """
    alerts = warehouse.alerts.read()
    logs = warehouse.logs.read()
    reports = {
        "top_attackers": forensics.top_attackers(alerts),
        "brute_force_detail": forensics.brute_force_detail(alerts),
        "hourly_attack_distribution": forensics.count_alerts_by_hour(alerts),
        "targeted_endpoints": forensics.targeted_endpoints(alerts, logs),
        "daily_severity_report": forensics.summarize_daily_severity(alerts),
        "geo_threat_matrix": forensics.geo_threat_matrix(alerts, logs),
    }
    tables = {
        name: Table(
            warehouse.spark,
            f"{output_dir}/{name}",
            TableLayout(report.schema, keeps_order=True),
        )
        for name, report in reports.items()
    }
    run_concurrently(
        warehouse.spark,
        [partial(tables[name].replace, report) for name, report in reports.items()],
    )
    return tables


def report_totals(tables: Mapping[str, Table]) -> DataFrame:
    """Return one row per saved report with its row count and the sum of its metric column."""
    totals = (
        table.read().agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            or_zero(F.sum(REPORT_METRICS[name])).alias("measure_total"),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, totals)
