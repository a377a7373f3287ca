"""Analysis commands: predefined queries, ad hoc SQL and standard reports."""

from __future__ import annotations

import inspect
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reqwatch.cli.options import Command, UsageError
from reqwatch.jobs.reports import report_totals, save_reports
from reqwatch.plans.catalog import PLANS
from reqwatch.settings import DEFAULTS, Settings
from reqwatch.sources.warehouse import Warehouse


def query(
    spark: SparkSession,
    name: str,
    data: str,
    settings: Settings,
    day: date | None,
    save: str | None,
    rows: int,
) -> None:
    """Run a predefined query without modifying its input."""
    options = {"settings": None if settings is DEFAULTS else settings, "day": day}
    overrides = {
        option: value for option, value in options.items() if value is not None
    }
    if unsupported := sorted(
        overrides.keys() - inspect.signature(PLANS[name]).parameters.keys()
    ):
        raise UsageError(f"{name} does not depend on --{unsupported[0]}")
    _write_or_show(PLANS[name](spark, data, **overrides), save, rows)


def sql(
    spark: SparkSession,
    statement: str,
    warehouse: str,
    database: str,
    save: str | None,
    rows: int,
) -> None:
    """Run SQL over raw_api_logs, threat_alerts and dead_letter_events."""
    Warehouse(spark, warehouse).declare(database)
    spark.catalog.setCurrentDatabase(database)
    _write_or_show(spark.sql(statement), save, rows)


def reports(spark: SparkSession, warehouse: str, output: str) -> None:
    """Write the six standard reports, overwriting the previous run's output."""
    report_totals(save_reports(Warehouse(spark, warehouse), output)).show(
        truncate=False
    )


def _write_or_show(df: DataFrame, save: str | None, rows: int) -> None:
    if save:
        df.write.parquet(save)
    else:
        df.show(rows, truncate=False)


_QUERY_HELP = "\n".join(
    f"  {name:<30}{inspect.getdoc(plan).splitlines()[0]}"
    for name, plan in PLANS.items()
)

COMMANDS = [Command(query, f"queries:\n{_QUERY_HELP}"), Command(sql), Command(reports)]
