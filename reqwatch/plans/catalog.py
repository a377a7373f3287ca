"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reqwatch.plans import (
    anomalies,
    detection,
    forensics,
    hunting,
    investigation,
    messages,
    streams,
    warehouse,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        streams,
        messages,
        detection,
        anomalies,
        forensics,
        investigation,
        hunting,
        warehouse,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
