"""Shared CLI option definitions. A command's options are derived from its function's parameter names."""

from __future__ import annotations

import inspect
from argparse import ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from pathlib import Path

from reqwatch.plans.catalog import PLANS
from reqwatch.settings import DEFAULTS, InvalidSettings, Settings, parse_settings
from reqwatch.sources.warehouse import DATABASE
from reqwatch.streaming.guard import MAX_SKEW_SECONDS
from reqwatch.streaming.job import AVAILABLE_NOW, DEFAULT_TRIGGER


class UsageError(ValueError):
    """Raised when options parse successfully but are invalid for the command."""


def key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


def _settings_file(path: str) -> Settings:
    try:
        return parse_settings(Path(path).read_text(encoding="utf-8"))
    except (OSError, InvalidSettings) as exc:
        raise ArgumentTypeError(str(exc)) from exc


def _date(text: str) -> date:
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


_TOPIC_HELP = "kafka://host:port/topic, or a folder"
_DATE_OPTION = {"type": _date, "metavar": "YYYY-MM-DD|today"}

_POSITIONAL = {
    "name": {
        "choices": PLANS,
        "metavar": "NAME",
        "help": "one of the queries listed below",
    },
    "statement": {"help": "one Spark SQL statement"},
}
_OPTIONS = {
    "source": {"required": True, "help": f"the topic to read: {_TOPIC_HELP}"},
    "alert_source": {
        "required": True,
        "help": f"the alert topic to read: {_TOPIC_HELP}",
    },
    "topic": {"required": True, "help": f"the topic to write: {_TOPIC_HELP}"},
    "alert_topic": {
        "help": f"where alerts go: {_TOPIC_HELP} (default: below the job's folder)"
    },
    "dead_letter_topic": {
        "help": f"where unusable messages go: {_TOPIC_HELP} (default: below the job's folder)"
    },
    "folder": {
        "required": True,
        "help": "shared folder for the job's progress and tables; the same one resumes",
    },
    "trigger": {
        "default": DEFAULT_TRIGGER,
        "help": f"an interval, or {AVAILABLE_NOW} (default: %(default)s)",
    },
    "warehouse": {"required": True, "help": "root folder of the warehouse"},
    "database": {
        "default": DATABASE,
        "help": "the database that names its tables (default: %(default)s)",
    },
    "data": {
        "required": True,
        "help": "a folder of <table>.parquet inputs, or the root of a warehouse",
    },
    "models": {"required": True, "help": "folder of the saved forests"},
    "baselines": {"required": True, "help": "folder of the saved client baselines"},
    "settings": {
        "type": _settings_file,
        "default": DEFAULTS,
        "metavar": "FILE",
        "help": "a JSON settings document",
    },
    "first_day": {
        **_DATE_OPTION,
        "help": "first date of the range (default: the earliest)",
    },
    "last_day": {
        **_DATE_OPTION,
        "help": "last date of the range (default: the latest)",
    },
    "day": {
        **_DATE_OPTION,
        "help": "the date of a one-day report (default: the latest)",
    },
    "first_kept": {
        **_DATE_OPTION,
        "required": True,
        "help": "the first date that stays in the archive",
    },
    "heartbeats": {
        "action": "store_true",
        "help": "tell the alert topic at every trigger how far the detector is",
    },
    "salts": {
        "type": int,
        "help": "how many tasks share one client's minute (default: by the number of cores)",
    },
    "max_skew": {
        "type": int,
        "default": MAX_SKEW_SECONDS,
        "metavar": "SECONDS",
        "help": "how far an event's time may lie after its arrival (default: %(default)s)",
    },
    "output": {"required": True, "help": "the folder to write"},
    "save": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new Parquet folder instead of printing",
    },
    "rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to print (default: %(default)s)",
    },
}


@dataclass(frozen=True)
class Command:
    """A subcommand backed by a function ``(spark, **options)``, whose name and docstring supply its name and help."""

    action: Callable[..., None]
    epilog: str | None = None

    def add_to(self, subparsers) -> None:
        description = inspect.getdoc(self.action)
        parser = subparsers.add_parser(
            self.action.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            epilog=self.epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        parser.set_defaults(action=self.action)
        for name in list(inspect.signature(self.action).parameters)[1:]:
            if name in _POSITIONAL:
                parser.add_argument(name, **_POSITIONAL[name])
            else:
                parser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
