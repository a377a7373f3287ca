"""Streaming scoring jobs that use isolation forests and client baselines trained on historical data."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import HOUR, MINUTE
from reqwatch.functions.rules import NO_ATTACK
from reqwatch.jobs.models import BaselineStore, ForestStore
from reqwatch.operators.baselines import (
    SCORED_SAMPLE_SCHEMA,
    score_samples,
    with_baseline_verdicts,
)
from reqwatch.operators.detection import filter_normal_windows
from reqwatch.operators.forest import NODE, build_forest_score, with_verdicts
from reqwatch.operators.parsing import parse_valid_events
from reqwatch.operators.windows import compute_minute_samples, window_metrics
from reqwatch.session import cached
from reqwatch.sources.tables import TableLayout, Table
from reqwatch.sources.warehouse import ALERT_TABLE, ALERT_LAYOUT, with_alert_date
from reqwatch.streaming.detector import build_changed_windows_flow
from reqwatch.streaming.job import DEFAULT_TRIGGER, AlertingJob, Flow, StreamJob

VERDICT = schemas.struct_of(
    schemas.WINDOW_METRICS,
    rule_type=schemas.STRING,
    attack_type=schemas.STRING,
    severity=schemas.STRING,
    anomaly_score=schemas.DOUBLE,
)
VERSIONED_VERDICT = schemas.struct_of(VERDICT, model_version=schemas.LONG)
COMBINED_VERDICT = schemas.struct_of(
    schemas.WINDOW_METRICS,
    rule_type=schemas.STRING,
    anomaly_score=schemas.DOUBLE,
    max_abs_z=schemas.DOUBLE,
    is_outlier=schemas.BOOLEAN,
    attack_type=schemas.STRING,
    severity=schemas.STRING,
)


@dataclass(kw_only=True)
class HybridDetector(AlertingJob):
    """Classifies each client window using the rules and a saved forest model, and publishes alerts.

    On first start, the job snapshots the latest model in ``models``. Restarts reuse that snapshot, so the
    output table never mixes scores from different models.
    """

    models: ForestStore
    period: int = MINUTE

    def __post_init__(self) -> None:
        super().__post_init__()
        self._verdicts = self._update_log("verdicts", VERDICT)

    def flows(self, messages: DataFrame) -> list[Flow]:
        model_table = Table(self.spark, f"{self.folder}/model", TableLayout(NODE))
        model_table.replace(self.models.load(), write_id="first-start")
        windows = window_metrics(parse_valid_events(messages), self.settings.windowing)
        verdicts = with_verdicts(
            windows, build_forest_score(model_table.read()), self.settings
        )
        return [Flow("windows", verdicts, self._store, mode="update")]

    def _store(self, verdicts: DataFrame, write_id: str) -> None:
        self._publish(
            _findings(verdicts),
            write_id,
            partial(self._verdicts.append, verdicts, write_id),
        )

    def result(self) -> DataFrame:
        return self._verdicts.latest()


@dataclass(kw_only=True)
class CombinedDetector(HybridDetector):
    """A ``HybridDetector`` that also alerts on windows that are outliers against the client's baseline.

    The job pins the latest version of ``baselines`` on first start. Alerts are published on every update, and
    are also written once to ``closed_alerts`` when their window closes.
    """

    baselines: BaselineStore

    def __post_init__(self) -> None:
        super().__post_init__()
        self._verdicts = self._update_log("verdicts", COMBINED_VERDICT)
        self.closed_alerts = Table(
            self.spark, f"{self.folder}/{ALERT_TABLE}", ALERT_LAYOUT
        )

    def flows(self, messages: DataFrame) -> list[Flow]:
        baselines = self.baselines.load(
            self._fixed("baselines", self.baselines.latest_version())
        )

        def write_batch(verdicts: DataFrame, write_id: str) -> None:
            with cached(
                with_baseline_verdicts(verdicts, baselines, self.settings.baseline)
            ) as combined_verdicts:
                self._store(combined_verdicts, write_id)

        (hybrid_flow,) = super().flows(messages)
        return [
            replace(
                hybrid_flow,
                store=write_batch,
                emits_on_close=True,
                on_close=self._archive,
            )
        ]

    def _archive(self, after: datetime | None, until: datetime, write_id: str) -> None:
        min_window_start = after and after - timedelta(
            seconds=self.settings.windowing.length
        )
        closed_alerts = _findings(
            self._verdicts.latest(min_window_start, until)
        ).filter(F.col("window_end") <= until)
        newly_closed_alerts = (
            closed_alerts.filter(F.col("window_end") > after)
            if after
            else closed_alerts
        )
        self.closed_alerts.append(with_alert_date(newly_closed_alerts), write_id)


@dataclass(kw_only=True)
class SelfTrainingDetector(AlertingJob):
    """A hybrid detector that adapts to traffic drift by periodically retraining its forest model.

    Scoring runs after the stateful aggregation, so each micro-batch can use the latest model in ``models`` and
    window state is independent of the model. Every ``refresh_seconds`` of event time, the job retrains on the
    normal windows that closed in that interval. The new model version is the interval end in epoch seconds.
    Training runs in a background thread while micro-batches continue to use the previous model.
    """

    models: ForestStore
    refresh_seconds: int = 6 * HOUR
    period: int = MINUTE

    def __post_init__(self) -> None:
        super().__post_init__()
        self._verdicts = self._update_log("verdicts", VERSIONED_VERDICT)
        self._loaded: dict[int, Column] = {}
        self._trainer = ThreadPoolExecutor(1)
        self._training: Future | None = None
        self._tried_until = 0

    def flows(self, messages: DataFrame) -> list[Flow]:
        return [
            build_changed_windows_flow(
                parse_valid_events(messages), self.settings, self._store
            )
        ]

    def run(self, *sources: DataFrame, trigger: str = DEFAULT_TRIGGER) -> None:
        super().run(*sources, trigger=trigger)
        self.await_training()

    def await_training(self) -> None:
        """Wait for the most recent training run to finish, re-raising its exception if it failed."""
        if self._training:
            self._training.result()

    def _store(self, windows: DataFrame, write_id: str) -> None:
        version = self.models.latest_version()
        if version not in self._loaded:
            self._loaded = {version: build_forest_score(self.models.load(version))}
        scored_windows = with_verdicts(windows, self._loaded[version], self.settings)
        with cached(
            scored_windows.withColumn("model_version", F.lit(version).cast("long"))
        ) as verdicts:
            self._publish(
                _findings(verdicts),
                write_id,
                partial(self._verdicts.append, verdicts, write_id),
            )

        (max_window_start,) = windows.select(
            F.unix_seconds(F.max("window_start"))
        ).first()
        cutoff = (
            (max_window_start - self.settings.windowing.lateness)
            // self.refresh_seconds
            * self.refresh_seconds
        )
        if self._training is None or self._training.done():
            self.await_training()
            if cutoff > max(version, self._tried_until):
                self._training, self._tried_until = (
                    self._trainer.submit(self._retrain, cutoff),
                    cutoff,
                )

    def _retrain(self, cutoff: int) -> None:
        """Retrain on the interval ending at ``cutoff``, unless it has fewer normal windows than the sample size."""
        start, end = (
            datetime.fromtimestamp(seconds, UTC)
            for seconds in (cutoff - self.refresh_seconds, cutoff)
        )
        recent_windows = self._verdicts.latest(start, end).select(
            *schemas.WINDOW_METRICS.names
        )
        closed_windows = recent_windows.filter(
            (F.col("window_start") >= start) & (F.col("window_end") <= end)
        )
        with cached(
            filter_normal_windows(closed_windows, self.settings.rules)
        ) as normal_windows:
            if normal_windows.count() >= self.settings.forest.sample_size:
                self.models.train(normal_windows, self.settings, version=cutoff)

    def result(self) -> DataFrame:
        return self._verdicts.latest()


def _findings(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("attack_type") != NO_ATTACK)


@dataclass(kw_only=True)
class BaselineScorer(StreamJob):
    """Scores each client's per-minute samples against static ``baselines``, which the job never updates."""

    baselines: DataFrame
    period: int = MINUTE

    def __post_init__(self) -> None:
        self._scores = self._update_log("scores", SCORED_SAMPLE_SCHEMA)

    def flows(self, messages: DataFrame) -> list[Flow]:
        samples = compute_minute_samples(
            parse_valid_events(messages), self.settings.windowing.lateness
        )
        return [Flow("minutes", samples, self._store, mode="update")]

    def _store(self, samples: DataFrame, write_id: str) -> None:
        self._scores.append(
            score_samples(samples, self.baselines, self.settings.baseline), write_id
        )

    def result(self) -> DataFrame:
        return self._scores.latest().drop("total_requests")
