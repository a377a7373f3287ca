"""Per-client baselines and z-scores of one-minute samples against them.

The input comes from ``windows.compute_minute_samples``, so a client has at most 1,440 samples a day at any volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.numbers import (
    stable_stddev,
    is_outlier,
    min_max_scaled,
    or_zero,
    z_score,
)
from reqwatch.functions.rules import BASELINE_ANOMALY, NO_ATTACK
from reqwatch.operators.lookups import broadcast_if_small
from reqwatch.operators.windows import features
from reqwatch.schemas import FEATURE_STEMS, FEATURES, WINDOW_KEY
from reqwatch.settings import DEFAULTS, BaselineSettings

BASELINE_SCHEMA = schemas.struct_of(
    client_ip=schemas.STRING,
    sample_count=schemas.LONG,
    **{
        f"{name}_{statistic}": schemas.DOUBLE
        for statistic in ("mean", "stddev")
        for name in FEATURES
    },
)
SCORED_SAMPLE_SCHEMA = schemas.struct_of(
    window_start=schemas.TIMESTAMP,
    client_ip=schemas.STRING,
    total_requests=schemas.LONG,
    has_baseline=schemas.BOOLEAN,
    **{f"{stem}_z": schemas.DOUBLE for stem in FEATURE_STEMS.values()},
    is_outlier=schemas.BOOLEAN,
)


def explode_features(**builders: Callable[[str], Column]) -> Column:
    """Explode into one row per ``feature``, adding a column for each builder applied to the feature name."""
    structs = (
        F.struct(
            F.lit(name).alias("feature"),
            *(build(name).alias(column) for column, build in builders.items()),
        )
        for name in FEATURES
    )
    return F.inline(F.array(*structs))


def mean_of(feature: str) -> Column:
    return F.col(f"{feature}_mean")


def stddev_of(feature: str) -> Column:
    return F.col(f"{feature}_stddev")


def compute_client_baselines(samples: DataFrame) -> DataFrame:
    """Compute each feature's mean and standard deviation per client, matching ``BASELINE_SCHEMA``."""
    return samples.groupBy("client_ip").agg(
        F.count("*").alias("sample_count"),
        *(F.avg(name).alias(f"{name}_mean") for name in FEATURES),
        *(stable_stddev(name).alias(f"{name}_stddev") for name in FEATURES),
    )


def unpivot_baselines(baselines: DataFrame) -> DataFrame:
    """Unpivot the output of ``compute_client_baselines`` to one row per client and feature."""
    statistics = explode_features(
        sample_count=lambda name: F.col("sample_count"),
        baseline_mean=mean_of,
        baseline_stddev=stddev_of,
    )
    return baselines.select("client_ip", statistics)


def score_samples(
    samples: DataFrame,
    baselines: DataFrame,
    settings: BaselineSettings = DEFAULTS.baseline,
) -> DataFrame:
    """Compute z-scores against stored client baselines, matching ``SCORED_SAMPLE_SCHEMA``. Unknown clients score 0."""
    return _with_z_scores(samples, baselines, settings).select(
        *SCORED_SAMPLE_SCHEMA.names
    )


def with_baseline_verdicts(
    verdicts: DataFrame,
    baselines: DataFrame,
    settings: BaselineSettings = DEFAULTS.baseline,
) -> DataFrame:
    """Add ``max_abs_z`` and ``is_outlier``, and label outliers with no detected attack as baseline anomalies."""
    is_anomaly = (F.col("attack_type") == NO_ATTACK) & F.col("is_outlier")
    scored = _with_z_scores(verdicts, baselines, settings).select(
        *verdicts.columns, "max_abs_z", "is_outlier"
    )
    return scored.withColumn(
        "attack_type",
        F.when(is_anomaly, BASELINE_ANOMALY).otherwise(F.col("attack_type")),
    )


def _with_z_scores(
    metrics: DataFrame, baselines: DataFrame, settings: BaselineSettings
) -> DataFrame:
    """Add z-scores. A micro-batch has few of the clients, so other baselines are pruned at scan time, pre-shuffle."""
    scores = {
        f"{stem}_z": z_score(or_zero(name), mean_of(name), stddev_of(name))
        for name, stem in FEATURE_STEMS.items()
    }
    batch_baselines = baselines.join(
        broadcast_if_small(metrics.select("client_ip").distinct()), "client_ip", "semi"
    )
    return (
        metrics.join(batch_baselines, "client_ip", "left")
        .withColumns({"has_baseline": F.col("sample_count").isNotNull(), **scores})
        .withColumn("max_abs_z", F.greatest(*map(F.abs, scores)))
        .withColumn("is_outlier", is_outlier(F.col("max_abs_z"), settings.z_limit))
    )


def find_trailing_outliers(
    samples: DataFrame, settings: BaselineSettings = DEFAULTS.baseline
) -> DataFrame:
    """Find outlier feature values against a rolling baseline of the client's preceding samples, regardless of age."""
    trailing_window = (
        Window.partitionBy("client_ip")
        .orderBy("window_start")
        .rowsBetween(-settings.trailing_samples, -1)
    )
    with_baselines = samples.withColumns(
        {"sample_count": F.count("*").over(trailing_window)}
        | {f"{name}_mean": F.avg(name).over(trailing_window) for name in FEATURES}
        | {
            f"{name}_stddev": F.stddev_samp(name).over(trailing_window)
            for name in FEATURES
        }
    )
    statistics = explode_features(
        feature_value=F.col,
        baseline_samples=lambda name: F.col("sample_count"),
        baseline_mean=mean_of,
        baseline_stddev=stddev_of,
        z_score=lambda name: z_score(F.col(name), mean_of(name), stddev_of(name)),
    )
    return with_baselines.select(*WINDOW_KEY, statistics).filter(
        is_outlier(F.col("z_score"), settings.z_limit)
    )


def scale_to_unit(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add columns min-max scaled over all rows. ``columns`` maps input names to output names."""
    bounds = (
        F.struct(F.min(name).alias("least"), F.max(name).alias("greatest")).alias(name)
        for name in columns
    )
    scaled = {
        target: min_max_scaled(
            F.col(name), F.col(f"_range.{name}.least"), F.col(f"_range.{name}.greatest")
        )
        for name, target in columns.items()
    }
    return (
        df.withColumn("_range", df.select(F.struct(*bounds)).scalar())
        .withColumns(scaled)
        .drop("_range")
    )


def normalized_features(windows: DataFrame) -> DataFrame:
    """Min-max scale the five features of every window to [0, 1]."""
    names = {name: f"{stem}_norm" for name, stem in FEATURE_STEMS.items()}
    return scale_to_unit(windows.select(*WINDOW_KEY, *features()), names).select(
        *WINDOW_KEY, *names.values()
    )
