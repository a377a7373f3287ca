"""Sigma clipping to exclude past attacks from baselines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.numbers import Z_DECIMALS
from reqwatch.operators.baselines import explode_features
from reqwatch.session import register_module_by_value
from reqwatch.settings import DEFAULTS, BaselineSettings

register_module_by_value(__name__)

_SERIES_KEYS = ["client_ip", "feature"]
_CLIPPED_SCHEMA = schemas.struct_of(
    kept_samples=schemas.LONG,
    removed_samples=schemas.LONG,
    rounds=schemas.INT,
    baseline_mean=schemas.DOUBLE,
    baseline_stddev=schemas.DOUBLE,
)


def compute_clipped_baselines(
    samples: DataFrame, settings: BaselineSettings = DEFAULTS.baseline
) -> DataFrame:
    """Compute baselines per client and feature, removing all outliers in each iteration until none remain.

    Convergence can take dozens of iterations, so Spark aggregates each series to a count per distinct value and
    the iterations run on that histogram within a task.
    """
    z_limit = settings.z_limit

    def clip(histograms: pa.Array) -> pa.Array:
        return _clip_histograms(histograms, z_limit)

    return (
        samples.select("client_ip", explode_features(value=F.col))
        .groupBy(*_SERIES_KEYS, "value")
        .count()
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("value", "count"))).alias("histogram")
        )
        .select(
            *_SERIES_KEYS,
            F.arrow_udf(clip, _CLIPPED_SCHEMA)("histogram").alias("clipped"),
        )
        .select(*_SERIES_KEYS, "clipped.*")
    )


def _clip_histograms(histograms: pa.ListArray, z_limit: float) -> pa.StructArray:
    """Apply vectorised sigma clipping to a batch of sorted histograms, iterating on each until it has no outliers."""
    sizes = histograms.value_lengths().to_numpy().astype(np.int64)
    values, counts = (field.to_numpy() for field in histograms.flatten().flatten())
    values = values.astype(float)
    n_kept, n_removed, n_iter = np.zeros((3, len(sizes)), np.int64)
    mean, stddev = np.zeros((2, len(sizes)))
    active = np.arange(len(sizes))
    while len(active):
        starts = np.cumsum(sizes) - sizes
        n_kept[active] = np.add.reduceat(counts, starts)
        mean[active] = np.add.reduceat(values * counts, starts) / n_kept[active]
        deviations = values - np.repeat(mean[active], sizes)
        has_variance = values[starts] < values[starts + sizes - 1]
        variance = np.add.reduceat(deviations**2 * counts, starts) / np.maximum(
            n_kept[active] - 1, 1
        )
        stddev[active] = has_variance * np.sqrt(variance)
        z = np.abs(deviations) / np.repeat(
            np.where(has_variance, stddev[active], np.inf), sizes
        )
        outlier_mask = np.floor(z * 10**Z_DECIMALS + 0.5) / 10**Z_DECIMALS > z_limit
        dropped_bins = np.add.reduceat(outlier_mask, starts, dtype=np.int64)
        n_removed[active] += np.add.reduceat(outlier_mask * counts, starts)
        n_iter[active] += dropped_bins > 0
        keep_mask = ~outlier_mask & np.repeat(dropped_bins > 0, sizes)
        values = values[keep_mask]
        counts = counts[keep_mask]
        sizes = (sizes - dropped_bins)[dropped_bins > 0]
        active = active[dropped_bins > 0]
    return pa.StructArray.from_arrays(
        [n_kept, n_removed, n_iter.astype(np.int32), mean, stddev],
        _CLIPPED_SCHEMA.names,
    )
