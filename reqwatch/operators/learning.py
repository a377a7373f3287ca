"""Spark MLlib models for clustering clients and classifying scenarios from labelled traffic."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch.functions.clock import seconds_between, utc_date
from reqwatch.functions.numbers import MEBIBYTE, or_zero
from reqwatch.functions.requests import is_failed_login, is_server_error, is_success
from reqwatch.operators.baselines import mean_of, scale_to_unit
from reqwatch.operators.spans import aggregate_within_spans
from reqwatch.schemas import FEATURE_STEMS, FEATURES
from reqwatch.sources.scratch import materialize

TRAIN = "train"
TEST = "test"
UNREVIEWED = "unreviewed"

_ROWS_PER_TRAINING_TASK = 50_000
_INTERVAL_KEY = ["client_ip", "started_at", "ended_at"]


def _repartition_deterministically(
    df: DataFrame, row_count: int, key: str
) -> DataFrame:
    """Repartition and sort by ``key`` for reproducibility: seeded sampling depends on partition and row order."""
    return df.repartition(
        1 + row_count // _ROWS_PER_TRAINING_TASK, key
    ).sortWithinPartitions(key)


def cluster_clients(
    baselines: DataFrame, num_clusters: int = 8, seed: int = 42
) -> DataFrame:
    """Return each client's k-means cluster and centroid distance, using the scaled logs of its feature means."""
    scaled_cols = {name: f"{stem}_x" for name, stem in FEATURE_STEMS.items()}
    log_means = (
        F.log1p(F.greatest(mean_of(name), F.lit(0.0))).alias(name) for name in FEATURES
    )
    unscaled = materialize(baselines.select("client_ip", *log_means), "client-points")
    points = scale_to_unit(unscaled, scaled_cols).select(
        "client_ip", *scaled_cols.values()
    )

    centroids = [[0.0] * len(scaled_cols)]
    count, has_variance = points.select(
        F.count("*"), F.max(F.greatest(*scaled_cols.values())) > 0
    ).first()
    if has_variance:
        vectors = _repartition_deterministically(points, count, "client_ip").select(
            _to_feature_vector(*scaled_cols.values())
        )
        model = KMeans(k=num_clusters, seed=seed, tol=1e-3).fit(vectors)
        # Round off floating-point noise, since partial sums are merged in nondeterministic order.
        centroids = sorted(
            centroid.round(9).tolist() for centroid in model.clusterCenters()
        )

    def build_candidate(cluster_id: int, centroid: list[float]) -> Column:
        squared_diffs = (
            (F.col(name) - coord) ** 2
            for name, coord in zip(scaled_cols.values(), centroid)
        )
        return F.struct(
            F.sqrt(reduce(add, squared_diffs)).alias("centre_distance"),
            F.lit(cluster_id).alias("cluster_id"),
        )

    nearest = F.array_min(
        F.array(*(build_candidate(i, centroid) for i, centroid in enumerate(centroids)))
    )
    return points.withColumn("nearest", nearest).select(
        *points.columns, "nearest.cluster_id", "nearest.centre_distance"
    )


def classify_scenarios(
    labels: DataFrame,
    logs: DataFrame,
    test_days: int = 2,
    seed: int = 42,
    fitted_rows: int = 200_000,
) -> DataFrame:
    """Predict a scenario for every interval with a random forest trained on the older labelled intervals.

    Labelled intervals from the last ``test_days`` are held out to evaluate the model on unseen traffic.
    Training uses a deterministic sample of at most ``fitted_rows`` of the rest, which bounds the model size.
    """
    last_day = labels.select(F.max(utc_date("started_at"))).scalar()
    split = (
        F.when(F.col("scenario").isNull(), UNREVIEWED)
        .when(F.datediff(last_day, utc_date("started_at")) < test_days, TEST)
        .otherwise(TRAIN)
    )
    featurized = _with_traffic_features(labels.withColumn("data_split", split), logs)
    dataset = materialize(
        featurized.select("label_id", "scenario", "data_split", "features"),
        "labelled-evidence",
    )
    training = (
        dataset.filter(F.col("data_split") == TRAIN)
        .orderBy(F.xxhash64(F.lit(seed), "label_id"))
        .limit(fitted_rows)
    )
    class_counts = dict(training.groupBy("scenario").count().collect())
    if not class_counts:
        return dataset.drop("features").withColumn(
            "predicted_scenario", F.lit(None).cast("string")
        )

    scenarios = F.lit(sorted(class_counts))
    # Declare at least three classes: a binary model keeps a reference to its SparkSession and may fail to serialise.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(3, len(class_counts))}
    }
    label = (F.array_position(scenarios, F.col("scenario")) - 1.0).alias(
        "label", metadata=label_metadata
    )
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=8, maxBins=64, minInstancesPerNode=2, seed=seed
    )
    model = forest.fit(
        _repartition_deterministically(
            training, sum(class_counts.values()), "label_id"
        ).select("features", label)
    )
    predicted = F.get(scenarios, F.col("prediction").cast("int")).alias(
        "predicted_scenario"
    )
    return model.transform(dataset).select(
        "label_id", "scenario", "data_split", predicted
    )


def _with_traffic_features(labels: DataFrame, logs: DataFrame) -> DataFrame:
    """Add a ``features`` vector of traffic statistics per interval, excluding client identity and timestamps."""
    aggregates = [
        F.count("*").alias("requests"),
        F.count_if(is_success()).alias("successes"),
        F.count_if(is_failed_login()).alias("failed_logins"),
        F.count_if(is_server_error()).alias("server_errors"),
        F.count_if(F.col("http_method") == "GET").alias("reads"),
        F.count_if(F.col("bytes_sent") > MEBIBYTE).alias("large_transfers"),
        F.sum(_to_decibels("response_time_ms")).alias("latency_level"),
        F.sum(_to_decibels("bytes_sent")).alias("size_level"),
    ]
    traffic = aggregate_within_spans(
        logs, "event_timestamp", labels, "started_at", "ended_at", aggregates
    )
    requests_col, *metric_cols = traffic.columns[len(_INTERVAL_KEY) :]
    duration = seconds_between("started_at", "ended_at")
    per_request = (F.try_divide(name, requests_col) for name in metric_cols)
    per_second = (
        F.try_divide(name, duration) for name in (requests_col, "failed_logins")
    )
    feature_vector = _to_feature_vector(
        duration, requests_col, "failed_logins", *per_request, *per_second
    )
    return labels.join(traffic, _INTERVAL_KEY, "left").select(
        *labels.columns, feature_vector
    )


def _to_decibels(col_name: str) -> Column:
    """Convert a column to an integer log scale, so sums are exact and a single outlier cannot dominate them."""
    return F.floor(10 * F.log10(F.greatest(col_name, F.lit(1))))


def _to_feature_vector(*cols: Column | str) -> Column:
    return array_to_vector(
        F.array(*(or_zero(col).cast("double") for col in cols))
    ).alias("features")
