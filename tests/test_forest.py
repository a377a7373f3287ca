"""Tests for isolation forest structure, scoring against a reference implementation, and anomaly detection."""

import math
from random import Random

import numpy as np
import pytest

from reqwatch import schemas
from reqwatch.jobs.models import ForestStore
from reqwatch.operators import forest
from reqwatch.plans import anomalies
from reqwatch.settings import ForestSettings, Settings
from tests.rows import at, make_df, records, collect_sorted_tuples
from tests.support import assert_same_rows


def make_window(index, *metrics):
    window_key = {
        "window_start": at(10 * index),
        "window_end": at(10 * index + 60),
        "client_ip": f"c{index % 50}",
    }
    return window_key | dict(zip(schemas.FEATURES, metrics))


def make_normal_windows(count):
    rng = Random(5)

    def generate_metrics():
        latency = rng.choice([None, -1, *range(40, 90)])
        size = int(rng.gauss(20_000, 3000))
        return (
            rng.randint(1, 9),
            int(rng.random() < 0.1),
            0,
            latency,
            rng.choice([None] + [size] * 30),
        )

    return [make_window(index, *generate_metrics()) for index in range(count)]


FLOOD_WINDOW = make_window(-1, 5000, 900, 0, 3000, 2**33)
BELOW_THRESHOLDS_WINDOW = make_window(-2, 50, 10, 0, 4000, 10_000_000)
ERROR_SPIKE_WINDOW = make_window(-3, 11, 0, 4, 60, 20_000)


@pytest.fixture(scope="module")
def windows(spark):
    return make_df(
        spark,
        [
            *make_normal_windows(1500),
            FLOOD_WINDOW,
            BELOW_THRESHOLDS_WINDOW,
            ERROR_SPIKE_WINDOW,
        ],
        schemas.WINDOW_METRICS,
    )


@pytest.fixture(scope="module")
def model(spark, windows, tmp_path_factory):
    return ForestStore(spark, str(tmp_path_factory.mktemp("forests"))).train(windows)


def index_nodes_by_id(model):
    return {(node["tree_id"], node["node_id"]): node for node in records(model)}


def reference_anomaly_score(nodes, row):
    def average_path_length(size):
        return (
            size - 1
            if size <= 2
            else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
        )

    def path_length(tree_id):
        node = nodes[tree_id, 0]
        while node["feature"]:
            node = nodes[
                tree_id,
                node[
                    (
                        "left_id"
                        if (row[node["feature"]] or 0) <= node["threshold"]
                        else "right_id"
                    )
                ],
            ]
        return node["node_depth"] + average_path_length(node["sample_count"])

    lengths = [path_length(tree_id) for tree_id in range(max(nodes)[0] + 1)]
    return 2 ** -(np.mean(lengths) / average_path_length(nodes[0, 0]["sample_count"]))


def test_trees_are_well_formed(model):
    nodes = index_nodes_by_id(model)
    assert {
        key: node["sample_count"]
        for key, node in nodes.items()
        if node["node_depth"] == 0
    } == {(tree_id, 0): 256 for tree_id in range(100)}
    internal_nodes = [node for node in nodes.values() if node["feature"]]
    assert len(nodes) == 100 + 2 * len(internal_nodes)
    for node in internal_nodes:
        children = [
            nodes[node["tree_id"], node[side]] for side in ("left_id", "right_id")
        ]
        assert [child["node_depth"] for child in children] == [
            node["node_depth"] + 1
        ] * 2
        assert sum(child["sample_count"] for child in children) == node["sample_count"]
    assert all(
        node["sample_count"] > 0 and node["node_depth"] <= 8 for node in nodes.values()
    )
    assert {
        (n["threshold"], n["left_id"], n["right_id"])
        for n in nodes.values()
        if not n["feature"]
    } == {(None,) * 3}


def test_splits_use_only_features_that_vary_in_normal_windows(model):
    splits = collect_sorted_tuples(
        model.where("feature IS NOT NULL"), "feature", "threshold"
    )
    assert {feature for feature, _ in splits} == set(schemas.FEATURES) - {
        "error_5xx_count"
    }
    assert all(
        1 <= threshold < 50
        for feature, threshold in splits
        if feature == "total_requests"
    )


def test_samples_are_uniform_and_differ_between_trees(spark):
    """Only one binary feature varies, so each root's right child counts the positive rows in that tree's sample."""
    sorted_windows = [
        make_window(index, 1, int(index < 20_000), 0, 50, 100)
        for index in range(80_000)
    ]
    nodes = forest.train_forest(make_df(spark, sorted_windows, schemas.WINDOW_METRICS))
    positive_counts = [
        count
        for (count,) in collect_sorted_tuples(
            nodes.where("node_id = 2"), "sample_count"
        )
    ]
    assert np.mean(positive_counts) == pytest.approx(64, abs=3)
    assert np.std(positive_counts) == pytest.approx(math.sqrt(256 * 0.25 * 0.75), abs=2)


def test_training_is_independent_of_row_order_and_partitioning(windows, model):
    assert_same_rows(
        forest.train_forest(windows.repartition(3).sortWithinPartitions("total_bytes")),
        model,
    )


@pytest.mark.parametrize(
    "shape",
    [ForestSettings(), ForestSettings(trees=12, sample_size=1000, max_depth=30)],
)
def test_scores_match_reference_tree_traversal(spark, windows, tmp_path, shape):
    model = ForestStore(spark, str(tmp_path)).train(windows, Settings(forest=shape))
    nodes = index_nodes_by_id(model)
    scored_rows = records(
        forest.with_scores(windows, forest.build_forest_score(model))
    )[-300:]
    expected_scores = [reference_anomaly_score(nodes, row) for row in scored_rows]
    assert [row["anomaly_score"] for row in scored_rows] == pytest.approx(
        expected_scores, rel=1e-12
    )
    assert all(
        row["is_anomaly"] == (row["anomaly_score"] > 0.65) for row in scored_rows
    )
    assert all(
        row["legacy_score"] == min(1, round(row["anomaly_score"] + 0.5, 4))
        for row in scored_rows
    )


def test_value_equal_to_threshold_goes_to_left_child(spark):
    stump = [
        (0, 0, 0, "total_requests", 5.0, 1, 2, 3),
        (0, 1, 1, *[None] * 4, 1),
        (0, 2, 1, *[None] * 4, 2),
    ]
    model = make_df(
        spark, (dict(zip(forest.NODE.names, node)) for node in stump), forest.NODE
    )
    windows_df = make_df(
        spark,
        (make_window(0, requests, 0, 0, 0, 0) for requests in (4, 5, 6)),
        schemas.WINDOW_METRICS,
    )
    below, equal, above = collect_sorted_tuples(
        windows_df.select(
            "total_requests", forest.build_forest_score(model).alias("score")
        )
    )
    assert below[1] == equal[1] > above[1]


def test_forest_adds_anomalies_without_overriding_rule_matches(windows, model):
    classified_df = forest.with_verdicts(windows, forest.build_forest_score(model))
    assert collect_sorted_tuples(
        classified_df.where(classified_df.window_start < at(0)),
        "rule_type",
        "attack_type",
        "severity",
    ) == [
        ("DDoS_ATTACK", "DDoS_ATTACK", "CRITICAL"),
        ("HTTP_5XX_SPIKE", "HTTP_5XX_SPIKE", "MEDIUM"),
        ("NONE", "ML_ANOMALY", "LOW"),
    ]


def test_rule_agreement_uses_exact_contamination_cutoff(windows, model):
    score = forest.build_forest_score(model)
    normal_scores = np.ravel(
        collect_sorted_tuples(
            forest.with_verdicts(windows, score).where("rule_type = 'NONE'"),
            "anomaly_score",
        )
    )
    cutoff = normal_scores[math.ceil(0.95 * len(normal_scores)) - 1]
    report = {
        row.pop("attack_type"): row
        for row in records(forest.compute_rule_agreement(windows, score))
    }
    assert report["NONE"] == {
        "window_count": 1501,
        "mean_score": pytest.approx(normal_scores.mean()),
        "above_limit": sum(normal_scores > 0.65),
        "contamination_cutoff": cutoff,
        "above_cutoff": sum(normal_scores > cutoff),
    }
    assert report["DDoS_ATTACK"]["above_cutoff"] == 1


@pytest.mark.parametrize("normal, nodes, cutoff", [(0, 0, None), (1, 100, 0.5)])
def test_insufficient_training_data_yields_neutral_scores(spark, normal, nodes, cutoff):
    windows_df = make_df(
        spark, [*make_normal_windows(normal), FLOOD_WINDOW], schemas.WINDOW_METRICS
    )
    model = forest.train_forest(windows_df)
    assert model.count() == nodes
    report = forest.compute_rule_agreement(windows_df, forest.build_forest_score(model))
    assert set(
        collect_sorted_tuples(
            report, "mean_score", "contamination_cutoff", "above_cutoff"
        )
    ) == {(0.5, cutoff, 0)}


def test_oversized_model_is_neither_broadcast_nor_saved(
    spark, model, windows, tmp_path, monkeypatch
):
    monkeypatch.setattr(forest, "MAX_NODES", 100)
    with pytest.raises(ValueError, match="too large"):
        forest.build_forest_score(model)
    store = ForestStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="too large"):
        store.train(windows)
    assert store.latest_version() == 0


def test_model_versions_are_stored_separately(spark, windows, tmp_path):
    for num_trees in (2, 3):
        ForestStore(spark, str(tmp_path)).train(
            windows, Settings(forest=ForestSettings(trees=num_trees))
        )
    store = ForestStore(spark, str(tmp_path))
    assert store.latest_version() == 2
    assert [
        nodes.where("node_id = 0").count() for nodes in (store.load(1), store.load())
    ] == [2, 3]


def test_held_out_attacks_score_higher_than_normal_traffic(spark, sample_dir):
    classified_pdf = (
        anomalies.hybrid_classification(spark, sample_dir).toArrow().to_pandas()
    )
    is_normal = classified_pdf["rule_type"] == "NONE"
    scores = classified_pdf["anomaly_score"]
    normal_scores = np.sort(scores[is_normal])
    assert scores.between(0, 1, inclusive="right").all()
    assert np.mean(normal_scores > 0.65) < 0.1
    assert (
        np.mean(normal_scores.searchsorted(scores[~is_normal])) / len(normal_scores)
        > 0.95
    )
    assert (
        scores[~is_normal].groupby(classified_pdf["rule_type"]).mean()
        > normal_scores.mean()
    ).all()
