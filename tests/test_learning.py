"""Tests for client clustering and the scenario classifier."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import DAY
from reqwatch.operators.baselines import compute_client_baselines
from reqwatch.operators.learning import classify_scenarios, cluster_clients
from reqwatch.operators.windows import compute_minute_samples
from reqwatch.plans import anomalies
from reqwatch.plans.anomalies_sql import CLIENT_BASELINES
from reqwatch.sources.inputs import DataFolder
from tests.rows import at, burst, failures, make_df, request, collect_sorted_tuples
from tests.support import assert_same_rows, run_sql

FEATURE_COLUMNS = [f"{stem}_x" for stem in schemas.FEATURE_STEMS.values()]


def compute_peer_groups(logs):
    return cluster_clients(compute_client_baselines(compute_minute_samples(logs)))


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_clusters_explain_most_variance_and_are_deterministic(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = anomalies.client_clusters(spark, data_dir)
    clients = result.toArrow().to_pandas().set_index("client_ip")
    means = (
        run_sql(CLIENT_BASELINES, data_dir)
        .to_pandas()
        .pivot(index="client_ip", columns="feature")["baseline_mean"]
    )
    log_means = np.log1p(means.loc[clients.index, schemas.FEATURES].clip(lower=0))
    assert len(clients) == len(means)
    np.testing.assert_allclose(
        clients[FEATURE_COLUMNS],
        (log_means - log_means.min()) / np.ptp(log_means, axis=0),
        atol=1e-12,
    )
    assert clients["cluster_id"].between(0, 7).all()
    assert (clients["centre_distance"] ** 2).sum() <= 0.5 * clients[
        FEATURE_COLUMNS
    ].var(ddof=0).sum() * len(clients)
    assert_same_rows(
        compute_peer_groups(DataFolder(spark, data_dir).logs().repartition(3)), result
    )


@pytest.mark.parametrize("quiet, busy", [(1, 0), (3, 0), (3, 2)])
def test_identical_clients_share_cluster_with_zero_centroid_distance(
    spark, quiet, busy
):
    events = [request(0, f"quiet-{n}") for n in range(quiet)]
    events += [row for n in range(busy) for row in burst(9, 0, f"busy-{n}")]
    clusters = set(
        collect_sorted_tuples(
            compute_peer_groups(make_df(spark, events, schemas.EVENT)),
            "requests_x",
            "cluster_id",
            "centre_distance",
        )
    )
    assert clusters == ({(0, 0, 0), (1, 1, 0)} if busy else {(0, 0, 0)})


def test_classifier_meets_minimum_accuracy_on_test_split(spark, large_dir):
    test_df = anomalies.scenario_classifier(spark, large_dir).where(
        "data_split = 'test'"
    )
    is_correct = [
        expected == predicted
        for expected, predicted in collect_sorted_tuples(
            test_df, "scenario", "predicted_scenario"
        )
    ]
    assert len(is_correct) >= 100
    assert np.mean(is_correct) >= 0.9


def make_labelled_traffic(spark, days):
    """Build labels and logs with nine intervals per day: four brute-force, four benign and one unlabelled and empty."""
    labels, logs = [], []
    for day in range(days):
        for scenario, make_requests in [
            ("bruteforce", failures),
            ("benign", burst),
        ] * 4 + [(None, lambda *_: [])]:
            client, start = f"c{len(labels)}", day * DAY + 100
            interval = {
                "client_ip": client,
                "started_at": at(start),
                "ended_at": at(start + 60),
            }
            labels.append({"label_id": len(labels), "scenario": scenario} | interval)
            logs += make_requests(20, start, client) + failures(50, start + 60, client)
    return make_df(spark, labels, schemas.LABEL), make_df(spark, logs, schemas.EVENT)


def test_training_excludes_labels_from_last_two_days(spark):
    labels, logs = make_labelled_traffic(spark, days=5)
    altered_scenario = F.when(
        labels.started_at >= at(3 * DAY), F.concat(F.lit("not "), "scenario")
    ).otherwise(labels.scenario)
    result = classify_scenarios(labels.withColumn("scenario", altered_scenario), logs)
    predictions = set(
        collect_sorted_tuples(result, "data_split", "scenario", "predicted_scenario")
    )
    (unlabelled,) = [
        prediction for prediction in predictions if prediction[0] == "unreviewed"
    ]
    assert unlabelled[2] in ("benign", "bruteforce")
    assert predictions - {unlabelled} == {
        ("train", "benign", "benign"),
        ("train", "bruteforce", "bruteforce"),
        ("test", "not benign", "benign"),
        ("test", "not bruteforce", "bruteforce"),
    }


@pytest.mark.parametrize(
    "days, kept, predicted",
    [(2, "true", None), (3, "label_id IN (0, 19, 26)", "bruteforce")],
)
def test_classifier_handles_empty_and_single_row_training_sets(
    spark, days, kept, predicted
):
    labels, logs = make_labelled_traffic(spark, days)
    assert set(
        collect_sorted_tuples(
            classify_scenarios(labels.where(kept), logs), "predicted_scenario"
        )
    ) == {(predicted,)}


def test_predicts_known_class_for_every_edge_case_interval(spark, odd_dir):
    result = anomalies.scenario_classifier(spark, odd_dir)
    assert collect_sorted_tuples(result, "label_id") == collect_sorted_tuples(
        DataFolder(spark, odd_dir).labels(), "label_id"
    )
    assert set(collect_sorted_tuples(result, "predicted_scenario")) <= set(
        collect_sorted_tuples(result.where("data_split = 'train'"), "scenario")
    )


@pytest.mark.parametrize("fitted_rows", [5, 200_000])
def test_predicts_every_interval_with_high_cardinality_labels(spark, fitted_rows):
    interval_starts = [(n, DAY * 9 * (n == 0)) for n in range(1002)]
    labels = (
        dict(zip(schemas.LABEL.names, (n, "a", at(start), at(start + n), f"name-{n}")))
        for n, start in interval_starts
    )
    logs = make_df(spark, [], schemas.EVENT)
    result = classify_scenarios(
        make_df(spark, labels, schemas.LABEL), logs, fitted_rows=fitted_rows
    )
    assert result.where("predicted_scenario LIKE 'name-%'").count() == 1002
