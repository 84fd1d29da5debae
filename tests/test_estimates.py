"""Test sketches, stratified sampling and trained models against exact counts and held-out rows."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from fibershift.learning.crew_zones import learn_crew_zones
from fibershift.learning.onu_models import infer_onu_models
from fibershift.learning.post_failures import TRAIN_BEFORE, predict_post_failures
from fibershift.monitoring.traffic import (
    approx_frequent_lookups,
    approx_latency_percentiles,
)
from fibershift.planning.capacity import approx_olt_reach
from fibershift.planning.cutover import sample_pilot_reservations
from fibershift.planning.runs import estimate_load_duration
from tests.network import build_small_network
from tests.support import make_api_call, query, rows

DISTINCT_CALLS_SQL = "(SELECT DISTINCT * FROM api_log)"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_olt_reach_is_within_five_percent(spark, folder):
    sql = """SELECT if(grouping(id_olt) = 1, 'ALL', 'OLT'), id_olt, count(*),
                    count(DISTINCT id_usuarios), count(DISTINCT mac)
             FROM reservation_onu GROUP BY ROLLUP (id_olt)"""
    expected = [
        (*row[:3], *(pytest.approx(n, rel=0.05, abs=2) for n in row[3:]))
        for row in rows(query(folder, sql))
    ]
    assert rows(approx_olt_reach(spark, folder)) == expected


def test_latency_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = f"""SELECT method, resource, list(latency_ms ORDER BY latency_ms)
              FROM {DISTINCT_CALLS_SQL} WHERE latency_ms IS NOT NULL GROUP BY ALL"""
    for actual, (*group_key, latencies) in zip(
        rows(approx_latency_percentiles(spark, folder)),
        rows(query(folder, sql)),
        strict=True,
    ):
        assert (*actual[:3], actual[-1]) == (*group_key, len(latencies), latencies[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual[3:6]):
            min_rank = math.floor((quantile - 0.002) * len(latencies))
            max_rank = math.ceil((quantile + 0.002) * len(latencies))
            assert estimate in latencies[max(min_rank, 1) - 1 : max_rank]


def test_frequent_lookups_are_complete_with_counts_within_tolerance(spark, folder):
    exact_counts = Counter(
        rows(
            query(
                folder,
                f"SELECT resource, ref FROM {DISTINCT_CALLS_SQL} WHERE method = 'GET'",
            )
        )
    )
    total = exact_counts.total()
    actual = {
        (resource, ref): counts
        for resource, ref, *counts in rows(approx_frequent_lookups(spark, folder))
    }
    assert {
        lookup for lookup, count in exact_counts.items() if count >= 0.005 * total
    } <= actual.keys()
    for lookup, estimate in actual.items():
        assert exact_counts[lookup] >= 0.004 * total
        assert estimate == [
            pytest.approx(exact_counts[lookup], abs=0.001 * total),
            total,
        ]


def test_pilot_sample_has_exact_size_per_stratum(spark, folder):
    strata = {
        row[0]: row[1:]
        for row in rows(
            query(
                folder,
                "SELECT id_reservation_onu, id_olt, id_onu_type FROM reservation_onu",
            )
        )
    }
    sizes = Counter(strata.values())
    sample = rows(sample_pilot_reservations(spark, folder))
    assert Counter(strata[n] for n in {row[0] for row in sample}) == {
        key: math.ceil(size / 50) for key, size in sizes.items()
    }
    assert sample == [
        (n, *strata[n], sizes[strata[n]], math.ceil(sizes[strata[n]] / 50))
        for n in sorted({r[0] for r in sample})
    ]


def test_pilot_sample_is_seeded_order_independent_and_unbiased_by_id(spark, data):
    reservations = [{"id_reservation_onu": n} for n in range(20_000)]
    ascending_dir = data(reservation_onu=reservations)
    descending_dir = data(reservation_onu=reservations[::-1])
    sample = rows(sample_pilot_reservations(spark, ascending_dir, seed=1))
    assert sample == rows(sample_pilot_reservations(spark, descending_dir, seed=1))
    assert (
        len(
            set(sample)
            & set(rows(sample_pilot_reservations(spark, ascending_dir, seed=2)))
        )
        < 30
    )
    assert fmean(row[0] for row in sample) == pytest.approx(10_000, rel=0.1)


def test_onu_model_accuracy_matches_majority_vote_baseline(spark, sample_dir, out):
    sql = """SELECT id_reservation_onu, [id_onu_profile::VARCHAR, upper(left(mac, 2))], id_onu_type FROM reservation_onu
             WHERE id_onu_type IN (SELECT id FROM catalog_rows WHERE kind = 'onu_type')"""
    labelled = rows(query(sample_dir, sql))
    votes = defaultdict(Counter)
    label_counts = Counter()
    for _, features, label in (row for row in labelled if row[0] % 5):
        votes[tuple(features)][label] += 1
        label_counts[label] += 1
    held_out = [row for row in labelled if row[0] % 5 == 0]
    baseline = fmean(
        (votes[tuple(features)] or label_counts).most_common(1)[0][0] == label
        for _, features, label in held_out
    )

    predictions = infer_onu_models(spark, sample_dir, str(out)).collect()
    test_rows = [row for row in predictions if row.role == "TEST"]
    accuracy = fmean(row.predicted_type == row.actual_type for row in test_rows)
    assert sorted((row.id_reservation_onu, row.actual_type) for row in test_rows) == [
        (n, label) for n, _, label in held_out
    ]
    assert len(predictions) - len(test_rows) == query(
        sample_dir, "FROM reservation_onu"
    ).num_rows - len(labelled)
    assert all(
        row.predicted_type in label_counts and 0 <= row.confidence <= 1
        for row in predictions
    )
    assert accuracy >= baseline - 0.01
    assert fmean(row.confidence for row in test_rows) == pytest.approx(
        accuracy, abs=0.05
    )
    assert spark.read.parquet(
        str(out / "onu_models" / "accuracy")
    ).first().accuracy == pytest.approx(accuracy)


def test_saved_model_scores_unseen_onus_and_ignores_held_out_labels(spark, data, out):
    labels = {1: 1, 5: 2, 10: 2}
    reservations = [
        {"id_reservation_onu": n, "id_onu_type": label, "mac": "02"}
        for n, label in labels.items()
    ]
    with pytest.raises(FileNotFoundError):
        infer_onu_models(spark, data(), str(out), train=False)
    predictions_df = infer_onu_models(
        spark,
        data(reservation_onu=reservations, onu_type=[{"id": 1}, {"id": 2}]),
        str(out),
    )
    assert [row[:4] for row in rows(predictions_df)] == [
        (5, "TEST", 2, 1),
        (10, "TEST", 2, 1),
    ]
    unseen_dir = data(reservation_onu=[{"id_reservation_onu": 3, "id_onu_profile": 9}])
    assert [
        row[:4]
        for row in rows(infer_onu_models(spark, unseen_dir, str(out), train=False))
    ] == [(3, "UNKNOWN", None, 1)]


def test_failure_predictions_beat_per_resource_baseline(spark, sample_dir, out):
    sql = f"""SELECT call_id, resource, (status BETWEEN 200 AND 299) IS NOT TRUE, sent_at
              FROM {DISTINCT_CALLS_SQL} WHERE method = 'POST'"""
    posts = rows(query(sample_dir, sql))
    history = defaultdict(list)
    for _, resource, failed, _ in (row for row in posts if row[3] < TRAIN_BEFORE):
        history[resource].append(failed)
    predictions = rows(predict_post_failures(spark, sample_dir, str(out)))
    assert [row[:3] for row in predictions] == [
        row[:3] for row in posts if row[3] >= TRAIN_BEFORE
    ]
    failure_rates = {
        resource: fmean(failures) for resource, failures in history.items()
    }
    overall_rate = fmean(sum(history.values(), []))
    model_error = fmean(
        (probability - failed) ** 2 for _, _, failed, probability in predictions
    )
    baseline_error = fmean(
        (failure_rates.get(resource, overall_rate) - failed) ** 2
        for _, resource, failed, _ in predictions
    )
    metrics = spark.read.parquet(str(out / "post_failures" / "errors")).first()
    assert model_error < baseline_error
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )


def test_failure_predictions_have_no_target_leakage(spark, data, sample_dir, out):
    predict_post_failures(spark, sample_dir, str(out))
    test_calls = [
        make_api_call(1, 60, request="{}"),
        make_api_call(2, 60, request="{}", status=500, body="x", latency_ms=9),
        make_api_call(3, 60, resource="new"),
    ]
    accepted_score, failed_score, unseen_score = (
        row[3]
        for row in rows(
            predict_post_failures(
                spark, data(api_log=test_calls), str(out), train=False
            )
        )
    )
    assert accepted_score == failed_score and 0 < unseen_score < 1
    assert [
        row[3] for row in rows(predict_post_failures(spark, data(api_log=test_calls)))
    ] == [0.5] * 3


def test_zones_use_nearest_centroid_converge_and_are_non_empty(spark, folder, out):
    actual = np.array(rows(learn_crew_zones(spark, folder, str(out))))
    points = actual[:, 1:3]
    zones = actual[:, 3]
    assigned_centroids = actual[:, 4:]
    costs = ((points - assigned_centroids) ** 2).sum(axis=1)
    centroids = np.unique(assigned_centroids, axis=0)
    assert set(zones) == set(range(12)) and len(centroids) == 12
    assert costs == pytest.approx(
        ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    within_cluster_sse = sum(
        points[zones == zone].var(axis=0).sum() * (zones == zone).sum()
        for zone in range(12)
    )
    assert within_cluster_sse >= 0.99 * costs.sum()
    assert np.array_equal(
        actual, rows(learn_crew_zones(spark, folder, str(out), train=False))
    )


@pytest.mark.parametrize("places", [1, 3, 12])
def test_few_distinct_locations_get_one_zone_each(spark, data, places):
    latitudes = [f"{n}.1" for n in range(places)] + ["0.1"] * 500
    reservations = [
        {"id_reservation_onu": n, "latitude": text, "longitude": "0.7"}
        for n, text in enumerate(latitudes)
    ]
    actual = learn_crew_zones(spark, data(reservation_onu=reservations)).collect()
    assert {row.zone for row in actual} == set(range(places))
    assert all(
        (row.latitude, row.longitude) == (row.centre_latitude, row.centre_longitude)
        for row in actual
    )


def test_twelve_imbalanced_clusters_get_one_zone_each(spark, data):
    rng = random.Random(7)
    towns = [town for town in range(12) for _ in range(1000 if town < 3 else 20)]
    points = [
        (town // 4 + 1 + rng.uniform(0, 0.1), town % 4 + rng.uniform(0, 0.1))
        for town in towns
    ]
    reservations = [
        {"id_reservation_onu": n, "latitude": f"{lat:.6f}", "longitude": f"{lon:.6f}"}
        for n, (lat, lon) in enumerate(points)
    ]
    actual = learn_crew_zones(spark, data(reservation_onu=reservations)).collect()
    assert (
        len({(towns[row.id_reservation_onu], row.zone) for row in actual})
        == len({row.zone for row in actual})
        == 12
    )


def test_load_duration_uses_total_latency_per_accepted_post(spark, data):
    attempts = [
        make_api_call(1, resource="ctos", status=500, latency_ms=3000),
        make_api_call(2, resource="ctos", latency_ms=1000),
    ]
    log = [
        *attempts,
        attempts[0],
        make_api_call(3, resource="ctos"),
        make_api_call(4, status=None, latency_ms=9),
    ]
    actual = rows(
        estimate_load_duration(
            spark, data(**build_small_network(api_log=log)), calls_in_flight=4
        )
    )
    assert len(actual) == 8
    assert {("CTOs", 2, 4000, 2), ("ONUs", 1, None, None)} <= set(actual)
