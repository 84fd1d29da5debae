"""Test the graph, spatial, matching and similarity algorithms against brute-force implementations.

Size thresholds are set low enough to force the work to be partitioned.
"""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from statistics import fmean

import pytest

from fibershift.audits.duplicates import approx_similar_subscribers
from fibershift.operators.graph import connected_components
from fibershift.operators.matching import match_greedily
from fibershift.operators.similarity import find_similar_texts
from fibershift.operators.spatial import join_within_radius, cluster_by_distance
from fibershift.planning.unwired import (
    assign_free_outlets,
    cluster_unwired_onus,
    nearest_free_nap,
)
from fibershift.session import create_small_df
from tests.support import find_connected_components, haversine_metres, query, rows

POINT_SCHEMA = "struct<latitude:double,longitude:double>"


def collect_components(components_df):
    members = defaultdict(set)
    for node, component in rows(components_df.select("node", "component")):
        members[component].add(node)
    return set(map(frozenset, members.values()))


def generate_random_points(rng, count, spread):
    """Generate random points near a typical location, the antimeridian and the North Pole."""
    points = []
    for _ in range(count):
        dlat = rng.uniform(-spread, spread)
        dlon = rng.uniform(-spread, spread)
        candidates = [
            (-22 + dlat, -68 + dlon),
            (dlat, dlon % 360 - 180),
            (90 - abs(dlat), rng.uniform(-180, 180)),
        ]
        points.append(tuple(float(f"{value:.6f}") for value in rng.choice(candidates)))
    return points


def as_texts(point):
    return {"latitude": f"{point[0]:.6f}", "longitude": f"{point[1]:.6f}"}


def assign_greedily(pairs, capacities):
    remaining_capacity = dict(capacities)
    assignments = {}
    for cost, seeker, provider in sorted(pairs):
        if seeker not in assignments and remaining_capacity[provider] > 0:
            assignments[seeker] = (provider, cost)
            remaining_capacity[provider] -= 1
    return assignments


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_handles_chains_stars_and_random_edges(
    spark, edges_per_task
):
    rng = random.Random(1)
    edges = [
        *pairwise(range(150)),
        *pairwise(rng.sample(range(2**62, 2**62 + 1000), 150)),
    ]
    edges += [(-1, -leaf) for leaf in range(2, 100)] + [
        tuple(rng.sample(range(500, 700), 2)) for _ in range(120)
    ]
    result_df = connected_components(
        create_small_df(spark, edges + edges[:9] + [(3, 3)], "a bigint, b bigint"),
        edges_per_task,
    )
    nodes = {node for edge in edges for node in edge}
    assert collect_components(result_df) == find_connected_components(nodes, edges)
    assert result_df.count() == len(nodes)


def test_radius_join_returns_each_pair_once(spark):
    left, right = (
        list(enumerate(generate_random_points(random.Random(seed), 150, 0.008)))
        for seed in (1, 2)
    )
    joined_df = join_within_radius(
        create_small_df(spark, left, f"a int, p {POINT_SCHEMA}"),
        "p",
        create_small_df(spark, right, f"b int, q {POINT_SCHEMA}"),
        "q",
        300,
    )
    assert rows(joined_df.select("a", "b")) == [
        (a, b) for a, p in left for b, q in right if haversine_metres(p, q) <= 300
    ]


@pytest.mark.parametrize("max_direct_pairs", [1, 1024])
def test_distance_clustering_matches_brute_force(spark, max_direct_pairs):
    rng = random.Random(3)
    points = generate_random_points(rng, 300, 0.003)
    points += [(lat - rng.uniform(0, 0.0002), lon) for lat, lon in points * 2]
    points_df = create_small_df(
        spark, list(enumerate(points)), f"node bigint, point {POINT_SCHEMA}"
    )
    edges = [
        (a, b)
        for (a, p), (b, q) in combinations(enumerate(points), 2)
        if haversine_metres(p, q) <= 60
    ]
    assert collect_components(
        cluster_by_distance(points_df, 60, max_direct_pairs)
    ) == find_connected_components(range(len(points)), edges)


@pytest.mark.parametrize("pairs_per_task", [60, 10_000])
def test_parallel_matching_equals_sequential_matching(spark, pairs_per_task):
    rng = random.Random(4)
    capacities = {provider: rng.randint(1, 4) for provider in range(44)} | {99: 30}
    pairs = [
        (rng.randrange(12), seeker, p)
        for seeker in range(160)
        for p in (*range(seeker // 4, seeker // 4 + 3), 99)
    ]
    records = [(*pair, capacities[pair[2]], pair[2]) for pair in pairs]
    pairs_df = create_small_df(
        spark,
        records,
        "cost int, seeker bigint, provider bigint, capacity bigint, area int",
    )
    assert {
        seeker: (p, cost)
        for seeker, p, cost in rows(match_greedily(pairs_df, pairs_per_task))
    } == assign_greedily(pairs, capacities)


@pytest.fixture(params=["stacks", "clouds"])
def neighbourhood(data, request):
    """Build scattered ONUs and NAPs, a few ineligible ONUs, and hotspots of identical or very close points."""
    rng = random.Random(5)
    onus = (
        generate_random_points(rng, 240, 0.003)
        + [(-22.001, -68.001)] * 90
        + [(10.0, 10.0)] * 2
    )
    naps = generate_random_points(rng, 24, 0.004) + [(10.0, 10.001)] * 9
    if request.param == "stacks":
        onus += [(5.0, 5.0), (5.0, 5.002), (5.0, 5.0)] * 40 + [(5.0, 5.0011)]
        naps += [(5.0, 5.001), (5.0, 4.999), (5.0, 5.001)] * 12 + [(5.0, 5.0001)]
    else:
        dense_points = [
            (5 + rng.randrange(800) / 1e6, 5 + rng.randrange(800) / 1e6)
            for _ in range(1100)
        ]
        onus, naps = onus + dense_points[:700], naps + dense_points[700:]
    outlets = [nap_id for nap_id in range(len(naps)) for _ in range(rng.randint(1, 4))]
    ineligible_onus = [
        {"id_cross_port": 5, **as_texts(onus[0])},
        {"latitude": "-22,0", "longitude": "-68"},
        {},
    ]
    data_dir = data(
        reservation_onu=[
            {"id_reservation_onu": n, **row}
            for n, row in enumerate([*map(as_texts, onus), *ineligible_onus])
        ],
        nap=[{"id_nap": n, **as_texts(nap)} for n, nap in enumerate(naps)],
        nap_salidas=[
            {"id_nap_salidas": n, "id_nap": nap_id} for n, nap_id in enumerate(outlets)
        ],
    )
    distances = [
        (int(haversine_metres(p, q) + 0.5), i, j)
        for i, p in enumerate(onus)
        for j, q in enumerate(naps)
    ]
    return (
        data_dir,
        onus,
        [pair for pair in distances if pair[0] <= 300],
        {j: outlets.count(j) for j in outlets},
    )


def test_nearest_free_nap_returns_three_nearest(spark, neighbourhood):
    data_dir, onus, pairs, free_outlets = neighbourhood
    expected = [
        (onu_id, rank, nap_id, distance, free_outlets[nap_id])
        for onu_id in range(len(onus))
        for rank, (distance, _, nap_id) in enumerate(
            sorted(pair for pair in pairs if pair[1] == onu_id)[:3], 1
        )
    ]
    assert rows(nearest_free_nap(spark, data_dir)) == expected


def test_outlets_are_assigned_to_closest_pairs_first(spark, neighbourhood):
    data_dir, onus, pairs, free_outlets = neighbourhood
    assignments = assign_greedily(pairs, free_outlets)
    assert rows(assign_free_outlets(spark, data_dir)) == [
        (n, *assignments.get(n, (None, None))) for n in range(len(onus))
    ]


def test_unwired_clusters_are_components_of_at_least_five_onus(spark, neighbourhood):
    data_dir, onus, _, _ = neighbourhood
    edges = [
        (a, b)
        for (a, p), (b, q) in combinations(enumerate(onus), 2)
        if haversine_metres(p, q) <= 60
    ]
    expected = []
    for cluster in find_connected_components(range(len(onus)), edges):
        centroid = [
            pytest.approx(fmean(onus[n][axis] for n in cluster)) for axis in (0, 1)
        ]
        expected += [
            (n, min(cluster), len(cluster), *centroid)
            for n in cluster
            if len(cluster) >= 5
        ]
    assert rows(cluster_unwired_onus(spark, data_dir)) == sorted(expected)


def assert_nearly_all_similar_pairs(actual, texts):
    trigrams = {
        key: {text[n : n + 3] for n in range(len(text) - 2)}
        for key, text in sorted(texts.items())
        if len(text) > 2
    }
    expected = {}
    for (a, trigrams_a), (b, trigrams_b) in combinations(trigrams.items(), 2):
        overlap = len(trigrams_a & trigrams_b)
        if (
            similarity := overlap / (len(trigrams_a) + len(trigrams_b) - overlap)
        ) >= 0.8:
            expected[a, b] = similarity
    pairs = {(min(a, b), max(a, b)): similarity for a, b, similarity in actual}
    missed = expected.keys() - pairs.keys()
    assert len(pairs) == len(actual) > 0
    assert pairs.items() <= expected.items()
    assert len(missed) <= 0.05 * len(expected)
    assert all(texts[a] != texts[b] for a, b in missed)


@pytest.mark.parametrize("network", ["sample_dir", "awkward_dir"])
def test_similar_subscribers(spark, request, network):
    data_dir = request.getfixturevalue(network)
    users = query(
        data_dir,
        "SELECT id_usuarios, concat(nombre, apellido, direccion) FROM usuarios WHERE direccion <> ''",
    )
    texts = {
        user: "".join(c for c in text.lower() if c.isalpha() or c in "0123456789")
        for user, text in rows(users)
    }
    actual = rows(approx_similar_subscribers(spark, data_dir))
    assert all(a < b for a, b, _ in actual)
    assert_nearly_all_similar_pairs(actual, texts)


def test_rare_ngram_filtering_of_large_buckets_preserves_all_matches(spark):
    rng = random.Random(6)
    texts = sorted(
        {
            "".join(rng.choices("abc𝒜", k=rng.randint(3, 12))) + "towerblocknumber1234"
            for _ in range(300)
        }
    )
    texts_df = create_small_df(spark, list(enumerate(texts)), "id bigint, text string")
    actual = rows(find_similar_texts(texts_df, max_small_bucket=1))
    assert actual == rows(find_similar_texts(texts_df, max_small_bucket=len(texts)))
    assert_nearly_all_similar_pairs(actual, {text: text for text in texts})
