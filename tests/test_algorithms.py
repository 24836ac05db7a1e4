"""Tests comparing the scalable operators with brute-force implementations on random, skewed data."""

import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at, make_dataframe
from tests.comparison import assert_rows, to_sorted_tuples
from weightbook.operators import running
from weightbook.operators.correlation import compute_pair_moments
from weightbook.operators.graphs import connected_components, resolve_chain_ends
from weightbook.operators.joins import grid_join, lookup_join
from weightbook.operators.neighbours import nearest_by_cosine
from weightbook.operators.overlap import (
    group_identical_sets,
    find_similar_representatives,
)
from weightbook.operators.snapshots import join_latest_file_as_of


@pytest.fixture
def rng() -> random.Random:
    return random.Random(3)


def generate_skewed_key(rng: random.Random) -> str:
    return "hot" if rng.random() < 0.4 else f"k{rng.randrange(40)}"


def test_running_sums(any_session, rng):
    rows = [
        (generate_skewed_key(rng), i, rng.choice([None, -1, 2, 7])) for i in range(300)
    ]

    def sum_up_to(key: str, max_position: float) -> int | None:
        values = [
            value
            for row_key, i, value in rows
            if row_key == key and i <= max_position and value is not None
        ]
        return sum(values) if values else None

    input_df = make_dataframe(any_session, "key string, nth int, value bigint", rows)
    assert_rows(
        running.with_running_sums(input_df, ["key"], ["nth"], so_far=F.col("value")),
        [
            (key, i, value, sum_up_to(key, i), sum_up_to(key, np.inf))
            for key, i, value in rows
        ],
    )


def test_exact_medians_and_percentiles(any_session, rng):
    rows = [(generate_skewed_key(rng), float(rng.randrange(25))) for _ in range(300)]
    counts_df = (
        make_dataframe(any_session, "key string, value double", rows)
        .groupBy("key", "value")
        .count()
    )
    cumulative_df = running.with_cumulative_counts(counts_df, ["key"], "value")
    groups = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }
    assert_rows(
        cumulative_df.groupBy("key").agg(
            running.median_from_counts("value"),
            running.percentile_from_counts("value", 75),
        ),
        [
            (key, np.median(values), np.percentile(values, 75, method="inverted_cdf"))
            for key, values in groups.items()
        ],
    )


def test_as_of_join_selects_latest_file(any_session, rng):
    files = [
        (
            generate_skewed_key(rng),
            f"f{rng.random()}",
            timestamp_at(1, rng.randrange(12)),
        )
        for _ in range(90)
    ]
    probes = [
        (generate_skewed_key(rng), i, timestamp_at(1, rng.randrange(12)))
        for i in range(120)
    ]

    def get_latest_file(key: str, as_of: object) -> str | None:
        candidates = sorted(
            (path, modified_at)
            for file_key, path, modified_at in files
            if file_key == key and modified_at <= as_of
        )
        return max(candidates, key=lambda file: file[1])[0] if candidates else None

    result_df = join_latest_file_as_of(
        make_dataframe(any_session, "key string, nth int, time timestamp_ntz", probes),
        make_dataframe(
            any_session,
            "key string, file_path string, modified_at timestamp_ntz",
            files,
        ),
        ["key"],
        "time",
    )
    assert_rows(
        result_df,
        [
            (
                key,
                i,
                as_of,
                get_latest_file(key, as_of),
                get_latest_file(key, timestamp_at(9)),
            )
            for key, i, as_of in probes
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("known", ["hot", "unused"])
def test_salted_lookup_join_matches_plain_join(strained, rng, how, known):
    input_df = make_dataframe(
        strained,
        "key string, a int",
        [(None, 0), *((generate_skewed_key(rng), i % 50) for i in range(90))],
    )
    lookup_df = make_dataframe(
        strained,
        "key string, b int",
        [(None, 0), (known, 1), (known, 2), *((f"k{n}", n) for n in range(20))],
    )
    assert_rows(
        lookup_join(input_df, lookup_df, ["key"], how),
        input_df.join(lookup_df, "key", how),
    )


def test_grid_join_matches_inner_join(any_session, rng):
    left, right = (
        [(generate_skewed_key(rng), rng.randrange(30)) for _ in range(70)]
        for _ in range(2)
    )
    input_dfs = make_dataframe(any_session, "key string, a int", left), make_dataframe(
        any_session, "key string, b int", right
    )
    assert_rows(
        grid_join(*input_dfs, ["key"]),
        [(key, a, b) for key, a in left for right_key, b in right if key == right_key],
    )


def test_grid_join_spreads_hot_key_across_partitions(strained):
    input_df = make_dataframe(
        strained, "key string, a int", [("hot", i) for i in range(60)]
    )
    joined_df = grid_join(input_df, input_df.toDF("key", "b"), ["key"])
    partition_sizes = Counter(
        to_sorted_tuples(joined_df.select(F.spark_partition_id()))
    )
    assert partition_sizes.total() == 60 * 60
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_connected_components_of_chains_stars_and_cycles(any_session, rng):
    nodes = rng.sample(range(1_000), 260)
    chain = nodes[:130]
    star = nodes[130:250]
    cycle = nodes[250:]
    edges = [
        *itertools.pairwise(chain),
        *((max(star), node) for node in star),
        *itertools.pairwise(cycle * 2),
        (5_000, 5_000),
    ]
    assert_rows(
        connected_components(make_dataframe(any_session, "a int, b int", edges)),
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
            if node != min(component)
        ],
    )


def test_resolves_chain_ends_and_returns_null_for_cycles(any_session):
    acyclic = {**{node: node + 1 for node in range(37)}, 50: 20}
    cyclic = {100: 101, 101: 102, 102: 100, 99: 100, 200: 200}
    resolved_df = resolve_chain_ends(
        make_dataframe(
            any_session, "node int, successor int", {**acyclic, **cyclic}.items()
        )
    )
    assert_rows(
        resolved_df.select("node", "end", "steps"),
        [
            *((node, 37, 38 - successor) for node, successor in acyclic.items()),
            *((node, None, None) for node in cyclic),
        ],
    )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8])
def test_finds_all_set_pairs_meeting_jaccard_threshold(any_session, rng, threshold):
    base_sets = [rng.sample(range(1, 60), rng.randint(1, 14)) for _ in range(12)]
    sets = {
        set_id: {0, *(member for member in rng.choice(base_sets) if rng.random() < 0.8)}
        for set_id in range(70)
    }
    representatives = {
        set_id: min(other_id for other_id in sets if sets[other_id] == sets[set_id])
        for set_id in sets
    }
    members_df = make_dataframe(
        any_session,
        "set_id int, member int",
        [(set_id, member) for set_id in sets for member in sets[set_id]],
    )

    groups_df = group_identical_sets(members_df)
    assert (
        dict(to_sorted_tuples(groups_df, "set_id", "representative")) == representatives
    )
    ids_by_size = sorted(
        set(representatives.values()), key=lambda set_id: (len(sets[set_id]), set_id)
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(ids_by_size, 2)
    ]
    expected = [
        (a, b, n_common, n_common / n_union)
        for a, b, n_common, n_union in pairs
        if n_common / n_union >= threshold
    ]
    assert expected
    assert_rows(
        find_similar_representatives(members_df, groups_df, threshold), expected
    )


@pytest.mark.parametrize("accuracy", [1.0, 0.8])
def test_nearest_neighbours_meet_accuracy_bound(any_session, accuracy):
    np_rng = np.random.default_rng(5)
    weights = np_rng.lognormal(size=(120, 90)) * (
        np_rng.random((120, 90)) < 0.7 / np.arange(1, 91) ** 0.8
    )
    weights[:15] = weights[15] + np.eye(90)[0]
    weights[-1], weights[:, -1] = 0, np.eye(120)[-1]
    unit_vectors = weights / np.maximum(
        np.linalg.norm(weights, axis=1, keepdims=True), 1e-300
    )
    cosines = unit_vectors @ unit_vectors.T * (1 - np.eye(120))
    entries = [
        (int(row), int(column), weights[row, column])
        for row, column in np.argwhere(weights)
    ]

    vectors_df = make_dataframe(
        any_session, "vector_id int, feature int, weight double", entries
    )
    actual = to_sorted_tuples(nearest_by_cosine(vectors_df, 3, accuracy))
    assert (
        len(actual)
        == len({row[:2] for row in actual})
        == np.minimum((cosines > 0).sum(axis=1), 3).sum()
    )
    for vector_id, neighbour_id, rank, similarity in actual:
        assert similarity == pytest.approx(cosines[vector_id, neighbour_id])
        assert similarity >= accuracy * np.sort(cosines[vector_id])[-rank] - 1e-9


def test_pair_moments_use_only_common_days(any_session, rng):
    series = {
        (group, f"s{i}"): {
            day: 1e4 + rng.gauss(0, 0.01)
            for day in rng.sample(range(12), rng.randint(1, 12))
        }
        for group, size in {"large": 14, "small": 3, "lone": 1}.items()
        for i in range(size)
    }
    expected = []
    for left_key, right_key in itertools.combinations(sorted(series), 2):
        common_days = series[left_key].keys() & series[right_key].keys()
        if left_key[0] == right_key[0] and len(common_days) > 1:
            a, b = (
                [series[key][day] for day in common_days]
                for key in (left_key, right_key)
            )
            expected.append(
                (
                    *left_key,
                    right_key[1],
                    len(common_days),
                    statistics.covariance(a, b),
                    *map(statistics.stdev, (a, b)),
                )
            )

    rows = [
        (*key, list(points), list(points.values())) for key, points in series.items()
    ]
    input_df = any_session.createDataFrame(
        rows, "group string, name string, days array<int>, values array<double>"
    )
    assert_rows(compute_pair_moments(input_df), expected)
