"""Tests for NN-descent deduplication against a brute-force comparison of synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_rows, to_sorted_tuples
from tests.llm.corpus import with_conflicting_columns, reference_connected_components
from weightbook.llm import embedding_dedup
from weightbook.llm.embedding_dedup import NNDescent, find_near_duplicate_vectors
from weightbook.operators.joins import build_lookup


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in components.items()
    ]


def test_matches_brute_force_for_pairs_chains_duplicates_and_clusters_exceeding_neighbour_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "SLICE_VECTORS", 200)
    rng = np.random.default_rng(1)

    def make_cluster(centre: np.ndarray, n: int, noise: float) -> np.ndarray:
        return centre + noise * rng.normal(size=(n, 32))

    base_vectors = rng.normal(size=(300, 32))
    angles = np.arange(12)[:, None] * 0.3
    clusters = [
        make_cluster(base_vectors[:40], 40, 0.15),
        make_cluster(base_vectors[40], 260, 0.02),
        make_cluster(base_vectors[41], 240, 0.27),
        make_cluster(base_vectors[42], 9, 0)
        * np.array([[1], [1], [1], [1], [2], [2], [4], [8], [1e30]]),
        make_cluster(base_vectors[43], 20, 0.01),
        make_cluster(make_cluster(base_vectors[43], 1, 0.25), 20, 0.01),
        np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
    ]
    vectors = rng.permutation(np.vstack([base_vectors, *clusters])).astype(np.float32)
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(vectors))), NNDescent(miss_rate=1e-4)
    )
    assert_rows(result, [(*row, 1.0) for row in brute_force_dedup(vectors)])


def test_vector_with_single_link_to_large_cluster_joins_its_component(spark):
    rng = np.random.default_rng(3)
    n_duplicates = 8_000
    n_outliers = 40
    centre = np.eye(64)[0]
    duplicates = centre + 0.015 * rng.normal(size=(n_duplicates, 64))
    directions = rng.normal(size=(n_outliers, 64)) * (1 - centre)
    duplicates, directions = (
        rows / np.linalg.norm(rows, axis=1, keepdims=True)
        for rows in (duplicates, directions)
    )
    # Rotate each outlier away from the centre until only one near-duplicate is within the similarity threshold.
    parallel = duplicates @ centre
    orthogonal = directions @ duplicates.T
    max_angles = np.arctan2(orthogonal, parallel) + np.arccos(
        0.9 / np.hypot(orthogonal, parallel)
    )
    angles = np.sort(max_angles)[:, -2:].mean(axis=1, keepdims=True)
    vectors = np.vstack(
        [duplicates, np.cos(angles) * centre + np.sin(angles) * directions]
    ).astype(np.float32)

    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(vectors)))
    )
    _, n_links, components = np.array(
        to_sorted_tuples(result, "vec_id", "n_links", "component_id")
    ).T
    is_linked = components[n_duplicates:] == 0
    neighbours = max_angles.argmax(axis=1)
    buckets = np.array(NNDescent().buckets(len(vectors), 0, pa.array(list(vectors)))[0])
    shares_bucket = (buckets[n_duplicates:] == buckets[neighbours]).any(axis=1)
    assert (
        shares_bucket.mean() >= 0.95
        and is_linked[shares_bucket].sum() == shares_bucket.sum()
    )
    assert (n_links[n_duplicates:] == is_linked).all() and not components[
        :n_duplicates
    ].any()
    assert (
        n_links[:n_duplicates]
        == n_duplicates - 1 + np.bincount(neighbours[is_linked], minlength=n_duplicates)
    ).all()


def test_nn_descent_recovers_links_missed_by_lsh_and_audit_reports_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BUCKET_VECTORS", 40)
    vectors = np.random.default_rng(2).normal(size=(600, 6)).astype(np.float32)
    true_links = np.array([row[1] for row in brute_force_dedup(vectors)])
    recalls = []
    for search_params in (
        {"max_steps": 0, "max_passes": 1},
        {"max_steps": 2, "max_passes": 2},
    ):
        result = find_near_duplicate_vectors(
            make_embeddings_df(spark, list(enumerate(vectors))),
            NNDescent(neighbours=10, miss_rate=0.5, **search_params),
        )
        _, n_links, audited_recall = np.array(
            to_sorted_tuples(result, "vec_id", "n_links", "audited_recall")
        ).T
        assert (n_links <= true_links).all()
        assert audited_recall[0] == pytest.approx(
            (n_links[true_links > 0] / true_links[true_links > 0]).mean()
        )
        recalls.append(audited_recall[0])
    assert recalls[0] < 0.8 and recalls[1] > 0.98


def test_audit_sample_size_scales_with_row_count(spark):
    vectors = np.random.default_rng(4).normal(size=(5_000, 48)).astype(np.float32)
    embeddings = make_embeddings_df(
        spark, list(enumerate(np.vstack([vectors, 2 * vectors])))
    )
    nodes = build_lookup(
        embeddings.toDF("node", "vector").withColumn("weight", F.lit(1).cast("bigint")),
        n_nodes=F.count("*"),
    )
    link_counts = to_sorted_tuples(
        embedding_dedup._sample_exact_link_counts(nodes, NNDescent(audit_queries=10)),
        "n_true",
    )
    assert len(link_counts) == pytest.approx(10_000 / 50, rel=0.25) and set(
        link_counts
    ) == {(1,)}


def test_recall_is_null_when_audit_finds_no_links(spark):
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, [(0, [1, 0]), (1, [0, 1])])
    )
    assert_rows(result, [(0, 0, 0, True, None), (1, 0, 1, True, None)])
    assert dict(result.dtypes)["audited_recall"] == "double"


def test_handles_edge_case_rows(strained):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, math.inf],
    ]
    valid_rows = [
        (10, [1, 0]),
        (10, [1, 0]),
        (11, [3, 0.1]),
        (12, [1, 0, 0]),
        (13, [-1, 0]),
        (None, [1, 0]),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(
            make_embeddings_df(strained, [*enumerate(invalid_vectors), *valid_rows])
        )
    )
    expected_similar = [
        (10, 1, 10, True),
        (10, 1, 10, True),
        (11, 1, 10, False),
        (None, 0, None, True),
    ]
    assert_rows(
        result.drop("audited_recall"),
        [*((node, 0, node, True) for node in [*range(8), 12, 13]), *expected_similar],
    )


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
