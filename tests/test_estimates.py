"""Tests that compare approximate queries, which have no exact SQL equivalent, with the values they estimate."""

import pytest

from tests.comparison import run_sql, to_sorted_tuples
from weightbook.analytics import queries
from weightbook.analytics.sketches import PERCENTILES
from weightbook.statements import load_statement


@pytest.fixture(params=["large_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact_counts = run_sql(load_statement("exact_distinct_holdings"), tables)
    for actual, expected in zip(
        to_sorted_tuples(queries.approx_distinct_holdings(spark, tables)),
        exact_counts.to_pylist(),
        strict=True,
    ):
        expected = tuple(expected.values())
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    changes = run_sql(load_statement("monthly_changes"), tables)
    for actual, expected in zip(
        to_sorted_tuples(queries.approx_change_quantiles(spark, tables)),
        changes.to_pylist(),
        strict=True,
    ):
        month, tier, values = expected.values()
        assert actual[:3] == (month, tier, len(values))
        for percentile, estimate in zip(PERCENTILES, actual[3:], strict=True):
            assert (
                sum(value < estimate for value in values)
                <= (percentile + 0.5) / 100 * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (percentile - 0.5) / 100 * len(values) - 1
            )


def test_nearest_indices_match_brute_force_search(spark, tables):
    pairs = run_sql(load_statement("all_cosines"), tables).to_pylist()
    similarity_by_pair = {
        (pair["indice"], pair["neighbour"]): pair["similarity"] for pair in pairs
    }
    top_similarities = {
        (pair["indice"], pair["rank"]): pair["similarity"]
        for pair in pairs
        if pair["rank"] <= 3
    }

    actual = to_sorted_tuples(queries.nearest_indices(spark, tables))
    assert {
        (index, rank): similarity for index, _, rank, similarity in actual
    } == pytest.approx(top_similarities)
    assert [row[3] for row in actual] == pytest.approx(
        [similarity_by_pair[row[:2]] for row in actual]
    )
