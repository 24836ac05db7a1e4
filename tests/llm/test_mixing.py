"""Tests for temperature-based source mixing: exponent selection and sampling to the target weights."""

import numpy as np
import pytest

from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
)
from weightbook.llm import queries
from weightbook.llm.mixing import choose_temperature, mix_sources

SIZE_COUNTS = {100: 3, 2_000: 1, 90_000: 1}
EXPANDED_SIZES = np.repeat(list(SIZE_COUNTS), list(SIZE_COUNTS.values()))


def test_exponent_meets_entropy_target_unless_limited_by_max_epochs():
    uncapped = choose_temperature(
        SIZE_COUNTS, budget=1, min_entropy=0.8, max_epochs=1e6
    )
    weights = EXPANDED_SIZES**uncapped.exponent / uncapped.norm
    assert weights.sum() == pytest.approx(1) and -weights @ np.log(
        weights
    ) == pytest.approx(0.8 * np.log(5))

    capped = choose_temperature(SIZE_COUNTS, budget=1, min_entropy=0.8, max_epochs=4)
    epochs = (
        EXPANDED_SIZES**capped.exponent / capped.norm * capped.n_tokens / EXPANDED_SIZES
    )
    assert uncapped.exponent < capped.exponent < 1 and epochs.max() == pytest.approx(4)


def test_balanced_sources_are_not_reweighted_and_max_epochs_caps_budget():
    assert choose_temperature({50: 4}, budget=1, min_entropy=0.95, max_epochs=4) == (
        1,
        200,
        200,
    )
    assert choose_temperature({50: 1}, budget=9, min_entropy=0.95, max_epochs=2) == (
        1,
        50,
        100,
    )


def test_sampling_fills_quotas_in_epoch_order_regardless_of_partitioning(
    spark, strained
):
    sources = ["hot"] * 1_500 + ["mid"] * 300 + [None] * 60 + [""] * 30
    rows = [
        (i, generate_text(i, 5 + i % 30), None, source)
        for i, source in enumerate(sources)
    ]
    mixed_dfs = [
        mix_sources(
            make_documents_df(session, rows, partitions),
            budget=1.2,
            min_entropy=0.8,
            max_epochs=9,
            block_docs=16,
        )
        for session, partitions in ((spark, 1), (strained, 5))
    ]
    sample, stress_sample = (
        df.toArrow().sort_by([("doc_id", "ascending"), ("epoch", "ascending")])
        for df in mixed_dfs
    )
    assert sample == stress_sample

    total_tokens = sum(5 + i % 30 for i in range(len(sources)))
    by_source = sample.to_pandas().fillna({"source": "none"}).groupby("source")
    weights = by_source.source_weight.first()
    assert weights.sum() == pytest.approx(1) and -weights @ np.log(
        weights
    ) == pytest.approx(0.8 * np.log(4))
    assert (
        by_source.n_tokens.sum() - 1.2 * total_tokens * weights
    ).abs().max() <= 34 / 2 + 0.5
    assert by_source.position.mean().between(0.45, 0.55).all()

    downsampled = by_source.get_group("hot")
    upsampled = by_source.get_group("none").sort_values("position")
    assert (
        downsampled.doc_id.is_unique
        and len(downsampled) < 1_500
        and abs(downsampled.doc_id.mean() - 750) < 30
    )
    doc_counts = upsampled.doc_id.value_counts()
    epoch_orders = upsampled.groupby("epoch").doc_id.agg(tuple)
    assert (
        len(doc_counts) == 60
        and doc_counts.min() >= 2
        and doc_counts.max() - doc_counts.min() <= 1
    )
    assert upsampled.epoch.is_monotonic_increasing and epoch_orders[:-1].nunique() > 1


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, generate_text(1, 50_000))],
        )
    )
    mixed = mix_sources(docs)
    assert [doc_id for doc_id, in to_sorted_tuples(mixed, "doc_id")] == [
        3,
        3,
        4,
        5,
        6,
        7,
        None,
    ]
    assert mixed.columns == [*docs.columns, "n_tokens", "source_weight", "exponent"]
    assert (
        mix_sources(make_documents_df(spark, [])).isEmpty()
        and mix_sources(make_documents_df(spark, [(1, None)])).isEmpty()
    )


def test_query_leaves_balanced_corpus_unchanged(spark, medium_tables):
    docs = queries.read_corpus_table(spark, medium_tables, "documents")
    assert to_sorted_tuples(
        queries.source_mixture(spark, medium_tables), "doc_id"
    ) == to_sorted_tuples(docs, "doc_id")


def test_query_preserves_document_columns_in_sampled_rows(spark, tmp_path):
    docs = make_documents_df(
        spark,
        [
            (i, generate_text(i, 20), "aa", "small" if i < 10 else "large")
            for i in range(80)
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sampled_rows = to_sorted_tuples(
        queries.source_mixture(spark, str(tmp_path)), *docs.columns
    )
    assert len(set(sampled_rows)) < len(sampled_rows) == 80 and set(
        sampled_rows
    ) <= set(to_sorted_tuples(docs))
