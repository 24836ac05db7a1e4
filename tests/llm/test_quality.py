"""Tests for the factorisation machine: held-out accuracy, pairwise interactions and the linear-time identity."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
)
from weightbook.llm import quality, queries


def test_predicts_held_out_labels(spark, medium_tables):
    scores_pdf = queries.quality_scores(spark, medium_tables).toArrow().to_pandas()
    held_out_pdf = scores_pdf.merge(
        pq.read_table(f"{medium_tables}/labels.parquet").to_pandas()
    ).query("held_out")
    assert scores_pdf.doc_id.is_unique and scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9


def test_score_matches_explicit_sum_of_pairwise_interactions():
    rng = np.random.default_rng(1)
    linear, factors = (
        rng.normal(0, 0.1, (quality.N_FEATURES, width)) for width in (1, quality.RANK)
    )
    features = quality.featurise(pa.array([generate_text(1, 30)]), pa.array([[5, -9]]))
    entries = list(zip(features.numbers, features.values))
    logit = 0.2 + sum(linear[i, 0] * value for i, value in entries)
    logit += sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(entries, 2)
    )
    model = quality.FactorisationMachine(np.array(0.2), linear, factors)
    assert model.forward(features)[0] == pytest.approx([1 / (1 + np.exp(-logit))])


def test_learns_xor_interaction_between_words_and_metadata(spark):
    rows = [
        (i, f"{('left', 'well')[i % 2]} {generate_text(i, 1)}", None, f"s{i // 2 % 2}")
        for i in range(4_000)
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "quality", (F.col("doc_id") % 4).isin(0, 3).cast("int")
    )
    model = quality.fit_quality_classifier(
        docs.where("doc_id >= 200"), metadata=["source"]
    )
    scored_rows = to_sorted_tuples(
        quality.score_quality(docs.where("doc_id < 200"), model), "quality", "score"
    )
    assert np.mean([label == (score > 0.5) for label, score in scored_rows]) >= 0.95


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, f"{long_text} {'### ' * 50_000}"]),
        (8, long_text),
        (None, long_text),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "quality", F.col("doc_id") % 3
    )
    model = quality.fit_quality_classifier(docs, metadata=["lang"])
    scored_df = quality.score_quality(docs, model)
    scores = [score for _, score in to_sorted_tuples(scored_df, "doc_id", "score")]
    assert (
        all(0 <= score <= 1 for score in scores) and scored_df.columns == docs.columns
    )
    assert scores[0] == scores[1] and scores[8] == scores[9] == scores[11] != scores[10]
    assert quality.score_quality(docs.where("doc_id < 0"), model).isEmpty()

    untrained_model = quality.fit_quality_classifier(docs.where("quality = 2"))
    assert set(
        to_sorted_tuples(quality.score_quality(docs, untrained_model), "score")
    ) == {(0.5,)}
