"""Tests for language identification: held-out accuracy, calibration and rejection."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
)
from weightbook.llm import queries
from weightbook.llm.language import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_language,
)
from weightbook.llm.training import bounded_sample

LABELLED_DOCS = [
    (i, generate_text(i, 40, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 30)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    invalid_rows = [(None, text, "zz") for text in (None, "", "12 34")] + [
        (None, generate_text(0, 9), None)
    ]
    return fit_language_identifier(
        with_conflicting_columns(make_documents_df(spark, LABELLED_DOCS + invalid_rows))
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_tables):
    predictions = queries.language_id(spark, medium_tables).toArrow().to_pandas()
    held_out = predictions.merge(
        pq.read_table(f"{medium_tables}/documents.parquet").to_pandas()
    ).query("held_out")
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert (
        0.25 < len(held_out) / len(predictions) < 0.42
        and predictions.score.between(0, 1).all()
    )
    assert (
        accuracy >= 0.98
        and abs(held_out.score.mean() - accuracy) < 0.02
        and held_out.accepted.mean() >= 0.99
    )


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(model):
    texts = [
        f"{generate_text(1, 2_000, 'aa')} {generate_text(2, 60_000, 'bb')}",
        generate_text(3, 9, "cc").upper().replace(" ", "!! "),
    ]
    languages, _, accepted = model.predict(pa.array(texts), min_score=0.5)
    assert (
        model.languages == list(SYLLABLES)
        and languages == ["bb", "cc"]
        and accepted.all()
    )


def test_rejects_unknown_languages_and_low_confidence_predictions(model):
    unknown = pa.array(
        ["αυτό είναι ένα κείμενο", "quickly jumping foxes vex my dog", "これは文章です"]
    )
    languages, _, accepted = model.predict(unknown, min_score=0.0)
    assert set(languages) <= set(SYLLABLES) and not accepted.any()
    assert not model.predict(pa.array(["s"]), min_score=1.0)[2].any()


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (9, "kalo mitu"),
                (9, "kalo mitu"),
                (None, "bergung"),
            ],
        )
    )
    identified = identify_language(docs, model)
    rows = to_sorted_tuples(identified, "doc_id", "lang_pred", "score", "accepted")
    assert [row for row in rows if row[1] == "und"] == [
        (doc_id, "und", 0.0, False) for doc_id in (0, 1, 2, 5)
    ]
    assert rows[-3] == rows[-2] and [row[1] for row in rows[-2:]] == ["aa", "bb"]
    assert identified.columns == [*docs.columns, "lang_pred"]
    assert identify_language(docs.where("doc_id < 0"), model).isEmpty()


@pytest.mark.parametrize(
    "n_rows, answer", [(0, ("und", 0.0, False)), (1, ("aa", 1.0, True))]
)
def test_fits_on_empty_or_single_row_input(spark, n_rows, answer):
    fitted_model = fit_language_identifier(
        make_documents_df(spark, LABELLED_DOCS[:n_rows])
    )
    identified = identify_language(
        make_documents_df(spark, LABELLED_DOCS[:1]), fitted_model
    )
    assert to_sorted_tuples(identified, "lang_pred", "score", "accepted") == [answer]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(i, f"text {i:04}", "rare" if i < 3 else "common") for i in range(500)] * 2
    input_dfs = [
        make_documents_df(spark, rows, partitions).select("text", "lang")
        for partitions in (1, 5)
    ]
    samples = [
        bounded_sample(df, max_rows=10, max_bytes=1_000, balance="lang")
        for df in input_dfs
    ]
    assert (
        samples[0] == samples[1]
        and sorted(samples[0]["lang"].to_pylist()) == ["common"] * 7 + ["rare"] * 3
    )
    assert len(bounded_sample(input_dfs[0], max_rows=10, max_bytes=40)) == 4
