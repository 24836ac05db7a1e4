"""Tests that classifiers produce identical predictions after a save/load round trip."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)
from weightbook.llm.language import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_language,
)
from weightbook.llm.model_files import load_model, save_model
from weightbook.llm.quality import (
    FactorisationMachine,
    fit_quality_classifier,
    score_quality,
)


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    labelled_rows = [
        (i, generate_text(i, 30, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 6)
    ]
    return make_documents_df(
        spark, [*labelled_rows, *enumerate(EDGE_CASE_TEXTS, 100)]
    ).withColumn("quality", F.col("doc_id") % 2)


def test_language_identifier_round_trips(spark, docs, lake):
    fitted = fit_language_identifier(docs)
    save_model(spark, fitted, lake)
    loaded = load_model(spark, LanguageIdentifier, lake)
    assert to_sorted_tuples(identify_language(docs, loaded)) == to_sorted_tuples(
        identify_language(docs, fitted)
    )


def test_quality_classifier_round_trips_and_rejects_overwrite_or_wrong_type(
    spark, docs, lake
):
    fitted = fit_quality_classifier(docs, metadata=["lang"])
    save_model(spark, fitted, lake)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, fitted._replace(metadata=()), lake)
    with pytest.raises(ValueError, match="LanguageIdentifier"):
        load_model(spark, LanguageIdentifier, lake)

    loaded = load_model(spark, FactorisationMachine, lake)
    assert loaded.metadata == ("lang",)
    assert to_sorted_tuples(score_quality(docs, loaded)) == to_sorted_tuples(
        score_quality(docs, fitted)
    )
