"""Tests for fingerprint similarity against the exact Jaccard similarity of shingle sets."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
    get_shingles,
)
from weightbook.llm.fingerprints import Fingerprinter, as_hex, with_fingerprints


@pytest.mark.parametrize(
    "scheme", [Fingerprinter(), Fingerprinter(shingle_words=2, bins=512, bits=1)]
)
def test_similarity_is_unbiased_jaccard_estimate_for_sparse_and_dense_texts(
    spark, scheme
):
    pairs = []
    for i in range(300):
        n_words = (12, 80, 1500)[i % 3]
        overlap = i % 10 / 9
        prefix = generate_text(i, round(overlap * n_words))
        n_unique = round((1 - overlap) * n_words)
        pairs.append(
            (
                i,
                f"{prefix} {generate_text(1000 + i, n_unique)}",
                f"{prefix} {generate_text(2000 + i, n_unique)}",
            )
        )
    similarity = scheme.likeness(
        scheme.fingerprint("one"), scheme.fingerprint("other")
    ).alias("likeness")
    estimates = np.array(
        to_sorted_tuples(
            make_dataframe(spark, "nth int, one string, other string", pairs).select(
                "nth", similarity
            )
        )
    )[:, 1]

    shingle_sets = [
        [get_shingles(text, scheme.shingle_words) for text in pair[1:]]
        for pair in pairs
    ]
    errors = (
        estimates
        - [len(left & right) / len(left | right) for left, right in shingle_sets]
    ).reshape(-1, 3)
    assert np.abs(errors).max() < 0.16 and np.abs(errors.mean(axis=0)).max() < 0.02
    assert estimates.min() == 0 and (estimates[9::10] == 1).all()


def test_distinct_single_word_texts_do_not_collide_in_all_bins(spark):
    scheme = Fingerprinter()
    similarity = scheme.likeness(
        scheme.fingerprint(F.col("id").cast("string")),
        scheme.fingerprint(F.lit("word")),
    )
    assert spark.range(200).agg(F.max(similarity)).first()[0] < 0.1


def test_handles_edge_case_rows_without_python_udfs(spark, capsys):
    long_text = generate_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        long_text,
        f"{generate_text(1, 30_000)} {generate_text(2, 30_000)}",
    ]
    docs = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    result = with_fingerprints(docs)
    fingerprints = [
        value
        for _, value in to_sorted_tuples(
            result.select("doc_id", as_hex(F.col("fingerprint")).alias("hex"))
        )
    ]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        4,
        9,
        9,
        11,
    ]
    assert all(re.fullmatch("[0-9a-f]{256}", value) for value in fingerprints)
    assert result.columns == docs.columns and with_fingerprints(docs.limit(0)).isEmpty()
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="power of two"):
        Fingerprinter(bins=100)
