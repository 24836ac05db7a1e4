"""Tests for MinHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    replace_words,
    generate_text,
    get_shingles,
    reference_connected_components,
    split_words,
)
from weightbook.llm import minhash, queries
from weightbook.llm.minhash import MinHash, near_duplicates
from weightbook.llm.tasks import with_grid
from weightbook.statements import load_statement


def brute_force_dedup(texts: dict[int, str | None], scheme: MinHash) -> list[tuple]:
    shingles = {
        doc_id: get_shingles(text, scheme.shingle_words)
        for doc_id, text in texts.items()
    }
    edges = [
        (left, right)
        for left, right in combinations(filter(shingles.get, shingles), 2)
        if 100 * (n_shared := len(shingles[left] & shingles[right]))
        >= scheme.min_percent * (len(shingles[left]) + len(shingles[right]) - n_shared)
    ]
    return [
        (node, len(shingles[node]), root, node == root)
        for node, root in reference_connected_components(shingles, edges).items()
    ]


@pytest.mark.parametrize(
    "session, scheme", [("spark", MinHash()), ("strained", MinHash(3, 85))]
)
def test_groups_match_brute_force_when_split_into_slices(
    request, monkeypatch, session, scheme
):
    monkeypatch.setattr(minhash, "SLICE_VALUES", 8_000)
    rng = random.Random(1)
    base_text = generate_text(1, 100)
    chain_words = split_words(generate_text(2, 300))
    long_text = generate_text(3, 40_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "ONE",
            "É",
            "é",
            "two",
            "two words two",
            long_text,
            replace_words(long_text, 39_000),
            generate_text(3, 30_000),
        ],
        *[generate_text(4, 50)] * 30,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)),
    ]
    # Add near-duplicates on both sides of the threshold, some of them linked only transitively.
    for i in range(60):
        variant = replace_words(
            base_text, *rng.sample(range(100), rng.randint(1, 3)), mark=i
        )
        texts += [
            variant,
            replace_words(variant, *rng.sample(range(100), 2), mark=f"{i}b"),
        ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = make_documents_df(request.getfixturevalue(session), texts_by_id.items())
    assert_rows(near_duplicates(docs, scheme), brute_force_dedup(texts_by_id, scheme))


def test_skewed_bucket_of_templated_pages_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    grid_inputs = []
    monkeypatch.setattr(minhash, "SLICE_VALUES", 8_000)
    monkeypatch.setattr(
        minhash,
        "with_grid",
        lambda df, *args: grid_inputs.append(df) or with_grid(df, *args),
    )
    texts = {
        i: f"{generate_text(0, 100)} {generate_text(1 + i, 20)}" for i in range(400)
    }
    texts |= {1_000 + i: replace_words(texts[i], 119) for i in range(10)}
    assert_rows(
        near_duplicates(make_documents_df(spark, texts.items())),
        brute_force_dedup(texts, MinHash()),
    )
    assert grid_inputs[0].select("doc_id").distinct().count() <= 20


def test_handles_edge_case_rows_and_links_pair_at_threshold(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c f"),
        (None, "a b c d"),
        (4, None),
    ]
    result = near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)),
        MinHash(shingle_words=1),
    )
    singletons = [(3, 4, 3, True), (None, 4, None, True), (4, 0, 4, True)]
    assert_rows(
        result, [(1, 4, 1, True), (1, 4, 1, True), (2, 5, 1, False), *singletons]
    )
    assert near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_signature_agreement_estimates_jaccard_similarity():
    scheme = MinHash()
    texts = [
        generate_text(seed, n_words) for seed in range(100) for n_words in (104, 204)
    ]
    signatures = scheme.signatures(scheme.shingle_sets(pa.array(texts)))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.5, abs=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.25 / scheme.n_hashes), rel=0.25)


def test_query_matches_reference_sql(spark, medium_tables):
    result = queries.minhash_near_dedup(spark, medium_tables)
    assert_matches_sql(result, load_statement("near_duplicate_groups"), medium_tables)
