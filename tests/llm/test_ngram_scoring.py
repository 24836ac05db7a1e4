"""Tests comparing n-gram automaton scores with a per-token reference implementation of the smoothing formula."""

import math
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
    split_words,
)
from weightbook.llm import ngram_scoring, queries
from weightbook.llm.ngram_scoring import score_texts

END_TOKEN = " "


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int, prior: float) -> None:
        self.order, self.prior = order, prior
        self.counts = Counter(
            ngram[i:]
            for text in texts
            for ngram in self.grams(text)
            for i in range(len(ngram))
        )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.vocabulary)

    def grams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = (END_TOKEN, *split_words(text, lower=True), END_TOKEN)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram: tuple[str, ...]) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.total + 0.5 * (len(self.vocabulary) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.chance(ngram[1:])
        weight = self.prior * math.sqrt(context_count)
        return (
            (self.counts[ngram] + weight * backoff_prob) / (context_count + weight)
            if context_count
            else backoff_prob
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        base_score, score = (
            sum(math.log10(self.chance(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            base_score,
            score,
            self.total,
        )


@pytest.mark.parametrize("order, fan_in", [(1, 1_000), (2, 3), (4, 1_000)])
def test_scores_match_reference_across_blocks_fan_in_and_edge_cases(
    spark, monkeypatch, order, fan_in
):
    monkeypatch.setattr(ngram_scoring, "FAN_IN", fan_in)
    rng = random.Random(order)
    texts = [*EDGE_CASE_TEXTS * 2, generate_text(1, 5_000)]
    texts += [" ".join(rng.choices("abcdeAÉé", k=n % 300)) for n in range(0, 900, 7)]
    rows = [*enumerate(texts), (4, texts[4]), (None, "a b new")]
    train_mask = [doc_id is not None and doc_id % 3 > 0 for doc_id, _ in rows]
    reference = ReferenceNgramModel(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train],
        order,
        prior=2.0,
    )
    result_df = score_texts(
        with_conflicting_columns(make_documents_df(spark, rows)),
        F.col("doc_id") % 3 > 0,
        order,
        2.0,
        block_bytes=8_000,
    )
    assert_rows(
        result_df,
        [
            (doc_id, is_train, *reference.scores(text))
            for (doc_id, text), is_train in zip(rows, train_mask)
        ],
    )


@pytest.mark.parametrize(
    "history", [(), (END_TOKEN,), ("a",), (END_TOKEN, "a"), ("a", "b"), ("b", "new")]
)
def test_reference_probabilities_sum_to_one_for_any_history(history):
    reference = ReferenceNgramModel(["a b a", "a b c", "", "b"], order=3, prior=2.0)
    assert sum(
        reference.chance((*history, word)) for word in [*reference.vocabulary, "new"]
    ) == pytest.approx(1)


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_texts(make_documents_df(spark, []), F.lit(True)).isEmpty()
    assert to_sorted_tuples(
        score_texts(make_documents_df(spark, [(1, "a b")]), F.lit(False))
    ) == [(1, False, 3, 0, 0.0, 0.0, 0)]
    assert (
        score_texts(make_documents_df(spark, [(1, None)]), F.lit(True)).first().n_known
        == 1
    )


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_docs(
    spark, medium_tables
):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    reference = ReferenceNgramModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]],
        order=3,
        prior=32.0,
    )
    columns = [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "train_tokens",
    ]
    actual = to_sorted_tuples(queries.ngram_scores(spark, medium_tables), *columns)
    assert {row[0]: row[1] for row in actual} == held_out
    for row in actual[::10]:
        assert row[2:] == pytest.approx(reference.scores(texts[row[0]]), rel=1e-9)
    assert (
        sum(
            score - base_score
            for _, is_held_out, _, _, base_score, score, _ in actual
            if is_held_out
        )
        > 0
    )
