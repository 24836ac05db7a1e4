"""Tests comparing substring deduplication with a brute-force sliding-window search."""

import random

import pytest

from tests.comparison import assert_matches_sql, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    replace_words,
    generate_text,
    split_words,
)
from weightbook.llm import queries, substrings
from weightbook.llm.substrings import remove_repeated_passages
from weightbook.settings import overridden
from weightbook.statements import load_statement


def brute_force_substring_dedup(
    texts_by_id: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts_by_id.items()):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if passage in seen else ()
            )
            seen.add(passage)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return deduplicated


@pytest.mark.parametrize("window", [7, 20])
@pytest.mark.parametrize(
    "session, rows_per_batch", [("spark", 10_000), ("strained", 1)]
)
def test_substring_dedup_matches_brute_force(
    request, monkeypatch, session, rows_per_batch, window
):
    monkeypatch.setattr(substrings, "SHARD_TEXT_BYTES", 20_000)
    monkeypatch.setattr(substrings, "BATCHES_AT_ONCE", 2)
    rng = random.Random(window)
    passage = split_words(generate_text(1, 300))
    long_text = generate_text(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 0, 63, 64, 5_000, 5_020, 5_041),
        "echo " * 300,
        *[generate_text(3, 30)] * 40,
    ]
    for i in range(60):
        spans = [
            (rng.randrange(280), rng.choice([window - 1, window, 90])) for _ in range(3)
        ]
        texts.append(
            "\n".join(
                [
                    generate_text(100 + i, i % 4),
                    *(" \t".join(passage[start : start + n]) for start, n in spans),
                ]
            )
        )
        texts.append(" ".join(rng.choices("abA", k=rng.randrange(120))))
    texts_by_id = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))

    docs = make_documents_df(
        request.getfixturevalue(session), texts_by_id.items(), partitions=5
    )
    with overridden(
        docs.sparkSession,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch},
    ):
        rows = remove_repeated_passages(docs, window).collect()
    assert {
        row.doc_id: split_words(row.text) for row in rows
    } == brute_force_substring_dedup(texts_by_id, window)
    for row in rows:
        original_words = split_words(texts_by_id[row.doc_id])
        removed_positions = {
            span.start + offset for span in row.spans for offset in range(span.length)
        }
        assert [
            word
            for pos, word in enumerate(original_words)
            if pos not in removed_positions
        ] == split_words(row.text)
        assert (row.n_words, row.n_removed) == (
            len(original_words),
            len(removed_positions),
        )
        assert removed_positions or row.text == texts_by_id[row.doc_id]


def test_window_spanning_factor_boundary_matches_another_source(spark):
    docs = make_documents_df(
        spark, enumerate(["a b c d", "c d e", " p\n\na b c d e\tq  r ", "s\n a b c "])
    )
    assert to_sorted_tuples(remove_repeated_passages(docs, window=3), "doc_id", "text")[
        2:
    ] == [(2, " p\n\nq  r "), (3, "s")]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [(1, "a b"), (1, "a b"), (2, "a b c"), (2, "a b c"), (None, "a b a b")],
        )
    )
    deduplicated_df = remove_repeated_passages(docs, window=2)
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, "a b"),
        (1, "a b"),
        (2, "c"),
        (2, "c"),
        (None, "a b"),
    ]
    assert deduplicated_df.columns == [*docs.columns, "n_removed", "spans"]
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
    assert to_sorted_tuples(
        remove_repeated_passages(make_documents_df(spark, [(1, ""), (2, None)])),
        "n_words",
    ) == [(0,), (0,)]


def test_query_matches_reference_sql(spark, medium_tables):
    assert_matches_sql(
        queries.substring_dedup(spark, medium_tables),
        load_statement("words_without_repeats"),
        medium_tables,
    )
