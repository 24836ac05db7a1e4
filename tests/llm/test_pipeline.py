"""Per-stage and end-to-end tests for the corpus pipeline, using synthetic documents with known defects."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    with_conflicting_columns,
    make_documents_df,
    replace_words,
    needs_tokenizer,
    generate_text,
)

CLEAN_DOCS = [
    (i, generate_text(i, 120, lang), lang, f"s{min(i % 6, 2)}")
    for i, lang in enumerate(list(SYLLABLES) * 20)
]
DUPLICATE_PASSAGE = generate_text(99, 60)
DIRTY_DOCS = [
    (100, CLEAN_DOCS[0][1], "aa", "s0"),
    (101, replace_words(CLEAN_DOCS[1][1], 50), "bb", "s0"),
    (102, f"{generate_text(102, 70)}\n{DUPLICATE_PASSAGE}", "aa", "s0"),
    (103, f"{DUPLICATE_PASSAGE}\n{generate_text(103, 70)}", None, None),
    *[(104, generate_text(104, 30), "aa", "s0")] * 2,
    *((200 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS[:3])),
    (203, "αυτό είναι ένα κείμενο"),
]


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    return with_conflicting_columns(make_documents_df(spark, CLEAN_DOCS + DIRTY_DOCS))


def get_stage_diff(docs: DataFrame, stage_name: str) -> tuple[list[int], set[tuple]]:
    """Run a stage and return the IDs of dropped or modified input rows, and the new or modified output rows."""
    result_df = dict(corpus_pipeline.STAGES)[stage_name](docs.sparkSession, docs, "")
    assert result_df.dtypes == docs.dtypes
    unmatched_rows = list(map(tuple, docs.collect()))
    new_rows = set()
    for row in map(tuple, result_df.collect()):
        unmatched_rows.remove(row) if row in unmatched_rows else new_rows.add(row[:5])
    return sorted(row[0] for row in unmatched_rows), new_rows


def test_language_id_drops_unknown_languages(docs):
    assert get_stage_diff(docs, "language_id") == ([200, 201, 202, 203], set())


def test_near_dedup_keeps_one_document_per_cluster(docs):
    assert get_stage_diff(docs, "minhash_near_dedup") == ([100, 101, 104], set())


def test_substring_dedup_removes_later_occurrences(docs):
    remaining_text = generate_text(103, 70)
    expected = {
        (101, "editx50", "bb", "s0", 7),
        (103, remaining_text, None, None, len(remaining_text)),
    }
    assert get_stage_diff(docs, "substring_dedup") == ([100, 101, 103], expected)


def test_source_mixing_downsamples_largest_source(spark):
    dropped_ids, new_rows = get_stage_diff(
        with_conflicting_columns(make_documents_df(spark, [*CLEAN_DOCS, (200, None)])),
        "source_mixing",
    )
    # With two sources of 10 documents each, reaching 95% of maximum entropy caps the third at 19.5 of its 40.
    assert not new_rows and dropped_ids[-1] == 200 and len(dropped_ids[:-1]) == 20
    assert {CLEAN_DOCS[doc_id][3] for doc_id in dropped_ids[:-1]} == {"s2"}


@pytest.mark.parametrize("n_sources", [1, 7])
def test_source_mixing_leaves_balanced_sources_unchanged(spark, n_sources):
    rows = [
        (doc_id, text, lang, f"s{doc_id % n_sources}")
        for doc_id, text, lang, _ in CLEAN_DOCS
    ]
    assert get_stage_diff(make_documents_df(spark, rows), "source_mixing") == (
        [],
        set(),
    )


@needs_tokenizer
@pytest.mark.parametrize(
    "rows",
    [[], [*CLEAN_DOCS, *DIRTY_DOCS, (300, generate_text(300, 50_000), "aa", "s0")]],
    ids=["empty", "full"],
)
def test_each_stage_consumes_previous_stage_output(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    output_dir = Path(packed_df.inputFiles()[0].removeprefix("file://")).parents[2]
    doc_ids = [
        set(to_sorted_tuples(spark.read.parquet(f"{output_dir}/{name}/*"), "doc_id"))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert doc_ids[0] >= doc_ids[1] >= doc_ids[2] >= doc_ids[3] == doc_ids[4] and bool(
        doc_ids[4]
    ) == bool(rows)
    assert not doc_ids[2] & {(100,), (101,), (200,), (203,)}
