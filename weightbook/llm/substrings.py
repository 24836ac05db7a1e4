"""Substring deduplication using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

The corpus, split into blocks of words, serves as its own reference. A sharded index of all windows in all blocks
finds the earlier blocks that share a window with a document; no other block can yield a long enough factor.
The document is then greedily factorised against those blocks and its own prefix, comparing words rather than hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.llm import arrays
from weightbook.llm.columns import (
    evaluate_once,
    text_or_empty,
    unwrap_columns,
    extract_words,
    wrap_columns,
)
from weightbook.llm.tasks import batch_column, limit_resource_usage, map_batches
from weightbook.operators.joins import lookup_join
from weightbook.scratch import materialize

# Number of windows per reference block. Blocks overlap so that no window is split at a block boundary.
BLOCK_WINDOWS = 64
# Bytes of input text per index shard.
SHARD_TEXT_BYTES = 4 << 20
# Number of Arrow batches of postings that a shard processes at a time.
BATCHES_AT_ONCE = 64

POSTINGS_SCHEMA = (
    "shard int, hashes binary, doc_ids binary, blocks binary, resolved binary"
)
REFERENCES_SCHEMA = "doc_id bigint, source bigint, block bigint"
PARSE_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<start: bigint, length: bigint>>, rest binary"


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also starts earlier in the corpus.

    "Earlier" means a smaller ``doc_id`` or an earlier position in the same document, always based on the original
    input, so the first occurrence of a passage is kept. Words are compared exactly; whitespace is ignored when
    matching and preserved in the remaining text. Adds ``n_words``, ``n_removed`` and the removed ``spans``, each
    with a zero-based ``start`` and a ``length`` in words.

    Null text stays null and has zero words. Texts are never truncated. Rows with the same id are not matched
    against each other, so duplicate rows get identical results. A row with a null id is compared only with
    itself. All rows are preserved, as are all columns that do not share a name with a new one.
    """
    doc_id = F.col("doc_id").cast("bigint")
    with limit_resource_usage(docs.sparkSession):
        references = _find_reference_blocks(
            docs.select(doc_id, "text").dropna(), window
        )
    blocks = F.coalesce("blocks", F.array().cast("array<string>"))
    parsed = batch_column(
        partial(_parse_texts, window), PARSE_SCHEMA, text_or_empty("row.text"), blocks
    )
    return unwrap_columns(
        wrap_columns(docs, doc_id=doc_id)
        .join(references.hint("merge"), "doc_id", "left")
        .select("row", parsed.alias("parse")),
        text=F.coalesce(F.col("parse.rest").cast("string"), "row.text"),
        **{name: F.col("parse")[name] for name in ("n_words", "n_removed", "spans")},
    )


def _find_reference_blocks(docs: DataFrame, window: int) -> DataFrame:
    """For each ``doc_id``, collect ``blocks`` from earlier documents that cover every window it shares with them.

    Each window references one block, however many contain it, so the list is bounded by the document's length.
    """
    n_shards = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // SHARD_TEXT_BYTES + 1
    postings = map_batches(
        docs, partial(_build_postings, window, n_shards), POSTINGS_SCHEMA
    )
    references = materialize(
        postings.groupBy("shard")
        .applyInArrow(_resolve_shard, REFERENCES_SCHEMA)
        .distinct()
    )

    def extract_block(words: Column, block: Column) -> Column:
        span = F.slice(
            words, (block * BLOCK_WINDOWS + 1).cast("int"), BLOCK_WINDOWS + window - 1
        )
        return F.struct(block.alias("block"), F.array_join(span, " ").alias("words"))

    required_blocks = references.groupBy("source").agg(
        F.collect_set("block").alias("wanted")
    )
    sources = docs.withColumnRenamed("doc_id", "source").join(
        required_blocks.hint("merge"), "source"
    )
    source_blocks = evaluate_once(
        extract_words("text"),
        lambda words: F.transform("wanted", lambda block: extract_block(words, block)),
    )
    reference_blocks = lookup_join(
        references,
        sources.select("source", F.inline_outer(source_blocks)),
        ["source", "block"],
    )
    return reference_blocks.groupBy("doc_id").agg(
        F.collect_list("words").alias("blocks")
    )


def _find_duplicate_hashes(
    hashes: np.ndarray, *order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate hashes and of each one's first occurrence, according to the ``order`` keys."""
    by_hash = np.argsort(hashes)
    sizes = np.diff(arrays.run_offsets(hashes[by_hash]))
    repeated, sizes = by_hash[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    repeated = repeated[
        np.lexsort(
            [*(key[repeated] for key in reversed(order)), arrays.segment_ids(sizes)]
        )
    ]
    originals = np.repeat(repeated[arrays.lengths_to_offsets(sizes)[:-1]], sizes)
    return repeated[repeated != originals], originals[repeated != originals]


def _build_references(
    hashes: np.ndarray, doc_ids: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct `REFERENCES_SCHEMA` rows linking duplicate windows to their first block, and those windows' indices."""
    duplicates, originals = _find_duplicate_hashes(hashes, doc_ids, blocks)
    references = np.column_stack(
        [doc_ids[duplicates], doc_ids[originals], blocks[originals]]
    )[doc_ids[duplicates] != doc_ids[originals]]
    references = references[np.lexsort(references.T)]
    is_first = np.ones(len(references), bool)
    is_first[1:] = (references[1:] != references[:-1]).any(axis=1)
    return references[is_first], duplicates


def _build_postings(
    window: int, n_shards: int, ids: pa.Array, texts: pa.Array
) -> tuple:
    """Build the index postings for a batch, with one row per shard.

    Duplicate windows within the batch are resolved map-side, so even the most frequent passage reaches its shard
    only once per batch. Their references are sent with the postings and pass through the shards unchanged.
    """
    words = arrays.split_words(texts)
    hashes, rows, starts = words.windows(window)
    doc_ids = ids.to_numpy()[rows]
    blocks = ((starts - words.bounds[rows]) // BLOCK_WINDOWS).astype(np.int32)
    references, duplicates = _build_references(hashes, doc_ids, blocks)

    unique_indices = np.delete(np.arange(len(hashes)), duplicates)
    shards = arrays.assign_shards(hashes, n_shards)
    unique_indices = unique_indices[np.argsort(shards[unique_indices], kind="stable")]
    offsets = arrays.run_offsets(shards[unique_indices])
    return (
        shards[unique_indices[offsets[:-1]]].astype(np.int32),
        *(
            arrays.to_binaries(column[unique_indices], offsets)
            for column in (hashes, doc_ids, blocks)
        ),
        arrays.to_binaries(
            references, np.linspace(0, len(references), len(offsets), dtype=np.int64)
        ),
    )


def _resolve_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve postings to references. Any earlier occurrence of a window suffices, so state keeps only the earliest."""
    state = {
        "hashes": np.zeros(0, np.uint64),
        "doc_ids": np.zeros(0, np.int64),
        "blocks": np.zeros(0, np.int32),
    }
    while batch_group := list(islice(batches, BATCHES_AT_ONCE)):
        postings = pa.Table.from_batches(batch_group)
        state = {
            name: np.append(column, arrays.from_binaries(postings[name], column.dtype))
            for name, column in state.items()
        }
        references, duplicates = _build_references(**state)
        state = {name: np.delete(column, duplicates) for name, column in state.items()}
        passthrough = arrays.from_binaries(postings["resolved"], np.int64).reshape(
            -1, 3
        )
        yield pa.record_batch(
            list(np.concatenate([references, passthrough]).T),
            names=["doc_id", "source", "block"],
        )


def _parse_texts(window: int, texts: pa.Array, blocks: pa.Array) -> tuple:
    """Parse texts against their reference blocks into `PARSE_SCHEMA` columns. ``rest`` is null if nothing is removed."""
    n_blocks = np.diff(arrays.list_offsets(blocks))
    segment_rows = np.concatenate([arrays.segment_ids(n_blocks), np.arange(len(texts))])
    segment_order = np.argsort(segment_rows, kind="stable")
    words = arrays.split_words(
        pa.concat_arrays([blocks.flatten(), texts]).take(segment_order)
    )
    text_segments = np.cumsum(n_blocks + 1) - 1

    spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    for row, start, length in _find_long_factors(
        words, segment_rows[segment_order], window
    ):
        last_span = spans[row][-1] if spans[row] else None
        if last_span and start <= last_span["start"] + last_span["length"]:
            last_span["length"] = start + length - last_span["start"]
        else:
            spans[row].append({"start": start, "length": length})
    remaining_texts = [
        _remove_spans(text, row_spans) if row_spans else None
        for text, row_spans in zip(arrays.as_bytes(texts), spans)
    ]
    return (
        words.counts[text_segments],
        [sum(span["length"] for span in row_spans) for row_spans in spans],
        spans,
        remaining_texts,
    )


def _find_long_factors(
    words: arrays.TokenizedTexts, segment_rows: np.ndarray, window: int
) -> list[tuple[int, int, int]]:
    """Return the row, start and length of each greedy factor of at least ``window`` words, from left to right.

    A row's last segment is its text and the others are its reference blocks. Literals and short factors are skipped.
    A window that crosses the end of a factor may match another source, so parsing resumes at the first such window.
    """
    hashes, segments, starts = words.windows(window)
    duplicates, originals = _find_duplicate_hashes(
        hashes + segment_rows[segments].astype(np.uint64) * arrays.GOLDEN, starts
    )
    is_text = np.append(segment_rows[1:] != segment_rows[:-1], True)
    candidates = np.flatnonzero(is_text[segments[duplicates]])
    candidates = candidates[np.argsort(duplicates[candidates])]
    duplicates = duplicates[candidates]
    originals = originals[candidates]
    targets = starts[duplicates]
    sources = starts[originals]
    target_segments = segments[duplicates]
    max_lengths = np.minimum(
        words.bounds[target_segments + 1] - targets,
        words.bounds[segments[originals] + 1] - sources,
    )

    factors, i = [], 0
    while i < len(targets):
        length = _common_prefix_length(
            words.codes[targets[i] :], words.codes[sources[i] :], int(max_lengths[i])
        )
        if length >= window:
            factors.append(
                (
                    int(segment_rows[target_segments[i]]),
                    int(targets[i] - words.bounds[target_segments[i]]),
                    length,
                )
            )
        i = targets.searchsorted(targets[i] + max(length - window + 1, 1))
    return factors


def _common_prefix_length(left: np.ndarray, right: np.ndarray, limit: int) -> int:
    """Return the length of two arrays' common prefix, up to ``limit``, in time proportional to that length."""
    n_matched = 0
    while n_matched < limit:
        end = min(2 * n_matched + 128, limit)
        differs = left[n_matched:end] != right[n_matched:end]
        if differs[mismatch_index := int(differs.argmax())]:
            return n_matched + mismatch_index
        n_matched = end
    return limit


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove word spans with their trailing whitespace, and also the leading whitespace of a span that ends the text."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    parts, offset = [], 0
    for span in spans:
        parts.append(text[offset : word_starts[span["start"]]])
        offset = word_starts[span["start"] + span["length"]]
    return (
        b"".join(parts) + text[offset:]
        if offset < len(text)
        else b"".join(parts).rstrip()
    )
