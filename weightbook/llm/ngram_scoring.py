"""N-gram log-probability scoring using a weighted automaton with failure arcs (Allauzen et al., 2003).

The model contains every n-gram in the training texts, so it is as large as the corpus and always stays distributed.
The corpus is split into blocks. Each block sends its distinct n-grams to the shards that own them and receives
their corpus-wide counts, which it uses to build the part of the automaton reachable from its texts.

Smoothing uses a Dirichlet prior: ``P(w | h) = (c(hw) + a * P(w | h')) / (c(h) + a)``, where ``h'`` is ``h``
without its first word. The prior's weight ``a = prior * sqrt(c(h))`` grows like the number of distinct words
that follow a history. The recursion ends in the base distribution ``(c(w) + 0.5) / (N + 0.5 * (V + 1))``.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.llm import arrays
from weightbook.llm.columns import text_or_empty
from weightbook.llm.tasks import limit_resource_usage, map_batches
from weightbook.scratch import materialize, materialize_with_metrics

# Hash of the end-of-text token. It also serves as the history of each text's first word.
END_TOKEN = np.uint64(1)
ROOT_STATE = 0
# Tokens per lane. A block is split into lanes so that automaton steps can be vectorised across them.
LANE_TOKENS = 128
# Approximate limit on the blocks served by one task, since every block requests the most frequent n-grams.
FAN_IN = 500_000

BLOCKS_SCHEMA = "rows binary, size bigint"
REQUESTS_SCHEMA = "shard int, block bigint, hashes binary, small binary, large binary"
RESPONSES_SCHEMA = "shard int, block bigint, small binary, large binary, n_total bigint, n_distinct bigint"
SCORES_SCHEMA = "doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint, base_score double, score double"


class Tokens(NamedTuple):
    """A block's token hashes, prefixed with one `END_TOKEN`, and the token count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = arrays.split_words(pc.ascii_lower(texts))
        return cls(np.insert(words.hashes(), words.bounds, END_TOKEN), words.counts + 1)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes, and each occurrence's end position and index into those hashes."""
        n_skipped = max(n - 2, 0)
        ends = arrays.concat_ranges(
            arrays.lengths_to_offsets(self.counts)[:-1] + 1 + n_skipped,
            np.maximum(self.counts - n_skipped, 0),
        )
        distinct, inverse = np.unique(
            arrays.rolling_hashes(self.hashes, n)[ends - n + 1], return_inverse=True
        )
        return distinct, ends, inverse


class Automaton(NamedTuple):
    """A weighted automaton whose states are the histories seen in training.

    An arc consumes a word, and a failure arc backs off by dropping the history's first word. The root has an arc for
    every label, indexed by that label. Other arcs are keyed in ``arcs`` by ``state * n_labels + label`` and are
    indexed after the root's. Weights are base-10 logarithms.
    """

    n_labels: int
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state, backing off until an arc matches. Return the next states and the weights."""
        arc_ids = labels.copy()
        weights = np.zeros(len(labels))
        pending = np.flatnonzero(states != ROOT_STATE)
        states = states[pending]
        while len(pending):
            matches = self.arcs.get_indexer(states * self.n_labels + labels[pending])
            arc_ids[pending[matches >= 0]] = self.n_labels + matches[matches >= 0]
            pending = pending[matches < 0]
            states = states[matches < 0]
            weights[pending] += self.failure_weights[states]
            states = self.failure_targets[states]
            pending = pending[states != ROOT_STATE]
            states = states[states != ROOT_STATE]
        return self.arc_targets[arc_ids], weights + self.arc_weights[arc_ids]

    def traverse(self, labels: np.ndarray, context_size: int) -> np.ndarray:
        """Return the weight of each label when the sequence is consumed from left to right.

        A state depends only on the last ``context_size`` labels, so each lane replays those to get its initial state.
        """
        n_lanes = -(-len(labels) // LANE_TOKENS)
        padded = np.pad(
            labels, (context_size, n_lanes * LANE_TOKENS - len(labels)), mode="edge"
        )
        states = np.full(n_lanes, ROOT_STATE)
        weights = np.empty((context_size + LANE_TOKENS, n_lanes))
        for i in range(len(weights)):
            states, weights[i] = self.step(states, padded[i::LANE_TOKENS][:n_lanes])
        return weights[context_size:].T.ravel()[: len(labels)]


def score_texts(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    prior: float = 32.0,
    block_bytes: int = 3 << 20,
) -> DataFrame:
    """Fit an ``order``-gram model on the rows where ``train`` is true, and score every row's ``text``.

    Tokens are the ASCII-lowercased words plus one end token. Returns ``doc_id``, ``trained_on``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, and the text's base-10 log-probability under the base
    distribution (``base_score``) and under the model (``score``). N-grams are identified by 64-bit hashes.

    Increasing ``block_bytes`` reduces shuffle volume, but a task needs tens of times that much memory.
    A null or empty text has only the end token, and long texts are not truncated. Every row is counted and scored
    separately, including duplicates and rows with a null id. A null ``train`` is treated as false. Without training
    rows, every token is unknown and all scores are 0. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(train, F.lit(False)), text_or_empty()
    )
    responses_by_order, totals = {}, {}
    with limit_resource_usage(docs.sparkSession):
        packed_df = map_batches(
            texts.toDF("doc_id", "train", "text"),
            _pack_block,
            BLOCKS_SCHEMA,
            block_bytes,
        )
        indexed_df = packed_df.withColumn("block", F.monotonically_increasing_id())
        blocks, block_metrics = materialize_with_metrics(
            indexed_df, size=F.sum("size"), n_blocks=F.count("*")
        )
        n_shards = (block_metrics.size or 0) // (2 * block_bytes) + 1
        for n in range(order, 0, -1):
            build_requests = partial(_build_count_requests, n, n_shards)
            requests = map_batches(
                blocks.select("block", "rows"),
                build_requests,
                REQUESTS_SCHEMA,
                max_bytes=1,
            )
            responses = _resolve_count_requests(
                requests, block_metrics.n_blocks
            ).withColumn("n", F.lit(n))
            responses_by_order[n], totals[n] = materialize_with_metrics(
                responses, n_total=F.sum("n_total"), n_distinct=F.sum("n_distinct")
            )

    train_tokens = totals[1].n_total or 0
    base_norm = train_tokens + 0.5 * ((totals[1].n_distinct or 0) + 1)

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _score_block(
            _unpack_block(block["rows"][0]),
            block_responses.sort_by("shard"),
            order,
            prior,
            base_norm,
        )

    all_responses = reduce(DataFrame.union, responses_by_order.values()).drop(
        "n_total", "n_distinct"
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(all_responses.groupBy("block"))
        .applyInArrow(score_block, SCORES_SCHEMA)
    )
    return scores.withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))


def _pack_block(
    doc_ids: pa.Array, train: pa.Array, texts: pa.Array
) -> tuple[list[bytes], list[int]]:
    rows = pa.record_batch({"doc_id": doc_ids, "train": train, "text": texts})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return [sink.getvalue().to_pybytes()], [rows.nbytes]


def _unpack_block(block: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        block.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each segment with one byte per count in ``small``. The rare counts of 255 or more also go in ``large``."""
    overflow_idx = np.flatnonzero(counts >= 255)
    clipped = np.minimum(counts, 255).astype(np.uint8)
    return arrays.to_binaries(clipped, bounds), arrays.to_binaries(
        counts[overflow_idx], overflow_idx.searchsorted(bounds)
    )


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = arrays.from_binaries(rows["small"]).astype(np.int64)
    counts[counts == 255] = arrays.from_binaries(rows["large"], np.int64)
    return counts


def _build_count_requests(
    n: int, n_shards: int, block: pa.Array, packed_rows: pa.Array
) -> tuple:
    """Return a block's distinct n-grams and their counts in its training texts, as one row per shard."""
    rows = _unpack_block(packed_rows[0])
    tokens = Tokens.of(rows["text"])
    distinct, ends, inverse = tokens.ngrams(n)
    is_training = np.repeat(rows["train"].to_numpy(zero_copy_only=False), tokens.counts)
    counts = np.bincount(inverse[is_training[ends - 1]], minlength=len(distinct))
    shards = arrays.assign_shards(distinct, n_shards)
    offsets = arrays.run_offsets(shards)
    keys = shards[offsets[:-1]].astype(np.int32), np.full(
        len(offsets) - 1, block[0].as_py()
    )
    return *keys, arrays.to_binaries(distinct, offsets), *_pack_counts(counts, offsets)


def _resolve_count_requests(requests: DataFrame, n_blocks: int) -> DataFrame:
    """Return the corpus-wide n-gram counts for each request. Only one response per shard carries the shard's totals.

    Above `FAN_IN` blocks this uses tree aggregation: each relay merges a group of requests, forwards them as one
    request and splits the response.
    """
    if n_blocks <= FAN_IN:
        return requests.groupBy("shard").applyInArrow(
            _resolve_shard_requests, RESPONSES_SCHEMA
        )
    n_relays = -(-n_blocks // FAN_IN)
    salted_df = materialize(
        requests.withColumn("relay", F.pmod(F.xxhash64("block"), F.lit(n_relays)))
    )
    by_relay = salted_df.groupBy("shard", "relay")
    responses = materialize(
        _resolve_count_requests(
            by_relay.applyInArrow(_merge_requests, REQUESTS_SCHEMA), n_relays
        )
    )
    return by_relay.cogroup(responses.groupBy("shard", "block")).applyInArrow(
        _split_merged_response, RESPONSES_SCHEMA
    )


def _sum_ngram_counts(
    requests: pa.Table, in_order: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ``requests``, their summed counts, and each entry's index into them."""
    inverse, distinct = pd.factorize(
        arrays.from_binaries(requests["hashes"], np.uint64), sort=in_order
    )
    return (
        distinct,
        np.bincount(inverse, _unpack_counts(requests)).astype(np.int64),
        inverse,
    )


def _build_response(
    requests: pa.Table, counts: np.ndarray, n_total: int, n_distinct: int
) -> pa.Table:
    small, large = _pack_counts(counts, arrays.byte_offsets(requests["small"]))
    is_first = np.arange(len(requests)) == 0
    totals = {"n_total": is_first * n_total, "n_distinct": is_first * n_distinct}
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "small": small,
            "large": large,
            **totals,
        }
    )


def _resolve_shard_requests(requests: pa.Table) -> pa.Table:
    _, counts, inverse = _sum_ngram_counts(requests, in_order=False)
    return _build_response(
        requests, counts[inverse], counts.sum(), np.count_nonzero(counts)
    )


def _merge_requests(requests: pa.Table) -> pa.Table:
    distinct, counts, _ = _sum_ngram_counts(requests, in_order=True)
    offsets = np.array([0, len(distinct)])
    columns = (
        requests["shard"][:1],
        requests["relay"][:1],
        arrays.to_binaries(distinct, offsets),
    )
    return pa.table(
        [*columns, *_pack_counts(counts, offsets)],
        names=["shard", "block", "hashes", "small", "large"],
    )


def _split_merged_response(requests: pa.Table, answer: pa.Table) -> pa.Table:
    counts = _unpack_counts(answer)[_sum_ngram_counts(requests, in_order=True)[2]]
    return _build_response(
        requests, counts, answer["n_total"][0].as_py(), answer["n_distinct"][0].as_py()
    )


def _build_automaton(
    tokens: Tokens,
    labels: np.ndarray,
    counts: list[np.ndarray],
    prior: float,
    base_norm: float,
) -> Automaton:
    """Build the states and arcs reachable from a block, given the corpus counts of its distinct n-grams of each order.

    Each distinct n-gram gets a probability and a target state: the n-gram itself if it occurred as a history in
    training, or otherwise the target of its suffix (the n-gram without its first word).
    """
    n_labels, end_label = len(counts[0]), labels[0]
    ngram_ids_by_end = labels
    last_label = np.arange(n_labels)
    suffix_targets = np.full(n_labels, ROOT_STATE)
    probs = (counts[0] + 0.5) / base_norm
    has_arc = np.ones(n_labels, bool)
    keys = [np.zeros(0, np.int64)]
    arc_weights = []
    arc_targets = []
    failure_weights = [np.zeros(1)]
    failure_targets = [np.full(1, ROOT_STATE)]
    for n, ngram_counts in enumerate(counts, start=1):
        is_state = (
            (ngram_counts > 0)
            & (n < len(counts))
            & ((last_label != end_label) | (n == 1))
        )
        n_states = sum(map(len, failure_targets))
        targets = np.where(is_state, n_states + np.cumsum(is_state) - 1, suffix_targets)
        prior_weights = prior * np.sqrt(np.maximum(ngram_counts, 1))
        failure_weights.append(
            np.log10((prior_weights / (ngram_counts + prior_weights))[is_state])
        )
        failure_targets.append(suffix_targets[is_state])
        arc_weights.append(np.log10(probs[has_arc]))
        arc_targets.append(targets[has_arc])
        if n == len(counts):
            break

        distinct, ends, inverse = tokens.ngrams(n + 1)
        distinct_ends = np.empty(len(distinct), np.int64)
        distinct_ends[inverse] = ends
        history = ngram_ids_by_end[distinct_ends - 1]
        suffix = ngram_ids_by_end[distinct_ends]
        last_label = labels[distinct_ends]
        probs = (counts[n] + prior_weights[history] * probs[suffix]) / (
            ngram_counts + prior_weights
        )[history]
        has_arc = counts[n] > 0
        suffix_targets = targets[suffix]
        keys.append((targets[history] * n_labels + last_label)[has_arc])
        ngram_ids_by_end = np.zeros(len(labels), np.int64)
        ngram_ids_by_end[ends] = inverse
    tables = map(
        np.concatenate, (arc_weights, arc_targets, failure_weights, failure_targets)
    )
    return Automaton(n_labels, _build_arc_index(np.concatenate(keys)), *tables)


def _build_arc_index(keys: np.ndarray) -> pd.Index:
    """Build a hash index of arcs. If an n-gram hash collision gives two arcs the same key, the first is used."""
    index = pd.Index(keys)
    return (
        index
        if index.is_unique
        else pd.Index(np.where(index.duplicated(), -1 - np.arange(len(keys)), keys))
    )


def _score_block(
    rows: pa.RecordBatch,
    responses: pa.Table,
    order: int,
    prior: float,
    base_norm: float,
) -> pa.Table:
    tokens = Tokens.of(rows["text"])
    counts = [
        _unpack_counts(responses.filter(pc.equal(responses["n"], n)))
        for n in range(1, order + 1)
    ]
    token_ids = tokens.ngrams(1)[2]
    labels = np.append(token_ids[-1], token_ids)
    automaton = _build_automaton(tokens, labels, counts, prior, base_norm)
    sum_per_text = partial(
        arrays.segment_sums, bounds=arrays.lengths_to_offsets(tokens.counts)
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "trained_on": rows["train"],
            "n_tokens": tokens.counts,
            "n_known": sum_per_text(counts[0][token_ids] > 0),
            "base_score": sum_per_text(automaton.arc_weights[token_ids]),
            "score": sum_per_text(automaton.traverse(labels, order - 1)[1:]),
        }
    )
