"""Tokenise documents and pack them into fixed-length sequences with little padding.

Packing uses shortest-pack-first (Krell et al., 2021) on the histogram of chunk lengths, whose size is bounded
by the sequence length. Chunks are then assigned to slots in the plan by their rank within each length.
"""

import heapq
import json
import os
import re
import string
from collections import Counter
from collections.abc import Mapping
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weightbook.llm import arrays
from weightbook.llm.columns import text_or_empty, unwrap_columns, wrap_columns
from weightbook.llm.tasks import (
    limit_resource_usage,
    map_batches,
    broadcast_model,
    with_salt,
)
from weightbook.operators.joins import build_lookup
from weightbook.operators.running import with_running_sums
from weightbook.scratch import materialize

TOKEN_DTYPE = np.dtype("<u4")
CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_pack",
    "first_sequence",
    "first_offset",
)
# Per-worker token cache limits: the number of text fragments, and the size of each in bytes.
CACHE_ENTRIES, CACHED_BYTES = 600_000, 32
FRAGMENTS_PER_CALL = 4096
# Matches words that the byte-level pre-tokenizer never splits, regardless of its Unicode version.
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]{0,100}")
# Equal-length chunks are ranked in salted slices of about SLICE_TOKENS tokens. A chunk counts as at least LEAST_TOKENS.
SLICE_TOKENS, LEAST_TOKENS = 1 << 15, 128


class Pattern(NamedTuple):
    """A layout shared by ``n_packs`` sequences: ``(length, count)`` pairs of chunks totalling ``used`` tokens."""

    used: int
    pieces: tuple[tuple[int, int], ...]
    n_packs: int

    def plus(self, length: int, n_packs: int) -> "Pattern":
        chunk_counts = Counter(dict(self.pieces)) + Counter([length])
        return Pattern(self.used + length, tuple(chunk_counts.items()), n_packs)


class CachingEncoder:
    """Produces the same token ids as a ``tokenizers`` definition, caching the results for repeated fragments.

    Texts are split only where the byte-level pre-tokenizer is guaranteed to split them. Other tokenizer types
    encode each text whole. Most cache misses are rare words, which only need the BPE merges applied.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        self._cuts = _build_safe_split_table(config)
        self._word_merger = _word_merger(config) if self._cuts.any() else None
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data = arrays.from_binaries(texts)
        text_offsets = arrays.byte_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._cuts.take((data[:-1].astype(np.uint16) << 8) | data[1:])
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        fragments = arrays.to_binaries(data, split_offsets).dictionary_encode()
        encoded = self._look_up(arrays.as_bytes(fragments.dictionary))
        token_offsets = (
            arrays.lengths_to_offsets(
                np.fromiter(map(len, encoded), np.int64, len(encoded))
            )
            // TOKEN_DTYPE.itemsize
        )
        codes = fragments.indices.to_numpy()
        lengths = np.diff(token_offsets)[codes]
        ids = np.frombuffer(b"".join(encoded), TOKEN_DTYPE)[
            arrays.concat_ranges(token_offsets[codes], lengths)
        ]
        return (
            ids,
            arrays.lengths_to_offsets(lengths)[
                np.searchsorted(split_offsets, text_offsets)
            ],
        )

    def _look_up(self, fragments: np.ndarray) -> list[bytes]:
        encoded = list(map(self._known.get, fragments))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), FRAGMENTS_PER_CALL):
            batch_indices = cache_misses[start : start + FRAGMENTS_PER_CALL]
            batch = fragments[batch_indices].tolist()
            for i, fragment, ids in zip(batch_indices, batch, self._encode_each(batch)):
                encoded[i] = ids
                # Frequent fragments appear early, so there is no eviction once the cache is full.
                if len(self._known) < CACHE_ENTRIES and len(fragment) <= CACHED_BYTES:
                    self._known[fragment] = ids
        return encoded

    def _encode_each(self, fragments: list[bytes]) -> list[bytes]:
        texts = [fragment.decode(errors="replace") for fragment in fragments]
        merger = self._word_merger
        encoded = [
            (
                merger.encode_ordinary(text)
                if merger and LATIN_WORD.fullmatch(text)
                else None
            )
            for text in texts
        ]
        fallback_indices = [i for i, ids in enumerate(encoded) if ids is None]
        encodings = self._tokenizer.encode_batch_fast(
            [texts[i] for i in fallback_indices], add_special_tokens=False
        )
        for i, encoding in zip(fallback_indices, encodings):
            encoded[i] = encoding.ids
        packed = np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE).tobytes()
        offsets = (
            arrays.lengths_to_offsets(list(map(len, encoded))) * TOKEN_DTYPE.itemsize
        )
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]


def _word_merger(config: dict) -> tiktoken.Encoding | None:
    """Build a faster single-word encoder. Return None unless the model is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    is_unsupported = any(
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    splits_words = any(
        LATIN_WORD.fullmatch(token["content"]) for token in config["added_tokens"]
    )
    if "merges" not in model or is_unsupported or splits_words:
        return None
    # A byte-level vocabulary maps visible bytes to themselves and all others to code points from 256 upwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    alphabet = [
        chr(codepoint)
        for codepoint in range(256 + len(remapped_bytes))
        if codepoint not in remapped_bytes
    ]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocabulary = model["vocab"]
    if set(alphabet) - vocabulary.keys() or any(
        vocabulary[a] >= vocabulary[b] for a, b in pairwise(merged)
    ):
        return None
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): vocabulary[token]
        for token in alphabet + merged
    }
    return tiktoken.Encoding(
        "word", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a mask of the byte pairs between which a text can be split without changing its token ids."""
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if config["normalizer"] or is_context_sensitive or not is_supported:
        return can_split
    visible = string.ascii_letters + string.digits + string.punctuation
    for before, after in (
        (visible, string.whitespace),
        (string.ascii_letters, string.punctuation),
    ):
        can_split[np.ix_(list(before.encode()), list(after.encode()))] = True
    for token in added_tokens:
        token_bytes = list(token["content"].encode())
        can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split the ids into chunks of ``max_tokens`` plus a remainder.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    as little-endian unsigned 32-bit integers. ``tokenizer_file`` is read once, on the driver.

    A null or empty text yields one chunk containing ``end_id``; a very long text yields many. Rows are chunked
    independently, including duplicates and null ids. Other columns are ignored. Empty input gives empty output.
    """
    encoder = broadcast_model(
        docs.sparkSession,
        CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        # A task gets one core, but by default the tokenizer starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, offsets = encoder.value.encode(texts)
        doc_tokens = np.diff(offsets) + 1
        n_chunks = -(-doc_tokens // max_tokens)
        doc_indices = arrays.segment_ids(n_chunks)
        starts = arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_tokens
        lengths = np.minimum(doc_tokens[doc_indices] - starts, max_tokens)
        chunks = arrays.to_binaries(
            np.insert(ids, offsets[1:], end_id), arrays.lengths_to_offsets(lengths)
        )
        return (
            doc_ids.take(doc_indices),
            starts,
            lengths,
            doc_tokens[doc_indices],
            chunks,
        )

    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text")),
        chunk_batch,
        CHUNKS_SCHEMA,
    )


def plan_packs(histogram: Mapping[int, int], max_tokens: int) -> list[Pattern]:
    """Assign chunks, longest first, to the shortest packs with enough remaining capacity.

    Each length splits at most one pattern or creates at most two, so the plan size does not grow with the counts.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= max_tokens:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.n_packs)
            heapq.heappush(patterns, shortest.plus(length, n_assigned))
            if n_assigned < shortest.n_packs:
                heapq.heappush(
                    patterns, shortest._replace(n_packs=shortest.n_packs - n_assigned)
                )
            remaining -= n_assigned
        max_per_pack = max_tokens // length
        for per_pack, n_packs in (
            (max_per_pack, remaining // max_per_pack),
            (remaining % max_per_pack, 1),
        ):
            if per_pack and n_packs:
                heapq.heappush(
                    patterns, Pattern(per_pack * length, ((length, per_pack),), n_packs)
                )
    return sorted(patterns, reverse=True)


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build one row per pattern and chunk length, with the range of chunk ranks assigned to it."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, per_pack in pattern.pieces:
            first_rank = next_rank[length]
            next_rank[length] += per_pack * pattern.n_packs
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_pack,
                    first_sequence,
                    offset,
                )
            )
            offset += per_pack * length
        first_sequence += pattern.n_packs
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )


def pack_chunks(chunks: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Equal-length chunks are assigned in a
    pseudo-random order that depends only on their id and start; duplicate rows each get their own position.
    Other columns are preserved unless they share a name with a new one. Empty input gives empty output. A chunk
    whose length is null or not between 1 and ``max_tokens`` cannot be packed and gets nulls.
    """
    spark = chunks.sparkSession
    length = F.col("length")
    length_or_zero = (
        F.when(length.between(1, max_tokens), length).otherwise(0).cast("bigint")
    )
    with limit_resource_usage(spark):
        materialized = materialize(
            wrap_columns(
                chunks, length=length_or_zero, draw=F.xxhash64("doc_id", "start")
            )
        )
        salted = with_salt(
            materialized,
            "length",
            "draw",
            F.greatest(length, F.lit(LEAST_TOKENS)),
            SLICE_TOKENS,
        )
        slice_counts = materialize(salted.groupBy("length", "slice").count())
        histogram = dict(
            slice_counts.filter(length > 0).groupBy("length").sum("count").collect()
        )
        running_counts = with_running_sums(
            slice_counts, ["length"], ["slice"], through=F.col("count")
        )
        rank_offsets = build_lookup(
            running_counts.select(
                "length", "slice", (F.col("through") - F.col("count")).alias("before")
            )
        )

    # A pattern has fewer than sqrt(2 * max_tokens) distinct lengths, so the broadcast size is bounded for any input.
    slots = F.broadcast(
        spark.createDataFrame(_build_slot_table(plan_packs(histogram, max_tokens)))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("draw")
    )
    ranked = salted.join(rank_offsets.hinted, ["length", "slice"]).withColumn(
        "rank", F.col("before") + rank_in_slice - 1
    )
    return unwrap_columns(
        ranked.join(
            slots,
            F.expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
            "left",
        ),
        sequence_id=F.expr("first_sequence + (rank - first_rank) div per_pack"),
        offset=F.expr("first_offset + (rank - first_rank) % per_pack * length"),
    )


def assemble_sequences(
    packed: DataFrame, max_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate `pack_chunks` output to one row per sequence, with padded ``ids`` and chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    assigned = packed.filter(F.col("sequence_id").isNotNull())
    grouped = assigned.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        F.rpad(
            token_ids,
            max_tokens * TOKEN_DTYPE.itemsize,
            F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
