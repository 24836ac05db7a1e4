"""Vectorized NumPy and Arrow helpers for processing a batch of texts within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MULTIPLIER, SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words of a batch of texts. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike dictionary codes, hashes are stable across batches."""
        vocab_bytes = as_bytes(self.vocabulary)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and start offset of each n-gram of ``window_size`` words within a single text."""
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        starts = concat_ranges(self.bounds[:-1], window_counts)
        return (
            rolling_hashes(self.hashes(), window_size)[starts],
            segment_ids(window_counts),
            starts,
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace. Two words share a code if and only if they are equal."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        lengths_to_offsets(is_word)[list_offsets(token_lists)],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute one hash for each sliding window of ``window_size`` consecutive hashes."""
    combined = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for shift in range(window_size):
        combined *= GOLDEN
        combined += hashes[shift : shift + len(combined)]
    return mix_hash64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values, in the format of `lengths_to_offsets`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], offsets[1:] - offsets[:-1]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each of the segments that make up ``values``. Empty segments sum to zero."""
    is_non_empty = bounds[1:] > bounds[:-1]
    non_empty_sums = np.add.reduceat(values, bounds[:-1][is_non_empty], axis=0)
    sums = np.zeros((len(is_non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[is_non_empty] = non_empty_sums
    return sums


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the lists within ``lists.flatten()``, in the format of `lengths_to_offsets`."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def byte_offsets(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte offsets of string or binary values, in the format of `lengths_to_offsets`."""
    return lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())


def as_bytes(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert string or binary values to ``bytes`` objects. Spark strings may contain invalid UTF-8."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into a binary value, which Spark transfers far faster than arrays or rows."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * row_bytes),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binaries(
    binaries: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> np.ndarray:
    """Concatenate non-null string or binary values into a flat array of ``dtype``."""
    return np.frombuffer(b"".join(as_bytes(binaries)), dtype)


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into ``n_shards`` equal-width shards. Shard IDs preserve hash order."""
    shard_ids = ((hashes >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)
    return shard_ids.astype(np.min_scalar_type(n_shards))
