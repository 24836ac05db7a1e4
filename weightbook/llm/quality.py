"""A quality classifier: a factorisation machine (Rendle, 2010) over hashed words, text structure and metadata.

Each pair of features interacts through the dot product of their low-rank factors. The sum over all pairs is half
the difference between the squared sum and the sum of squares, so scoring takes time linear in the text length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.llm import arrays
from weightbook.llm.columns import text_or_empty, unwrap_columns, wrap_columns
from weightbook.llm.tasks import batch_column, broadcast_model
from weightbook.llm.training import AdaGradWeights, bounded_sample

# Feature index layout: words first, then metadata, then structural statistics.
WORD_BUCKETS = 1 << 18
METADATA_BUCKETS = 1 << 12
STRUCTURE_FEATURES = 1 << 8
N_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + STRUCTURE_FEATURES
# Each statistic is interpolated between its two nearest knots, so the model can learn a piecewise linear effect.
KNOTS = 9
RANK = 8
EPOCHS, MIN_STEPS, TEXTS_PER_STEP = 3, 300, 32
LINEAR_RATE = 0.2
FACTOR_RATE = 0.02
SHRINKAGE = 0.01
TEXTS_PER_BATCH = 500

# Byte classes whose frequencies in a text are used as statistics. Lower-case and non-ASCII letters are unclassified.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
BYTE_CLASS_LOOKUP = np.array(
    [
        sum(n for n, byte_class in enumerate(BYTE_CLASSES, 1) if byte in byte_class)
        for byte in range(256)
    ],
    "u1",
)


class Features(NamedTuple):
    """A CSR matrix: row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``numbers`` (feature indices) and ``values``."""

    numbers: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        entries = arrays.concat_ranges(self.bounds[rows], lengths)
        return Features(
            self.numbers[entries],
            self.values[entries],
            arrays.lengths_to_offsets(lengths),
        )


class FactorisationMachine(NamedTuple):
    """Fitted weights, sized by `N_FEATURES` and `RANK`, and the names of the metadata columns the model reads."""

    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def forward(self, batch: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-row probabilities, per-row sums of weighted factors, and per-entry weighted factors."""
        weighted = self.factors.take(batch.numbers, axis=0) * batch.values[:, None]
        sums = arrays.segment_sums(weighted, batch.bounds)
        entry_terms = self.linear[:, 0].take(
            batch.numbers
        ) * batch.values - 0.5 * np.einsum("ij,ij->i", weighted, weighted)
        logits = arrays.segment_sums(
            entry_terms.astype(np.float64), batch.bounds
        ) + 0.5 * (sums**2).sum(axis=1)
        return 0.5 + 0.5 * np.tanh((logits + self.bias.item()) / 2), sums, weighted


def _count_hashed_features(
    rows: np.ndarray, hashes: np.ndarray, n_rows: int, bits: int
) -> Features:
    """Count the occurrences of each hash per row, after truncating it to its lowest ``bits`` bits."""
    mask = (1 << bits) - 1
    keys, counts = arrays.value_counts((rows << bits) | (hashes.view(np.int64) & mask))
    return Features(
        keys & mask, counts, keys.searchsorted(np.arange(n_rows + 1) << bits)
    )


def _extract_structure_features(
    texts: pa.Array, words: arrays.TokenizedTexts, term_counts: Features
) -> np.ndarray:
    """Compute character, word length and repetition statistics for each text, scaled to [0, 1]."""
    n_texts = len(texts)
    n_words = np.maximum(words.counts, 1)
    text_offsets = arrays.byte_offsets(texts)
    class_ids = BYTE_CLASS_LOOKUP.take(arrays.from_binaries(texts))
    classified = np.flatnonzero(class_ids)
    bins = (
        arrays.segment_ids(np.diff(classified.searchsorted(text_offsets)))
        * len(BYTE_CLASSES)
        + class_ids[classified]
        - 1
    )
    class_counts = np.bincount(bins, minlength=n_texts * len(BYTE_CLASSES)).reshape(
        n_texts, -1
    )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(values, words.bounds) / n_words

    rows = arrays.segment_ids(words.counts)
    lengths = np.diff(arrays.byte_offsets(words.vocabulary))[words.codes]
    repeats_previous = np.zeros(len(rows), bool)
    repeats_previous[1:] = (words.codes[1:] == words.codes[:-1]) & (
        rows[1:] == rows[:-1]
    )
    ngram_hashes, ngram_rows, _ = words.windows(4)
    n_distinct_ngrams = np.diff(
        _count_hashed_features(ngram_rows, ngram_hashes, n_texts, 40).bounds
    )
    ratios = [
        *(class_counts.T / np.maximum(np.diff(text_offsets), 1)),
        mean_over_words(lengths == 1),
        mean_over_words(lengths <= 3),
        mean_over_words(lengths >= 20),
        mean_over_words(repeats_previous),
        (words.counts - np.diff(term_counts.bounds)) / n_words,
        (np.maximum(words.counts - 3, 0) - n_distinct_ngrams) / n_words,
        arrays.segment_sums(
            term_counts.values * (term_counts.values - 1), term_counts.bounds
        )
        / n_words**2,
    ]
    sizes = [np.log2(n_words) / 16, mean_over_words(lengths) / 16]
    return np.minimum(np.column_stack([*np.sqrt(ratios), *sizes]), 1)


def featurise(texts: pa.Array, metadata: pa.Array) -> Features:
    """Build sparse features from non-null texts and their lists of metadata hashes. Word features have unit norm."""
    n_texts = len(texts)
    words = arrays.split_words(texts)
    term_counts = _count_hashed_features(
        arrays.segment_ids(words.counts),
        words.hashes(),
        n_texts,
        WORD_BUCKETS.bit_length() - 1,
    )
    metadata_rows = arrays.segment_ids(np.diff(arrays.list_offsets(metadata)))
    metadata_counts = _count_hashed_features(
        metadata_rows,
        metadata.flatten().to_numpy(),
        n_texts,
        METADATA_BUCKETS.bit_length() - 1,
    )

    scaled_stats = _extract_structure_features(texts, words, term_counts) * (KNOTS - 1)
    lower_knots = np.minimum(scaled_stats.astype(np.int64), KNOTS - 2)
    knot_indices = (
        WORD_BUCKETS
        + METADATA_BUCKETS
        + KNOTS * np.arange(scaled_stats.shape[1])
        + lower_knots
    )
    knot_weights = np.hstack(
        [1 - (scaled_stats - lower_knots), scaled_stats - lower_knots]
    )
    groups = [
        term_counts._replace(
            values=np.sqrt(
                term_counts.values
                / np.repeat(words.counts, np.diff(term_counts.bounds))
            )
        ),
        metadata_counts._replace(numbers=WORD_BUCKETS + metadata_counts.numbers),
        Features(
            np.hstack([knot_indices, knot_indices + 1]).ravel(),
            knot_weights.ravel(),
            np.arange(n_texts + 1) * knot_weights.shape[1],
        ),
    ]

    offsets = sum(group.bounds for group in groups)
    merged = Features(
        np.empty(offsets[-1], np.int32), np.empty(offsets[-1], np.float32), offsets
    )
    write_offsets = offsets[:-1]
    for group in groups:
        entries = arrays.concat_ranges(write_offsets, np.diff(group.bounds))
        merged.numbers[entries], merged.values[entries] = group.numbers, group.values
        write_offsets = write_offsets + np.diff(group.bounds)
    return merged


def _hash_metadata(column_names: Sequence[str]) -> Column:
    return F.array(
        *(F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in column_names)
    ).cast("array<bigint>")


def fit_quality_classifier(
    docs: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    max_bytes: int = 20 << 20,
    seed: int = 0,
) -> FactorisationMachine:
    """Fit a model that predicts ``quality`` (0 or 1) from ``text`` and the categorical columns in ``metadata``.

    The model is fitted on a sample of at most ``max_rows`` distinct examples and ``max_bytes`` of text. Rows with
    a null or invalid label are ignored; if none remain, the model scores every row 0.5. Null text is treated as
    empty, and null metadata as a separate category.
    """
    examples = docs.select(
        text_or_empty().alias("text"),
        _hash_metadata(metadata).alias("facts"),
        F.col("quality").cast("double"),
    )
    sample = bounded_sample(
        examples.filter(F.col("quality").isin(0, 1)), max_rows, max_bytes
    ).combine_chunks()
    rng = np.random.default_rng(seed)
    bias = AdaGradWeights(np.zeros((1, 1)), LINEAR_RATE)
    linear = AdaGradWeights(np.zeros((N_FEATURES, 1)), LINEAR_RATE)
    factors = AdaGradWeights(
        rng.normal(0, 0.01 if len(sample) else 0, (N_FEATURES, RANK)), FACTOR_RATE
    )
    model = FactorisationMachine(
        bias.values, linear.values, factors.values, tuple(metadata)
    )
    if not len(sample):
        return model

    indices, values, offsets = zip(
        *(
            featurise(*record_batch.columns[:2])
            for record_batch in sample.to_batches(TEXTS_PER_BATCH)
        )
    )
    lengths = np.concatenate(list(map(np.diff, offsets)))
    features = Features(
        np.concatenate(indices),
        np.concatenate(values),
        arrays.lengths_to_offsets(lengths),
    )
    labels = sample["quality"].to_numpy()
    for _ in range(max(EPOCHS * len(labels) // TEXTS_PER_STEP, MIN_STEPS)):
        batch_indices = rng.integers(len(labels), size=TEXTS_PER_STEP)
        batch = features.take(batch_indices)
        probabilities, sums, weighted = model.forward(batch)
        errors, rows = probabilities - labels[batch_indices], arrays.segment_ids(
            np.diff(batch.bounds)
        )
        entry_grads = errors[rows] * batch.values
        active_features, inverse = np.unique(batch.numbers, return_inverse=True)
        factor_grads = np.column_stack(
            [
                np.bincount(inverse, entry_grads * other_sums)
                for other_sums in (sums[rows] - weighted).T
            ]
        )
        bias.descend(errors.sum().reshape(1, 1))
        linear.descend(
            np.bincount(inverse, entry_grads)[:, None]
            + SHRINKAGE * linear.values[active_features],
            active_features,
        )
        factors.descend(
            factor_grads + SHRINKAGE * factors.values[active_features], active_features
        )
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``score``, the probability that a row's quality is 1, from its full ``text`` and the model's metadata columns.

    Null text is scored as empty, and identical inputs get identical scores. All rows, including duplicates, and
    all columns are preserved, except that an existing ``score`` is replaced. No shuffle is required.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array, metadata: pa.Array) -> tuple[np.ndarray]:
        return model_broadcast.value.forward(featurise(texts, metadata))[:1]

    prediction = batch_column(
        score_batch, "score double", text_or_empty(), _hash_metadata(model.metadata)
    )
    return unwrap_columns(
        wrap_columns(docs, answer=prediction), score=F.col("answer.score")
    )
