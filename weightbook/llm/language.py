"""Language identification using averaged hashed-subword embeddings and a linear softmax (Joulin et al., 2017)."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.llm import arrays
from weightbook.llm.columns import text_or_empty, unwrap_columns, wrap_columns
from weightbook.llm.tasks import batch_column, broadcast_model
from weightbook.llm.training import AdaGradWeights, bounded_sample

UNDETERMINED = "und"
BUCKET_BITS = 18
# Bucket for positions where no subword starts. Its embedding is zero.
PADDING_BUCKET = 1 << BUCKET_BITS
MAX_SUBWORD_LENGTH = 4
EMBEDDING_DIM = 16
MIN_STEPS = 400
STEPS_PER_LANGUAGE = 50
EXCERPTS_PER_STEP = 64
LEARNING_RATE = 0.3
# Excerpts range from one word to this many, so training and calibration also cover short texts.
MAX_EXCERPT_LENGTH = 32
CALIBRATION_EXCERPTS = 4000
# Fraction of known-language excerpts that may be rejected as an unknown language.
FALSE_REJECTION_RATE = 0.001

LETTER = regex.compile(r"\p{L}")
LETTER_OR_MARK = regex.compile(r"[\p{L}\p{M}]")


class LanguageIdentifier(NamedTuple):
    """A fitted language classifier. `BUCKET_BITS` and `EMBEDDING_DIM` set its size, regardless of corpus size.

    Each bucket's row in ``table`` holds its embedding, a flag that is 1 if it was unseen in training, and a 1 for
    counting subwords. Logits are multiplied by ``scale * n_subwords ** growth``, because a mean over more subwords
    is more reliable.
    """

    languages: list[str]
    table: np.ndarray
    head: np.ndarray
    scale: float = 1.0
    growth: float = 0.0
    max_novelty: float = 0.5

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, out-of-vocabulary (OOV) subword rate and subword count."""
        words = arrays.split_words(texts)
        code_points, offsets = _to_letter_code_points(_decode_texts(words.vocabulary))
        per_position = sum(
            self.table.take(buckets, axis=0) for buckets in _hash_subwords(code_points)
        )
        per_word = arrays.segment_sums(per_position, offsets).astype(np.float64)
        sums = arrays.segment_sums(per_word.take(words.codes, axis=0), words.bounds)
        means = sums / np.maximum(sums[:, -1:], 1)
        return means[:, :-2] @ self.head, means[:, -2], sums[:, -1]

    def predict(
        self, texts: pa.Array, min_score: float
    ) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability, and whether the prediction is accepted."""
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            )
        logits, oov_rates, n_subwords = self.evidence(texts)
        has_letter = np.array(
            [LETTER.search(text) is not None for text in _decode_texts(texts)], bool
        )
        scores = (
            _softmax(logits * self.scale * n_subwords[:, None] ** self.growth).max(
                axis=1
            )
            * has_letter
        )
        predictions = np.where(
            has_letter,
            np.array(self.languages, object)[logits.argmax(axis=1)],
            UNDETERMINED,
        )
        return (
            predictions.tolist(),
            scores,
            has_letter & (scores >= min_score) & (oov_rates <= self.max_novelty),
        )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in arrays.as_bytes(texts)]


def _to_letter_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and offsets for single-line texts, with 0 before each text and for non-letters."""
    points = np.frombuffer("\n".join(["", *texts]).lower().encode("utf-32-le"), "<u4")
    unique_points = np.flatnonzero(np.bincount(points, minlength=1))
    lookup = np.zeros(points.max(initial=0) + 1, np.uint64)
    lookup[unique_points] = [
        point if LETTER_OR_MARK.match(chr(point)) else 0 for point in unique_points
    ]
    return lookup[points], np.append(np.flatnonzero(points == ord("\n")), len(points))


def _hash_subwords(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash bucket at each position for each subword length. Word boundaries are only allowed at the ends."""
    padded = np.append(code_points, np.zeros(MAX_SUBWORD_LENGTH, np.uint64))
    is_letter, n = padded != 0, len(code_points)
    hashes = np.ones(n, np.uint64)
    valid = is_letter[:n]
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (
            hashes * arrays.FIRST_MULTIPLIER + padded[offset : offset + n]
        ) * arrays.GOLDEN
        if offset:
            valid = (
                valid | is_letter[1 : 1 + n]
                if offset == 1
                else valid & is_letter[offset - 1 : offset - 1 + n]
            )
        yield np.where(
            valid,
            (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64),
            PADDING_BUCKET,
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_identifier(
    docs: DataFrame, max_rows: int = 6000, max_bytes: int = 16 << 20, seed: int = 0
) -> LanguageIdentifier:
    """Fit a language classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a sample of at most ``max_rows`` distinct texts and ``max_bytes``, balanced across languages.
    Every fifth text of each language is held out to calibrate the scores and the out-of-vocabulary threshold.
    If no rows qualify, the model has no languages and rejects every text.
    """
    labelled_df = (
        docs.select("text", F.col("lang").cast("string"))
        .dropna()
        .filter(F.col("text").rlike(LETTER.pattern))
    )
    sample = bounded_sample(labelled_df, max_rows, max_bytes, balance="lang")
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    if not len(languages):
        return LanguageIdentifier([], np.zeros((0, 2)), np.zeros((0, 0)))
    words = arrays.split_words(sample["text"].combine_chunks())
    rng = np.random.default_rng(seed)

    def sample_excerpts(text_idx: np.ndarray, n: int) -> tuple[list[str], np.ndarray]:
        sampled_idx = rng.choice(text_idx, n)
        starts = words.bounds[sampled_idx]
        ends = words.bounds[sampled_idx + 1]
        lengths = np.minimum(
            np.rint(MAX_EXCERPT_LENGTH ** rng.random(n)).astype(int), ends - starts
        )
        positions = arrays.concat_ranges(
            rng.integers(starts, ends - lengths, endpoint=True), lengths
        )
        tokens = _decode_texts(words.vocabulary.take(words.codes[positions]))
        return [
            " ".join(tokens[start:stop])
            for start, stop in pairwise(arrays.lengths_to_offsets(lengths))
        ], labels[sampled_idx]

    holdout_idx = np.concatenate(
        [np.flatnonzero(labels == label)[4::5] for label in range(len(languages))]
    )
    train_idx = np.setdiff1d(np.arange(len(labels)), holdout_idx)
    n_steps = max(MIN_STEPS, STEPS_PER_LANGUAGE * len(languages))
    model = _fit_gradient_descent(
        languages.tolist(),
        (sample_excerpts(train_idx, EXCERPTS_PER_STEP) for _ in range(n_steps)),
        rng,
    )
    return (
        _calibrate_model(model, *sample_excerpts(holdout_idx, CALIBRATION_EXCERPTS))
        if len(holdout_idx)
        else model
    )


def _fit_gradient_descent(
    languages: list[str],
    batches: Iterator[tuple[list[str], np.ndarray]],
    rng: np.random.Generator,
) -> LanguageIdentifier:
    embeddings = AdaGradWeights(
        np.zeros((PADDING_BUCKET + 1, EMBEDDING_DIM), np.float32), LEARNING_RATE
    )
    head = AdaGradWeights(
        rng.normal(size=(EMBEDDING_DIM, len(languages))), LEARNING_RATE / 10
    )
    is_subword = np.arange(PADDING_BUCKET + 1) != PADDING_BUCKET
    is_unseen = is_subword.copy()
    for texts, labels in batches:
        code_points, offsets = _to_letter_code_points(texts)
        buckets = np.concatenate(list(_hash_subwords(code_points)))
        rows = np.tile(arrays.segment_ids(np.diff(offsets)), MAX_SUBWORD_LENGTH)[
            is_subword[buckets]
        ]
        active_buckets, columns = np.unique(
            buckets[is_subword[buckets]], return_inverse=True
        )
        counts = np.bincount(
            rows * len(active_buckets) + columns,
            minlength=len(texts) * len(active_buckets),
        )
        frequencies = counts.reshape(len(texts), len(active_buckets)).astype(np.float32)
        frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)

        means = frequencies @ embeddings.values[active_buckets]
        logit_grads = _softmax(means @ head.values)
        logit_grads[np.arange(len(labels)), labels] -= 1
        embeddings.descend(
            frequencies.T @ (logit_grads @ head.values.T), active_buckets
        )
        head.descend(means.T @ logit_grads)
        is_unseen[active_buckets] = False
    # Project the embeddings onto the head's column space, which shrinks the table when there are few languages.
    basis, reduced_head = np.linalg.qr(head.values)
    return LanguageIdentifier(
        languages,
        np.column_stack([embeddings.values @ basis, is_unseen, is_subword]),
        reduced_head,
    )


def _calibrate_model(
    model: LanguageIdentifier, texts: list[str], labels: np.ndarray
) -> LanguageIdentifier:
    """Select the temperature that minimises log loss, and an OOV threshold that known languages rarely exceed."""
    logits, oov_rates, n_subwords = model.evidence(pa.array(texts, pa.string()))

    def log_loss(params: tuple[float, float]) -> float:
        probs = _softmax(logits * params[0] * n_subwords[:, None] ** params[1])
        # The epsilon keeps a few mislabelled texts from dominating the loss.
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-3).mean()

    param_grid = (
        (2.0 ** (step / 2), growth)
        for growth in (0.0, 0.25, 0.5, 0.75)
        for step in range(-14, 7)
    )
    scale, growth = min(param_grid, key=log_loss)
    oov_threshold = float(np.quantile(oov_rates, 1 - FALSE_REJECTION_RATE))
    return model._replace(
        scale=scale, growth=growth, max_novelty=max(model.max_novelty, oov_threshold)
    )


def identify_language(
    docs: DataFrame, model: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``accepted``, computed from the full ``text``.

    A text is rejected if its score is below ``min_score`` or its out-of-vocabulary rate exceeds the model's
    threshold. Null texts and texts without letters are labelled ``und``, score 0 and are rejected. Ties go to the
    language that sorts first. All rows are preserved, including duplicates, and existing columns are kept unless
    an output column has the same name. No shuffle is required.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    schema = "lang_pred string, score double, accepted boolean"
    prediction = batch_column(
        lambda texts: model_bc.value.predict(texts, min_score), schema, text_or_empty()
    )
    output_cols = {
        name: F.col("answer")[name] for name in ("lang_pred", "score", "accepted")
    }
    return unwrap_columns(wrap_columns(docs, answer=prediction), **output_cols)
