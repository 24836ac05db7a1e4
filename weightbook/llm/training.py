"""Training utilities shared by the two classifiers: bounded sampling and AdaGrad updates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.operators.joins import lookup_join
from weightbook.scratch import materialize


def bounded_sample(
    examples: DataFrame, max_rows: int, max_bytes: int, balance: str | None = None
) -> pa.Table:
    """Collect a pseudo-random sample of at most ``max_rows`` distinct examples and ``max_bytes`` of ``text``.

    The sample and its order depend only on row contents, not on partitioning, and duplicates count once.
    With ``balance``, the sample is stratified about equally across that column's values, subject to the
    rows available. Only hashes and sizes are ranked, so only the sampled text is shuffled.
    """
    hashed_df = examples.withColumn("draw", F.xxhash64(*examples.columns))
    candidates = hashed_df.select(
        "draw", F.octet_length("text").alias("size"), *filter(None, [balance])
    ).distinct()
    sort_key = F.col("draw") / 2.0**64 + 0.5
    if balance:
        # Use the expected rank within each stratum. An exact rank would shuffle the whole stratum to one task.
        candidates = materialize(candidates)
        sort_key = sort_key * F.col("count")
        candidates = lookup_join(
            candidates, candidates.groupBy(balance).count(), [balance]
        )
    top_candidates = candidates.orderBy(sort_key, "draw").limit(max_rows).collect()

    selected_hashes, remaining_bytes = [], max_bytes
    for candidate in top_candidates:
        if candidate.size <= remaining_bytes:
            selected_hashes.append(candidate.draw)
            remaining_bytes -= candidate.size
    selected_df = examples.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = hashed_df.join(F.broadcast(selected_df), "draw", "left_semi").distinct()
    return sample.toArrow().sort_by("draw").drop_columns("draw")


class AdaGradWeights:
    """A parameter matrix trained by stochastic gradient descent with a per-row AdaGrad learning rate."""

    def __init__(self, initial: np.ndarray, learning_rate: float) -> None:
        self.values = initial.astype(np.float32, copy=False)
        self._rate = learning_rate
        self._squares = np.full((len(initial), 1), 1e-2, np.float32)

    def descend(
        self, gradient: np.ndarray, row_indices: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one gradient step to the given rows. ``row_indices`` must not contain duplicates."""
        self._squares[row_indices] += np.mean(gradient**2, axis=1, keepdims=True)
        self.values[row_indices] -= (
            self._rate * gradient / np.sqrt(self._squares[row_indices])
        )
