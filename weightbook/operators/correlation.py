"""Pairwise Pearson correlations between the time series in each group."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.operators.joins import lookup_join
from weightbook.scratch import materialize
from weightbook.settings import JOIN_BLOCK_ROWS

PAIR_MOMENTS_SCHEMA = "group string, name_a string, name_b string, n_days int, covariance double, spread_a double, spread_b double"


def compute_pair_moments(series: DataFrame) -> DataFrame:
    """Compute the covariance and standard deviations of each pair of series in a group, over their shared days.

    ``series`` has one row per ``group`` and ``name``, with the arrays ``days`` and ``values``. The output follows
    `PAIR_MOMENTS_SCHEMA` and omits pairs with fewer than two shared days. Each group is split into blocks
    and each pair of blocks is processed as one small matrix, so a pair's days are never exploded into
    rows, and no task holds more than two blocks of a group.
    """
    series = materialize(series)
    n_blocks = F.ceil(F.count("*") / JOIN_BLOCK_ROWS.of(series.sparkSession)).alias(
        "n_blocks"
    )

    def compute_block_moments(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("name")
        days = block_pair["days"].combine_chunks()
        values = block_pair["values"].combine_chunks()
        unique_days, day_indices = np.unique(days.flatten(), return_inverse=True)
        matrix = np.full((len(block_pair), len(unique_days)), np.nan)
        matrix[days.value_parent_indices(), day_indices] = values.flatten()
        valid_mask = ~np.isnan(matrix)
        zero_filled = np.nan_to_num(matrix)

        n_days = valid_mask.astype(float) @ valid_mask.T
        pair_mask = np.triu(
            block_pair["partner"].to_numpy()[:, None] == block_pair["block"].to_numpy(),
            1,
        ) & (n_days > 1)
        moments = [np.empty((3, 0))]
        for i in np.flatnonzero(pair_mask.any(axis=1)):
            partner_mask = pair_mask[i]
            overlap = valid_mask[i] & valid_mask[partner_mask]
            n = n_days[i, partner_mask]
            a = zero_filled[i] * overlap
            b = zero_filled[partner_mask] * overlap
            a = a - overlap * (a.sum(axis=1) / n)[:, None]
            b = b - overlap * (b.sum(axis=1) / n)[:, None]
            moments.append(np.stack([a * b, a * a, b * b]).sum(axis=2) / (n - 1))
        covariance, variance_a, variance_b = np.hstack(moments)
        indices_a, indices_b = np.nonzero(pair_mask)
        return pa.table(
            {
                "group": block_pair["group"].take(indices_a),
                "name_a": block_pair["name"].take(indices_a),
                "name_b": block_pair["name"].take(indices_b),
                "n_days": n_days[pair_mask].astype(np.int32),
                "covariance": covariance,
                "spread_a": np.sqrt(variance_a),
                "spread_b": np.sqrt(variance_b),
            }
        )

    return (
        lookup_join(
            series, series.groupBy("group").agg(n_blocks), ["group"], spread_by="name"
        )
        .withColumn("block", F.pmod(F.xxhash64("name"), "n_blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .groupBy("group", F.least("block", "partner"), F.greatest("block", "partner"))
        .applyInArrow(compute_block_moments, PAIR_MOMENTS_SCHEMA)
    )
