"""Temperature mixing: sample sources in proportion to a power of their sizes, within a token budget."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.llm.columns import unwrap_columns, word_count, wrap_columns
from weightbook.llm.tasks import limit_resource_usage, with_salt
from weightbook.operators.joins import build_lookup, lookup_join
from weightbook.operators.running import with_running_sums
from weightbook.scratch import materialize


class Temperature(NamedTuple):
    """Sampling parameters. A source with ``t`` tokens gets the fraction ``t ** exponent / norm`` of ``n_tokens``."""

    exponent: float
    norm: float
    n_tokens: float


def choose_temperature(
    size_histogram: Mapping[int, int],
    budget: float | None,
    min_entropy: float,
    max_epochs: float,
) -> Temperature:
    """Choose the sampling parameters, given a mapping of token count to number of sources; see `mix_sources`.

    Both the entropy and the oversampling of the smallest source decrease as the exponent rises from 0 to 1.
    """
    if not size_histogram:
        return Temperature(1.0, 1.0, 0.0)
    tokens, n_sources = np.array(sorted(size_histogram.items()), np.float64).T

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (n_sources @ tokens**exponent)

    def is_below_min_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(n_sources @ (weights * np.log(weights))) < min_entropy * np.log(
            n_sources.sum()
        )

    exponent = _bisect_threshold(is_below_min_entropy)
    if budget is None:
        n_tokens = float(max_epochs * tokens[0] / compute_weights(exponent)[0])
    else:
        n_tokens = float(min(budget, max_epochs) * (n_sources @ tokens))
        exponent = max(
            exponent,
            _bisect_threshold(
                lambda x: compute_weights(x)[0] * n_tokens <= max_epochs * tokens[0]
            ),
        )
    return Temperature(exponent, float(n_sources @ tokens**exponent), n_tokens)


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the point where ``predicate`` changes from false to true. Return 1 if it is never true."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def mix_sources(
    docs: DataFrame,
    budget: float | None = 1.0,
    min_entropy: float = 0.95,
    max_epochs: float = 4.0,
    token_count: Column | None = None,
    block_docs: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` times the corpus's token count, weighting each ``source`` by a power of its share.

    The exponent is the largest value, up to 1, at which the weights' normalised entropy is at least ``min_entropy``.
    It is then increased as needed so that no source is read more than ``max_epochs`` times, which also caps the
    budget. If ``budget`` is None, the largest budget that needs no such increase is used, so the smallest source is
    read exactly ``max_epochs`` times. ``token_count`` is a document's size and defaults to the word count of ``text``.

    Each source is split into blocks of about ``block_docs`` documents. Each epoch reads the blocks in a new random
    order until the source's quota is met to within half a document. No document is therefore repeated before its
    whole source has been sampled, and a task only holds a few blocks of any source.

    Returns one row per sample, with ``n_tokens``, ``epoch`` (zero-based), ``source_weight``, ``exponent`` and
    ``position``, a sort key between 0 and 1 that interleaves the sources evenly. A null source is treated as its own
    source. Documents without tokens, such as null texts, are never sampled; long documents are not truncated.
    Duplicate rows and rows with a null id are treated like any others. Sources of equal size get equal weights.
    Existing columns are kept unless an output column has the same name. The result does not depend on partitioning.
    """
    block_keys = ["source", "slice"]
    size = F.col("size")
    wrapped_df = wrap_columns(
        docs,
        source=F.coalesce(
            F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
        ),
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
        size=F.greatest(
            word_count("text") if token_count is None else token_count.cast("bigint"),
            F.lit(0),
        ),
    )
    with limit_resource_usage(docs.sparkSession):
        salted_df = with_salt(wrapped_df, "source", "draw", F.lit(1), block_docs)
        blocks = materialize(
            salted_df.groupBy(*block_keys)
            .agg(F.sum(size).alias("size"))
            .filter(size > 0)
        )
        sources = blocks.groupBy("source").agg(F.sum(size).alias("total"))
        # Safe to collect: T tokens allow fewer than sqrt(2 * T) distinct sizes, regardless of the number of sources.
        temperature = choose_temperature(
            dict(sources.groupBy("total").count().collect()),
            budget,
            min_entropy,
            max_epochs,
        )
        schedule = build_lookup(
            _schedule_block_reads(blocks, sources, temperature, seed)
        )

    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scheduled_df = salted_df.withColumn(
        "middle", F.sum(size).over(block_window) - size / 2
    ).join(schedule.hinted, block_keys)
    position = (F.col("before") + F.col("middle")) / F.col("quota")
    return unwrap_columns(
        scheduled_df.filter((size > 0) & (position <= 1)),
        n_tokens=size,
        epoch=F.col("epoch"),
        source_weight=F.col("weight"),
        exponent=F.lit(temperature.exponent),
        position=position,
    )


def _schedule_block_reads(
    blocks: DataFrame, sources: DataFrame, temperature: Temperature, seed: int
) -> DataFrame:
    """Return each block read that starts within its source's ``quota``, with its token offset as ``before``."""
    weight = F.pow("total", temperature.exponent) / temperature.norm
    quotas = sources.withColumns(
        {"weight": weight, "quota": F.round(weight * temperature.n_tokens)}
    ).filter("quota > 0")
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("quota") / F.col("total")).cast("int") - 1
    )
    block_reads = lookup_join(blocks, quotas, ["source"]).withColumn(
        "epoch", F.explode(epochs)
    )
    shuffled_df = block_reads.withColumn(
        "turn", F.xxhash64(F.lit(seed), "source", "epoch", "slice")
    )
    cumulative_df = with_running_sums(
        shuffled_df, ["source"], ["epoch", "turn", "slice"], through=F.col("size")
    )
    within_quota_df = cumulative_df.withColumn(
        "before", F.col("through") - F.col("size")
    ).filter("before < quota")
    return within_quota_df.select(
        "source", "slice", "epoch", "before", "quota", "weight"
    )
