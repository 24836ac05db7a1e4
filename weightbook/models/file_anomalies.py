"""Detect anomalies in new raw files by scoring them against per-index baselines.

Fixed rules cannot tell that forty rows are normal for one index and a truncated file for another. Each index's
baseline is fitted with medians and interquartile ranges, so that past outliers do not distort it.
Indices also undergo permanent level shifts, so a file similar in size to the last few days' is not anomalous.
This exemption never applies to signs of corruption: a feed that stays truncated keeps raising alerts.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weightbook.operators.joins import lookup_join
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.scratch import materialize

# The file metrics, each with the minimum deviation that counts as one unit of score.
# Without this floor, any change would score as infinite for an index with zero historical spread.
MIN_SPREAD = {
    "log_rows": 0.04,
    "log_shares": 0.15,
    "total_weight": 0.01,
    "largest_weight": 1.5,
    "unreadable_share": 0.02,
    "blank_share": 0.02,
}
# Metrics that can shift permanently in a healthy index.
LEVEL_SHIFT_METRICS = ("log_rows", "log_shares", "largest_weight")
# The file count at which an index's baseline gets the same weight as the global baseline.
PRIOR_WEIGHT_FILES = 2
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
RECENT_DAYS = 3
ALERT_THRESHOLD = 6.0


def compute_file_metrics(raw: DataFrame) -> DataFrame:
    """Return one row per raw file and metric (``measure``), with its ``value``."""
    weight = F.col("part_pct")
    shares = F.col("qtde_teorica")
    is_invalid = ~F.coalesce((weight > 0) & (shares > 0), F.lit(False))
    has_blank_field = F.lit("").isin(F.col("codigo"), F.col("acao"), F.col("tipo"))
    return (
        raw.groupBy("file_path", *INDEX_DAY_KEY)
        .agg(
            F.log(F.count("*")).alias("log_rows"),
            F.zeroifnull(F.avg(F.log(shares))).alias("log_shares"),
            F.zeroifnull(F.sum(weight)).alias("total_weight"),
            F.zeroifnull(F.max(weight)).alias("largest_weight"),
            F.avg(is_invalid.cast("int")).alias("unreadable_share"),
            F.avg(has_blank_field.cast("int")).alias("blank_share"),
        )
        .unpivot(["file_path", *INDEX_DAY_KEY], list(MIN_SPREAD), "measure", "value")
    )


def fit_metric_baselines(metrics: DataFrame) -> DataFrame:
    """Compute each metric's median (``usual``) and ``spread``, per index and globally (with a null index)."""
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], 1_000)
    return metrics.groupingSets(
        [["measure", "indice"], ["measure"]], "measure", "indice"
    ).agg(
        quartiles[1].alias("usual"),
        ((quartiles[2] - quartiles[0]) / NORMAL_IQR).alias("spread"),
        F.count("*").alias("n_files"),
    )


def compute_recent_medians(metrics: DataFrame) -> DataFrame:
    """Compute ``recent`` per index-day and metric: the median over the index's previous `RECENT_DAYS` with files."""
    window = Window.partitionBy("indice", "measure").orderBy("anomesdia")
    lagged_values = F.array(
        *(F.lag("level", offset).over(window) for offset in range(1, RECENT_DAYS + 1))
    )
    return (
        metrics.groupBy(*INDEX_DAY_KEY, "measure")
        .agg(F.avg("value").alias("level"))
        .select(
            *INDEX_DAY_KEY,
            "measure",
            F.array_sort(lagged_values)[RECENT_DAYS // 2].alias("recent"),
        )
    )


def score_files(metrics: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each file by its largest robust z-score against `fit_metric_baselines`; ``reason`` names the metric.

    Each index's baseline is shrunk towards the global one, less so as its file count grows. Uncertainty in
    that estimate widens the spread. ``metrics`` must include ``recent`` from `compute_recent_medians`.
    `LEVEL_SHIFT_METRICS` are scored against the baseline or the recent median, whichever is closer.
    """
    stats = F.struct("usual", "spread", "n_files")
    value = F.col("value")
    index_baselines = baselines.select("indice", "measure", stats.alias("own"))
    global_baselines = baselines.filter(F.col("indice").isNull()).select(
        "measure", stats.alias("overall")
    )
    min_spreads = F.create_map(
        *(F.lit(item) for pair in MIN_SPREAD.items() for item in pair)
    )
    shrinkage = PRIOR_WEIGHT_FILES**2 / (
        PRIOR_WEIGHT_FILES**2 + F.zeroifnull("own.n_files") ** 2
    )
    median_diff = F.zeroifnull(F.col("own.usual") - F.col("overall.usual"))
    expected = F.col("overall.usual") + (1 - shrinkage) * median_diff
    spread = (1 - shrinkage) * F.zeroifnull("own.spread") + shrinkage * (
        F.col("overall.spread") + F.abs(median_diff)
    )
    recent_deviation = F.when(
        F.col("measure").isin(*LEVEL_SHIFT_METRICS), F.abs(value - F.col("recent"))
    )
    score = F.zeroifnull(
        F.least(F.abs(value - expected), recent_deviation)
        / F.greatest(spread, min_spreads[F.col("measure")])
    )
    metric_result = F.struct(
        score.alias("score"),
        F.col("measure").alias("reason"),
        value,
        expected.alias("usual"),
    )
    return (
        lookup_join(metrics, index_baselines, ["indice", "measure"], "left")
        # One row per metric, so always small enough to broadcast.
        .join(F.broadcast(global_baselines), "measure", "left")
        .groupBy("file_path", *INDEX_DAY_KEY)
        .agg(F.max(metric_result).alias("worst"))
        .select("file_path", *INDEX_DAY_KEY, "worst.*")
        .withColumn("alert", F.col("score") > ALERT_THRESHOLD)
    )


def anomaly_scores(raw: DataFrame, cutoff: dt.date, folder: str) -> DataFrame:
    """Fit baselines on files dated before ``cutoff``, save them to ``folder/model``, and score the remaining files."""
    metrics = materialize(compute_file_metrics(raw))
    is_new = F.col("anomesdia") >= cutoff
    baselines = fit_metric_baselines(metrics.filter(~is_new))
    baselines.write.parquet(f"{folder}/model")
    saved_baselines = raw.sparkSession.read.schema(baselines.schema).parquet(
        f"{folder}/model"
    )
    recent_medians = compute_recent_medians(metrics).filter(is_new)
    return score_files(
        lookup_join(
            metrics.filter(is_new), recent_medians, [*INDEX_DAY_KEY, "measure"]
        ),
        saved_baselines,
    )
