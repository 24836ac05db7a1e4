"""Extract the common factors, such as sectors, that drive weight changes across securities."""

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.models.next_day import JUMP_THRESHOLD
from weightbook.operators.joins import lookup_join
from weightbook.operators.refinement import previous_day_value
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.scratch import materialize, materialize_with_metrics

EXPOSURES_SCHEMA = "ticker string, factor int, exposure double, factor_share double, explained double, n_days int"


def compute_security_returns(refined: DataFrame) -> DataFrame:
    """Compute each security's daily excess log return (``move``) over its peers, averaged across its indices.

    A weight also changes when the rest of its index does, so each snapshot's mean return is subtracted.
    Larger snapshots get more weight because their mean is more precise. Jumps are clipped to
    `JUMP_THRESHOLD`. Snapshots with no changes carry no information and are excluded.
    """
    log_return = F.col("move")
    daily_log_change = F.log("part_pct") - F.log(
        previous_day_value("part_pct", ["n_acoes_teoricas"])
    )
    returns = materialize(
        refined.filter((F.col("part_pct") > 0) & (F.col("ticker") != ""))
        .select(*INDEX_DAY_KEY, "ticker", daily_log_change.alias("move"))
        .filter(log_return.isNotNull() & ~F.isnan(log_return))
        .withColumn(
            "move",
            F.greatest(
                F.least(log_return, F.lit(JUMP_THRESHOLD)), F.lit(-JUMP_THRESHOLD)
            ),
        )
    )
    benchmarks = (
        returns.groupBy(*INDEX_DAY_KEY)
        .agg(
            F.avg(log_return).alias("benchmark"),
            F.count("*").alias("breadth"),
            F.bool_or(log_return != 0).alias("traded"),
        )
        .filter(F.col("traded") & (F.col("breadth") > 1))
    )
    return (
        lookup_join(returns, benchmarks, INDEX_DAY_KEY)
        .groupBy("ticker", "anomesdia")
        .agg(
            (
                F.sum((log_return - F.col("benchmark")) * F.sqrt("breadth"))
                / F.sum(F.sqrt("breadth"))
            ).alias("move")
        )
    )


def fit_common_factors(
    refined: DataFrame, folder: str, n_factors: int = 5
) -> DataFrame:
    """Fit PCA on the output of `compute_security_returns` and return one row per security and factor.

    Each security is a unit vector with one dimension per day, so the decomposed matrix is days by days
    regardless of the number of securities. The fit weights each security by the number of days it covers.
    ``exposure`` is the uncentred correlation between security and factor returns, or 0 if the security never moved.
    ``explained`` is the share of the security's variance explained by all factors, and ``factor_share`` is
    the share of total variance explained by this factor. Daily factor returns are saved to
    ``folder/factor_returns``.
    """
    spark = refined.sparkSession
    returns, return_metrics = materialize_with_metrics(
        compute_security_returns(refined), days=F.collect_set("anomesdia")
    )
    days = sorted(return_metrics.days)
    returns_by_ticker = returns.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("anomesdia", "move"))).alias(
            "moves"
        ),
        F.sqrt(F.sum(F.col("move") ** 2)).alias("norm"),
        F.count("*").cast("int").alias("n_days"),
    )
    all_securities = (
        refined.select("ticker")
        .distinct()
        .join(returns_by_ticker, "ticker", "left")
        .fillna(0, ["n_days"])
    )
    series, series_metrics = materialize_with_metrics(
        all_securities, n_moving=F.count_if(F.col("norm") > 0)
    )
    n_factors = min(n_factors, len(days), series_metrics.n_moving - 1)
    if n_factors < 1:
        return spark.createDataFrame([], EXPOSURES_SCHEMA)

    def build_return_vector(target_norm: Column) -> Column:
        scale = F.try_divide(target_norm, "norm")
        return array_to_vector(
            F.transform(
                F.lit(days), lambda day: F.zeroifnull(F.col("moves")[day] * scale)
            )
        )

    weighted_vectors = materialize(
        series.select(
            build_return_vector(F.sqrt(F.col("n_days") / len(days))).alias("features")
        )
    )
    unit_vectors = series.select(
        "ticker", "n_days", build_return_vector(F.lit(1.0)).alias("features")
    )
    model = Pipeline(
        stages=[PCA(k=n_factors, inputCol="features", outputCol="exposures")]
    ).fit(weighted_vectors)
    model.save(f"{folder}/model")
    pca_model = model.stages[0]
    factor_returns = pa.table(
        {"anomesdia": days, "returns": pca_model.pc.toArray().tolist()}
    )
    spark.createDataFrame(factor_returns).write.parquet(f"{folder}/factor_returns")

    exposures = vector_to_array(F.col("exposures"))
    return (
        model.transform(unit_vectors)
        .withColumn(
            "explained", F.aggregate(exposures, F.lit(0.0), lambda acc, x: acc + x * x)
        )
        .select("*", F.posexplode(exposures).alias("nth", "exposure"))
        .select(
            "ticker",
            (F.col("nth") + 1).alias("factor"),
            "exposure",
            F.get(F.lit(pca_model.explainedVariance.toArray().tolist()), "nth").alias(
                "factor_share"
            ),
            "explained",
            "n_days",
        )
    )
