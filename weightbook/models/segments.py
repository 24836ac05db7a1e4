"""Cluster holdings into segments by their behaviour, as an alternative to the fixed size tiers."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.models import training
from weightbook.operators.refinement import previous_day_value
from weightbook.schemas import HOLDING_KEY
from weightbook.scratch import materialize

FEATURES = ["log_size", "drift", "swing"]


def risk_profiles(refined: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Compute each holding's mean log weight, mean daily log change and mean absolute daily log change."""
    weight = F.col("part_pct")
    return (
        refined.filter(weight > 0)
        .withColumn("move", F.log(weight) - F.log(previous_day_value("part_pct")))
        .filter(F.col("move").isNotNull())
        .groupBy(*HOLDING_KEY)
        .agg(F.avg(F.log(weight)), F.avg("move"), F.avg(F.abs("move")), F.count("*"))
        .toDF(*HOLDING_KEY, *FEATURES, "n_pairs")
        .filter(F.col("n_pairs") >= min_pairs)
        .drop("n_pairs")
    )


def fit_risk_segments(
    refined: DataFrame, folder: str, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Run k-means on the standardized output of `risk_profiles` and add each profile's ``segment``.

    The saved model contains the scaler and the cluster centres.
    """
    profiles = materialize(risk_profiles(refined))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.02),
    ]
    Pipeline(stages=stages).fit(profiles).save(f"{folder}/model")
    return training.score(profiles, folder).withColumnRenamed("prediction", "segment")
