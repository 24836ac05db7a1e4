"""Shared utilities for fitting, saving, scoring and evaluating the supervised models."""

from collections.abc import Iterable

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.operators.running import with_running_sums
from weightbook.scratch import materialize
from weightbook.storage import path_exists

REGULARIZATION = 1e-4


def _bin_examples(
    examples: DataFrame, feature_cols: list[str], resolution: float
) -> DataFrame:
    """Bin the examples on a feature grid and return the count and feature means for each bin and label.

    Every example contributes, but training iterates over a table that does not grow with the history.
    """
    bin_keys = [F.floor(F.col(name) / resolution) for name in feature_cols]
    return (
        examples.filter(F.col("label").isNotNull())
        .groupBy(*bin_keys, "label")
        .agg(
            F.count("*").alias("n_examples"),
            *(F.avg(name).alias(name) for name in feature_cols),
        )
        .select("n_examples", "label", *feature_cols)
    )


def _add_prior_examples(examples: DataFrame, n_labels: int) -> DataFrame:
    """Add one pseudo-example with all-zero features for each label in ``range(n_labels)``.

    These act as a prior, which keeps the fit well defined when the history is too short to contain every label.
    """
    zero_features = (F.lit(0.0) for _ in examples.columns[2:])
    return examples.union(
        examples.sparkSession.range(0, n_labels, 1, 1).select(
            F.lit(1), "id", *zero_features
        )
    )


def _fit_and_save(estimator: Estimator, examples: DataFrame, folder: str) -> None:
    """Fit on rows of ``n_examples``, ``label`` and the features, and save to ``folder/model``."""
    assembler = VectorAssembler(inputCols=examples.columns[2:], outputCol="features")
    Pipeline(stages=[assembler, estimator.setWeightCol("n_examples")]).fit(
        examples
    ).save(f"{folder}/model")


def train_classifier(
    examples: DataFrame, feature_cols: Iterable[str], resolution: float, folder: str
) -> None:
    """Fit and save a logistic regression. Its probabilities need no separate calibration step."""
    binned_df = materialize(
        _add_prior_examples(_bin_examples(examples, list(feature_cols), resolution), 2)
    )
    _fit_and_save(
        LogisticRegression(regParam=REGULARIZATION, maxIter=40, tol=1e-4),
        binned_df,
        folder,
    )


def train_regressor(
    examples: DataFrame, feature_cols: Iterable[str], folder: str
) -> None:
    """Fit and save a ridge regression with no intercept, solving the normal equations over all labelled rows."""
    labelled_df = examples.filter(F.col("label").isNotNull()).select(
        F.lit(1).alias("n_examples"), "label", *feature_cols
    )
    ridge = LinearRegression(
        regParam=REGULARIZATION, fitIntercept=False, solver="normal"
    )
    _fit_and_save(ridge, _add_prior_examples(labelled_df, 1), folder)


def score(df: DataFrame, folder: str) -> DataFrame:
    """Apply the model in ``folder``, adding ``prediction`` and, for classifiers, ``chance`` (probability of label 1)."""
    scored_df = PipelineModel.load(f"{folder}/model").transform(df)
    if "probability" not in scored_df.columns:
        return scored_df.select(*df.columns, "prediction")
    return scored_df.select(
        *df.columns,
        "prediction",
        vector_to_array(F.col("probability"))[1].alias("chance"),
    )


def evaluate_classifier(scored_df: DataFrame) -> DataFrame:
    """Return one row of metrics over the labelled rows: exact ``auc`` and the expected and actual positive rates.

    The area under the ROC curve is the fraction of positive-negative pairs that are ranked correctly, with
    ties counting as half. It is null unless both labels occur.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_by_score = materialize(
        scored_df.groupBy("chance").agg(
            F.count_if(F.col("label") == 1).alias("positives"),
            F.count_if(F.col("label") == 0).alias("negatives"),
        )
    )
    keyed_counts = counts_by_score.withColumn("scored", F.col("chance").isNotNull())
    cumulative_counts = with_running_sums(
        keyed_counts, ["scored"], ["chance"], below=negatives
    )
    n_labelled = F.sum(positives + negatives)
    concordant_pairs = F.sum(positives * (F.col("below") - negatives / 2))
    return cumulative_counts.agg(
        F.zeroifnull(n_labelled).alias("n_held_out"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        F.try_divide(
            F.sum((positives + negatives) * F.col("chance")), n_labelled
        ).alias("expected_rate"),
        F.try_divide(F.sum(positives), n_labelled).alias("true_rate"),
    )


def save_report(report: DataFrame, folder: str) -> None:
    """Write the held-out metrics to ``folder/report``, alongside the model."""
    report.write.parquet(f"{folder}/report")


def read_report(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the held-out metrics of the model in ``folder``, or return None if that model type has no report."""
    return (
        spark.read.parquet(f"{folder}/report")
        if path_exists(spark, f"{folder}/report")
        else None
    )
