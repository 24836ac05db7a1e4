"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import sys
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one.

    It then gets a temporary folder, which is made here and removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="weightbook-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage.

    A checkpoint inherits its plan's size estimate, which for a join is the product of both sides' estimates. In a
    loop the estimate soon grows to millions of digits and stalls the planner, so it is discarded once it exceeds
    ``sys.maxsize``.
    """
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    checkpointed = rows.checkpoint()
    logical_plan = checkpointed._jdf.queryExecution().logical()
    if logical_plan.stats().sizeInBytes() <= sys.maxsize:
        return checkpointed
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            logical_plan.rdd(), checkpointed._jdf.schema(), False
        ),
        spark,
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """`materialize` the rows and compute aggregate ``metrics`` in the same pass. Each metric must be bounded in size."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed, Row(**observation.get)
