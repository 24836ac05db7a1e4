"""Run stages in sequence, checkpointing each output so an interrupted run resumes from the last completed stage.

Each stage attempt writes a new directory ``STAGE/INPUT-ATTEMPT``, where ``INPUT`` identifies the attempt it read.
Output is therefore never overwritten, partial writes are ignored, and recomputing an input invalidates its dependents.
"""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.llm.queries import read_repartitioned
from weightbook.storage import glob_paths

LOG = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Run the named stages on the ``documents`` table in ``data_dir`` and return the final stage's output.

    Existing results in ``checkpoint_dir`` are reused if the input files are unchanged. Changes to a stage's code
    or parameters are not detected and require a new checkpoint directory.
    """
    docs = read_repartitioned(spark, data_dir, "documents")
    input_id = _fingerprint_table(spark, f"{data_dir}/documents.parquet")
    for name, stage in stages:
        prefix = f"{checkpoint_dir}/{name}/{input_id}-"
        path = min(glob_paths(spark, f"{prefix}*/_SUCCESS"), default="").removesuffix(
            "/_SUCCESS"
        )
        if path:
            LOG.info("Reusing %s.", path)
        else:
            path = prefix + uuid.uuid4().hex
            LOG.info("Writing %s.", path)
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        input_id = path.rpartition("-")[2]
    return docs


def _fingerprint_table(spark: SparkSession, table_path: str) -> str:
    """Hash the paths, modification times and sizes of a table's files without opening them."""
    files = spark.read.load(table_path, format="binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.hex(F.zeroifnull(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))))
    ).first()[0]
