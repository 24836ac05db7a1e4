"""Tests for which stages rerun after a failure or an input change."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.comparison import to_sorted_tuples
from tests.llm.corpus import make_documents_df
from weightbook.llm.stages import Stage, run_stages


def test_reruns_only_incomplete_or_stale_stages(spark, tmp_path, lake):
    executed_stages = []

    def make_suffix_stage(name: str, suffix: Column) -> tuple[str, Stage]:
        def append_suffix(spark, docs, data_dir):
            executed_stages.append(name)
            return docs.withColumn("text", F.concat("text", suffix))

        return name, append_suffix

    def run_pipeline(second_suffix: Column) -> tuple[list[str], list[tuple]]:
        executed_stages.clear()
        stages = [
            make_suffix_stage("first", F.lit("1")),
            make_suffix_stage("second", second_suffix),
            make_suffix_stage("third", F.lit("3")),
        ]
        return executed_stages, to_sorted_tuples(
            run_stages(spark, stages, str(tmp_path), lake), "text"
        )

    make_documents_df(spark, [(1, "a")]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(PySparkException, match="made-up failure"):
        run_pipeline(F.raise_error("made-up failure").cast("string"))
    assert run_pipeline(F.lit("2")) == (["second", "third"], [("a123",)])
    assert run_pipeline(F.lit("2")) == ([], [("a123",)])

    (success_marker,) = Path(lake).glob("second/*/_SUCCESS")
    success_marker.unlink()
    assert run_pipeline(F.lit("x")) == (["second", "third"], [("a1x3",)])

    make_documents_df(spark, [(2, "b")]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert run_pipeline(F.lit("2")) == (
        ["first", "second", "third"],
        [("a123",), ("b123",)],
    )
