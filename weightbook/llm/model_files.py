"""Save and load fitted classifiers as small Parquet tables, so later crawl batches are scored consistently.

Each table has one row per model field. Arrays are stored in NumPy's file format and other fields as JSON, so
loading a model never executes code. Any file system that Spark can access is supported.
"""

import io
import json
from typing import TypeVar, get_type_hints

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from weightbook.llm.language import LanguageIdentifier
from weightbook.llm.quality import FactorisationMachine

Model = TypeVar("Model", LanguageIdentifier, FactorisationMachine)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to ``path``, which must not already exist."""
    field_types = get_type_hints(type(model))
    values = [
        _serialize_field(getattr(model, name), field_type)
        for name, field_type in field_types.items()
    ]
    spark.createDataFrame(
        pa.table({"field": list(field_types), "value": values})
    ).write.parquet(path)


def load_model(spark: SparkSession, model_type: type[Model], path: str) -> Model:
    """Load the model that `save_model` wrote to ``path``. Raises ``ValueError`` if it is not a ``model_type``."""
    field_types = get_type_hints(model_type)
    stored = dict(
        spark.read.parquet(path).select("field", "value").take(len(field_types) + 1)
    )
    if stored.keys() != field_types.keys():
        raise ValueError(f"{path} does not hold a {model_type.__name__}.")
    return model_type(
        **{
            name: _deserialize_field(stored[name], field_type)
            for name, field_type in field_types.items()
        }
    )


def _serialize_field(value: object, field_type: type) -> bytes:
    if field_type is not np.ndarray:
        return json.dumps(value).encode()
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return buffer.getvalue()


def _deserialize_field(data: bytes, field_type: type) -> object:
    return (
        np.load(io.BytesIO(data), allow_pickle=False)
        if field_type is np.ndarray
        else field_type(json.loads(data))
    )
