"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in an in-process DuckDB that has a view for each table in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    table = _sort_table((df.select(*columns) if columns else df).toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicate counts, with a tolerance for floats."""
    actual_table = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected_table = expected.select(*actual.columns).toArrow()
    else:
        rows = [
            dict(zip(actual_table.column_names, row, strict=True)) for row in expected
        ]
        expected_table = pa.Table.from_pylist(
            rows, pa.schema(zip(actual_table.column_names, actual_table.schema.types))
        )
    _assert_equal(actual_table, expected_table)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the schema and rows returned by ``sql`` on the tables in ``data_dir``."""
    _assert_equal(actual.toArrow(), run_sql(sql, data_dir))


def _assert_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual, expected = _sort_table(actual), _sort_table(expected)
    n_rows = min(len(actual), len(expected))
    masks = [
        _equality_mask(left[:n_rows], right[:n_rows])
        for left, right in zip(actual.columns, expected.columns)
    ]
    mismatches = np.flatnonzero(~np.logical_and.reduce(masks))
    first_mismatch = int(mismatches[0]) if len(mismatches) else n_rows
    assert first_mismatch == len(actual) == len(expected), (
        f"{len(actual)} rows against {len(expected)}\n"
        f"     got {actual.slice(first_mismatch, 1).to_pylist()}\n"
        f"expected {expected.slice(first_mismatch, 1).to_pylist()}"
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, with float columns last so that rounding errors do not misalign rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _equality_mask(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return both_null | np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=TOLERANCE, atol=TOLERANCE
        )
    return both_null | pc.equal(left, right).fill_null(False).to_numpy()
