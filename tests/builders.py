"""Test data builders. All names, codes and addresses are synthetic."""

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from weightbook.schemas import RAW_SCHEMA

# Raw file schema without the index, date or source file metadata columns.
RAW_FILE_SCHEMA = (
    "codigo string, acao string, tipo string, qtde_teorica bigint, part_pct double"
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> dt.date:
    """Return the given day of March 2024. Day 0 is February 29."""
    return dt.date(2024, 2, 29) + dt.timedelta(days=number)


def timestamp_at(number: int, hours: float = 3, seconds: float = 0) -> dt.datetime:
    """Return the timestamp at the given offset from midnight on ``day(number)``."""
    return dt.datetime.combine(day(number), dt.time()) + dt.timedelta(
        hours=hours, seconds=seconds
    )


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_parquet_file(directory: Path, schema: str, rows: Iterable[Sequence]) -> Path:
    """Write the rows to a new Parquet file in ``directory`` and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(schema, rows), path)
    return path


def make_raw_key(index: str, number: int, name: str = "a") -> str:
    return f"raw/indice={index}/anomesdia={day(number)}/{name}.parquet"


def make_raw_path(index: str, number: int, name: str = "a") -> str:
    return f"s3://lake/{make_raw_key(index, number, name)}"


def make_raw_rows(
    number: int,
    holdings: Mapping[str, float | None | tuple],
    index: str = "IX",
    name: str = "a",
    written: dt.datetime | None = None,
) -> list[tuple]:
    """Build the rows of one raw file. Each holding is a weight or ``(acao, tipo, qtde_teorica, part_pct)``."""
    fields_by_code = {
        code: value if isinstance(value, tuple) else ("CO", "OR", 10, value)
        for code, value in holdings.items()
    }
    file_metadata = make_raw_path(index, number, name), written or timestamp_at(number)
    return [
        (index, day(number), code, *fields, *file_metadata)
        for code, fields in fields_by_code.items()
    ]


def make_raw_df(spark: SparkSession, *files: list[tuple]) -> DataFrame:
    return make_dataframe(
        spark, RAW_SCHEMA, (row for file_rows in files for row in file_rows)
    )


def item(code: str | None, weight: object = "1,5", quantity: object = "1.000") -> dict:
    return {
        "cod": code,
        "asset": "CO",
        "type": " OR ",
        "theoricalQty": quantity,
        "part": weight,
    }


def make_page_body(*items: object) -> str:
    """Build a JSON page body from the items. A string is shorthand for an item with that code."""
    return json.dumps(
        {
            "page": {},
            "results": [
                item(entry) if isinstance(entry, str) else entry for entry in items
            ],
        }
    )


def make_response(
    run_id: int, page: int, body: str | None, status: int | None = 200
) -> tuple:
    return run_id, page, timestamp_at(9), status, body


def make_s3_record(
    key: str | None, bucket: str | None = "lake", size: int | None = 100
) -> dict:
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": size}}}


def make_s3_notification(*records: object) -> str:
    """Build an S3 event notification. A string is shorthand for a record with that object key."""
    return json.dumps(
        {
            "Records": [
                make_s3_record(record) if isinstance(record, str) else record
                for record in records
            ]
        }
    )


def list_parquet_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))
