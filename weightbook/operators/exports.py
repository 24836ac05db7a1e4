"""Encode and decode JSON exports, each of which stores one snapshot as a single array of objects."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.dates import parse_iso_date
from weightbook.functions.documents import (
    parse_array_elements,
    parse_json_strict,
    inline_struct,
)
from weightbook.operators.joins import lookup_join
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.scratch import materialize

EXPORTED_ROW_SCHEMA = "struct<codigo string, acao string, tipo string, qtde_teorica bigint, part_pct double, anomesdia string>"


def encode_exports(snapshot_rows: DataFrame) -> DataFrame:
    """Serialize each snapshot to one `schemas.EXPORTS_SCHEMA` row plus ``anomesdia``, clustered by day.

    The input must include ``exported_at``. Objects are sorted by code and values are not cleaned, except that
    infinite weights become null because JSON cannot represent them. Each snapshot is serialized to a single
    value, so it must fit in one task.
    """
    weight = F.when(F.abs("part_pct") < math.inf, F.col("part_pct")).alias("part_pct")
    fields = F.struct("codigo", "acao", "tipo", "qtde_teorica", weight, "anomesdia")
    content = F.to_json(
        F.sort_array(F.collect_list(fields)), {"ignoreNullFields": "false"}
    )
    partitioned = snapshot_rows.repartitionByRange("anomesdia", "indice")
    exports = partitioned.groupBy(*INDEX_DAY_KEY, "exported_at").agg(
        content.alias("content")
    )
    return exports.withColumn(
        "export_id", F.xxhash64("indice", "exported_at", "content")
    )


def decode_exports(exports: DataFrame) -> DataFrame:
    """Parse each export into ``elements`` and add an ``error`` column, null if every element is an object.

    Exports are large, so they are repartitioned before parsing if there are too few partitions.
    """
    if (
        exports.rdd.getNumPartitions()
        < exports.sparkSession.sparkContext.defaultParallelism
    ):
        exports = exports.repartition("export_id")
    content = F.col("content")
    objects = F.col("objects")
    parsed = F.struct(
        parse_json_strict(content, f"array<{EXPORTED_ROW_SCHEMA}>").alias("objects")
    )
    fallback_elements = parse_array_elements(
        lambda element_type: parse_json_strict(content, f"array<{element_type}>"),
        EXPORTED_ROW_SCHEMA,
    )
    error = (
        F.when(content.isNull(), "the export has no content")
        .when(F.col("elements").isNull(), "the content is not a JSON array")
        .when(
            objects.isNull() | F.exists(objects, F.isnull),
            "the array holds something other than objects",
        )
    )
    return (
        exports.select("*", inline_struct(parsed))
        .withColumn("elements", F.coalesce(objects, fallback_elements))
        .withColumn("error", error)
        .drop("objects")
    )


def explode_exports(decoded: DataFrame) -> DataFrame:
    """Explode decoded exports into one uncleaned row per array element.

    Older exports have no date field. Their rows default to the export date and are flagged ``date_assumed``.
    """
    row_date = parse_iso_date(F.col("row.anomesdia"))
    with_counts = decoded.withColumn("n_objects", F.size("elements"))
    exploded = with_counts.select(
        "export_id",
        "indice",
        "exported_at",
        "n_objects",
        F.posexplode("elements").alias("pos", "row"),
    )
    return exploded.select(
        "export_id",
        "pos",
        "indice",
        F.coalesce(row_date, F.col("exported_at").cast("date")).alias("anomesdia"),
        "row.codigo",
        "row.acao",
        "row.tipo",
        "row.qtde_teorica",
        "row.part_pct",
        row_date.isNull().alias("date_assumed"),
        "exported_at",
        "n_objects",
    )


def get_latest_exported_snapshots(exports: DataFrame) -> DataFrame:
    """Return the rows of the latest export for each index and day, keeping the first row per code."""
    rows = materialize(
        explode_exports(decode_exports(exports)).filter(F.col("codigo").isNotNull())
    )
    latest_exports = (
        rows.select(*INDEX_DAY_KEY, "exported_at", "export_id")
        .distinct()
        .groupBy(*INDEX_DAY_KEY)
        .agg(
            F.max(F.struct("exported_at", "export_id"))["export_id"].alias("export_id")
        )
    )
    dedup_window = Window.partitionBy(*INDEX_DAY_KEY, "codigo").orderBy("pos")
    return (
        lookup_join(rows, latest_exports, latest_exports.columns, "left_semi")
        .withColumn("_nth", F.row_number().over(dedup_window))
        .filter(F.col("_nth") == 1)
        .drop("_nth", "pos", "date_assumed", "n_objects")
    )
