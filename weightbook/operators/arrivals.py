"""Parse S3 event notifications for new files. Supports both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.functions.documents import parse_array_field, inline_struct
from weightbook.functions.paths import (
    bucket_of,
    decode_path,
    key_of,
    key_prefix_of,
    partition_date,
    partition_date_error,
    previous_day_path,
)

S3_RECORD_SCHEMA = "struct<s3: struct<bucket: struct<name: string>, object: struct<key: string, size: string>>>"


def _parse_s3_object(record: Column) -> Column:
    bucket = record["s3"]["bucket"]
    s3_object = record["s3"]["object"]
    return F.struct(
        F.concat(F.lit("s3://"), bucket["name"], F.lit("/"), s3_object["key"]).alias(
            "uri"
        ),
        s3_object["size"].try_cast("bigint").alias("size"),
    )


def decode_messages(events: DataFrame) -> DataFrame:
    """Parse each message, adding ``records`` (``uri`` and ``size``), ``input_file`` and ``error``.

    ``input_file`` is the first record's URI, still percent-encoded. If it is null, ``error`` gives the reason.
    """
    records = F.col("records")
    error = (
        F.when(~F.col("is_object"), "the payload is not a JSON object")
        .when(F.size(records) == 0, "the message has no records")
        .when(
            F.col("input_file").isNull(),
            "the first record lacks a bucket name or an object key",
        )
    )
    return (
        events.select(
            "*",
            inline_struct(
                parse_array_field(F.col("payload"), "Records", S3_RECORD_SCHEMA)
            ),
        )
        .withColumn(
            "records", F.coalesce(F.transform("elements", _parse_s3_object), F.array())
        )
        .withColumn("input_file", F.get(records, 0)["uri"])
        .withColumn("error", error)
        .drop("is_object", "elements")
    )


def decode_distinct_messages(events: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages by ``event_id``, then parse them with `decode_messages`."""
    return decode_messages(events.dropDuplicates(["event_id"]))


def explode_message_records(messages: DataFrame) -> DataFrame:
    """Explode decoded messages into one row per record. A message without records produces one invalid row."""
    exploded_df = messages.select(
        "event_id",
        "sent_at",
        F.size("records").alias("n_records"),
        F.posexplode_outer("records.uri").alias("pos", "input_file"),
    )
    return exploded_df.select(
        "event_id",
        "sent_at",
        F.coalesce("pos", F.lit(0)).alias("pos"),
        "n_records",
        F.col("input_file").isNotNull().alias("valid"),
        "input_file",
    )


def get_triggered_paths(messages: DataFrame) -> DataFrame:
    """Return the decoded ``file_path`` for which each valid message triggers a refinement."""
    valid_df = messages.filter(F.col("input_file").isNotNull())
    return valid_df.select(
        "event_id", "sent_at", decode_path(F.col("input_file")).alias("file_path")
    )


def resolve_paths(messages: DataFrame) -> DataFrame:
    """Parse each triggered path into its components and derive the expected path of the previous day's data."""
    path, day = F.col("path"), F.col("anomesdia")
    return (
        get_triggered_paths(messages)
        .withColumnRenamed("file_path", "path")
        .withColumn("anomesdia", partition_date(path))
        .select(
            "event_id",
            path,
            bucket_of(path).alias("bucket"),
            key_of(path).alias("object_key"),
            key_prefix_of(path).alias("prefix"),
            day,
            F.date_sub(day, 1).alias("previous_day"),
            previous_day_path(path, day).alias("previous_path"),
            partition_date_error(path).alias("error"),
        )
    )
