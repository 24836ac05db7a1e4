"""Object-store paths such as ``s3://bucket/raw/indice=CODE/anomesdia=2024-03-01/name.parquet``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weightbook.functions.dates import ISO_DATE_PATTERN, parse_iso_date

OBJECT_URI_PATTERN = r"(?s)\A[^:/]+://([^/]*)/*(.*)"


def decode_path(path: Column) -> Column:
    """Decode one level of percent-encoding.

    ``+`` and malformed escapes are preserved, and invalid UTF-8 bytes become U+FFFD.
    """
    escaped = F.replace(
        F.regexp_replace(path, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B")
    )
    # The JVM replaces an encoded surrogate as a whole, whereas Unicode recommends one U+FFFD per byte.
    return F.url_decode(F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))


def is_data_file(path: Column) -> Column:
    """Check whether the path is a Parquet data file, as opposed to a marker, checksum or temporary file."""
    return path.endswith(".parquet")


def parent_folder(path: Column) -> Column:
    """Return the path up to and including its last slash, or ``""`` if it has none."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def path_depth(path: Column) -> Column:
    """Count the slashes in the path."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/")))


def path_prefix(path: Column, depth: Column) -> Column:
    """Return the path up to and including its ``depth``-th slash, or ``""`` at depth 0."""
    prefix = F.call_function("substring_index", path, F.lit("/"), depth)
    return F.when(depth > 0, F.concat(prefix, F.lit("/"))).otherwise("")


def bucket_of(uri: Column) -> Column:
    """Extract the bucket name, between the scheme and the next slash."""
    return F.regexp_extract(uri, OBJECT_URI_PATTERN, 1)


def key_of(uri: Column) -> Column:
    """Extract the object key, without leading slashes."""
    return F.regexp_extract(uri, OBJECT_URI_PATTERN, 2)


def key_prefix_of(uri: Column) -> Column:
    """Return the object key's parent folder, or ``"/"`` for an object at the bucket root."""
    return F.coalesce(F.nullif(parent_folder(key_of(uri)), F.lit("")), F.lit("/"))


def partition_index(path: Column) -> Column:
    """Extract the index code from the first ``indice=CODE`` folder with a non-empty code, or null if there is none."""
    return F.nullif(F.regexp_extract(path, r"(?:\A|/)indice=([^/]+)/", 1), F.lit(""))


def _partition_date_text(path: Column) -> Column:
    return F.regexp_extract(path, f"anomesdia=({ISO_DATE_PATTERN})", 1)


def partition_date(path: Column) -> Column:
    """Parse the first ``anomesdia=YYYY-MM-DD`` in the path. Return null if the date is missing or invalid."""
    return parse_iso_date(_partition_date_text(path))


def partition_date_error(path: Column) -> Column:
    """Return the reason `partition_date` is null (``no_date`` or ``bad_date``), or null if the date is valid."""
    return F.when(_partition_date_text(path) == "", "no_date").when(
        partition_date(path).isNull(), "bad_date"
    )


def folder_date(folder: Column) -> Column:
    """Parse the date of a daily partition folder. Return null for other folders, including a partition's subfolders."""
    return parse_iso_date(
        F.regexp_extract(folder, rf"anomesdia=({ISO_DATE_PATTERN})/\z", 1)
    )


def previous_day_path(path: Column, day: Column) -> Column:
    """Replace every occurrence of ``day`` with the previous day, including in bucket and file names."""
    return F.replace(path, day.cast("string"), F.date_sub(day, 1).cast("string"))
