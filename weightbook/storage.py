"""Path utilities that work with any Hadoop-compatible file system."""

from collections.abc import Collection, Iterator

from pyspark.sql import SparkSession


def build_partition_glob(column: str, values: Collection) -> str:
    """Build a glob matching the partition directories for the given dates or numbers."""
    return f"{column}={{{','.join(sorted(map(str, values)))}}}"


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the files and directories matching a path or glob."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob."""
    return any(glob_paths(spark, pattern))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
