"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into words. Return an empty array for null text."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(extract_words(text)).cast("bigint")


def assign_fold(key_col: str, n_folds: int) -> Column:
    """Assign a fold that other systems can reproduce: the CRC-32 of the key as a string, modulo ``n_folds``."""
    return F.crc32(F.col(key_col).cast("string").cast("binary")) % n_folds


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def wrap_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct, so that ``temp_columns`` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unwrap_columns(wrapped: DataFrame, **added: Column) -> DataFrame:
    """Undo `wrap_columns` and include the ``added`` columns, replacing any existing columns with the same names."""
    original_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in wrapped.schema["row"].dataType.names
    }
    return wrapped.select(
        *(
            original_columns
            | {name: column.alias(name) for name, column in added.items()}
        ).values()
    )
