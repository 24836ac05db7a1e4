"""Cleaning functions for text and for numbers in Brazilian format (``1.234.567`` and ``0,731``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII separator control characters.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Spark's casts also accept forms such as "1.5d", "0x1p3" and "NaN", so valid formats are matched explicitly.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def clean_text(text: Column) -> Column:
    """Trim, collapse consecutive whitespace to one space, and replace null with ``""``."""
    return F.coalesce(
        F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " ")), F.lit("")
    )


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group of a full match, or null. Casting null avoids the cost of a failed cast."""
    return F.nullif(F.regexp_extract(text, rf"\A{pattern}\z", 1), F.lit(""))


def parse_number(text: Column) -> Column:
    """Parse a 64-bit integer, allowing dots or whitespace as digit separators. Return null if invalid."""
    digits = F.regexp_replace(F.replace(text, F.lit(".")), WHITESPACE_PATTERN, "")
    return _regexp_extract_or_null(digits, f"({INTEGER_PATTERN})").try_cast("bigint")


def parse_percentage(text: Column, strip_percent: bool = True) -> Column:
    """Parse a finite number with a decimal comma or dot. Return null if invalid.

    The value stays on its 0-100 scale. If ``strip_percent`` is false, text containing ``%`` is invalid.
    """
    normalized = F.replace(
        F.replace(text, F.lit("%")) if strip_percent else text, F.lit(","), F.lit(".")
    )
    value = _regexp_extract_or_null(
        normalized, f"{WHITESPACE_PATTERN}*+({DECIMAL_PATTERN}){WHITESPACE_PATTERN}*+"
    ).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def clean_number(text: Column) -> Column:
    """Apply `parse_number`, defaulting to 0 for unparseable text."""
    return F.coalesce(parse_number(text), F.lit(0))


def clean_percentage(text: Column, strip_percent: bool = True) -> Column:
    """Apply `parse_percentage`, defaulting to 0 for unparseable text."""
    return F.coalesce(parse_percentage(text, strip_percent), F.lit(0.0))
