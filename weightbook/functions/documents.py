"""Strict parsing of JSON documents with explicit schemas."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def quote_numbers(text: Column, keys: Iterable[str]) -> Column:
    """Quote the numeric values under ``keys``, so that parsing preserves their original text.

    Otherwise Spark would return ``12345678.0`` as ``1.2345678E7``. Integers are unaffected, so the
    rewrite is skipped in the common case where all of a document's numbers are integers.
    """
    key_pattern = "|".join(keys)
    quoted = F.regexp_replace(
        text,
        rf'("(?:{key_pattern})"\s*+:\s*+)({JSON_NUMBER_PATTERN})(?=\s*+[,}}])',
        '$1"$2"',
    )
    return F.when(text.rlike(r":\s*+-?[0-9]++[.eE]"), quoted).otherwise(text)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse all of ``text`` with ``schema``. Return null for invalid JSON or a schema mismatch.

    ``from_json`` alone ignores text after the first value, and may return partial results for a truncated document.
    To detect both, the text is wrapped in an envelope, where it must be the only element of an array followed
    by a sentinel field. Text that could close that array and open another must also parse as the field value of an
    object, which rejects any such injection.
    """

    def wrap_in_envelope(document: Column) -> Column:
        object_keys = F.json_object_keys(
            F.concat(F.lit('{"value":'), document, F.lit("}"))
        )
        is_safe_to_wrap = ~document.rlike(r'\]\s*+,\s*+"') | object_keys.isNotNull()
        return F.when(
            is_safe_to_wrap,
            F.concat(F.lit('{"values":['), document, F.lit('],"complete":true}')),
        )

    return evaluate_once(
        F.from_json(
            evaluate_once(text, wrap_in_envelope),
            f"values array<{schema}>, complete boolean",
            STRICT_JSON_OPTIONS,
        ),
        lambda parsed: F.when(
            parsed["complete"] & (F.array_size(parsed["values"]) == 1),
            parsed["values"][0],
        ),
    )


def parse_array_elements(
    parse_array: Callable[[str], Column], element_schema: str
) -> Column:
    """Parse each array element separately, leaving it empty if it does not match ``element_schema``.

    Use this as a fallback when Spark rejects a whole array because one element does not match the schema.
    ``parse_array`` parses the array with a given element type. Variants preserve value types but reject
    duplicate keys, so parsing the elements as strings is the last resort.
    """
    return F.coalesce(
        F.transform(
            parse_array("variant"),
            lambda value: F.try_variant_get(value, "$", element_schema),
        ),
        F.transform(
            parse_array("string"),
            lambda text: F.from_json(text, element_schema, STRICT_JSON_OPTIONS),
        ),
    )


def parse_array_field(text: Column, field: str, element_schema: str) -> Column:
    """Parse the array under ``field`` of a JSON object, returning ``struct<is_object, elements>``.

    ``is_object`` is false unless the text is a valid JSON object. ``elements`` is null unless the field
    holds an array. An element that does not match the schema is returned empty without affecting the others.
    """
    fallback_elements = parse_array_elements(
        lambda data_type: parse_json_strict(
            text, f"struct<{field}: array<{data_type}>>"
        )[field],
        element_schema,
    )
    return evaluate_once(
        parse_json_strict(text, f"struct<{field}: array<{element_schema}>>"),
        lambda document: F.struct(
            document.isNotNull().alias("is_object"),
            F.when(
                document.isNotNull(), F.coalesce(document[field], fallback_elements)
            ).alias("elements"),
        ),
    )


def inline_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns using a generator.

    During predicate pushdown, Catalyst copies a projected expression into every filter pushed below the projection.
    It cannot do so through a generator, so a document expanded this way is parsed only once.
    """
    return F.inline(F.array(struct))
