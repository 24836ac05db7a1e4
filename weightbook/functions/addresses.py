"""URL builders for the portfolio service, which takes its parameters as base64-encoded JSON in the path."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SERVICE_URL = "https://indices.example/portfolio/"

# The request payload that the service expects, and defaults for parameters that a feed does not set.
REQUEST_TEMPLATE = (
    '{"language": %s, "pageNumber": %s, "pageSize": %s, "index": %s, "segment": %s}'
)
DEFAULT_LANGUAGE = "pt-br"
DEFAULT_PAGE_SIZE = 120
DEFAULT_SEGMENT = "1"


def _escape_non_ascii(character: Column) -> Column:
    utf16_hex = F.translate(F.hex(F.encode(character, "UTF-16BE")), "ABCDEF", "abcdef")
    return F.when(F.ascii(character).between(32, 126), character).otherwise(
        F.regexp_replace(utf16_hex, "....", r"\\u$0")
    )


def json_string(text: Column) -> Column:
    """Encode ``text`` as a quoted JSON string in printable ASCII, with lowercase ``\\u`` escapes."""
    for character, escape_code in zip('\\"\b\f\n\r\t', '\\"bfnrt'):
        text = F.replace(text, F.lit(character), F.lit("\\" + escape_code))
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.concat(
        F.lit('"'),
        F.array_join(F.transform(characters, _escape_non_ascii), ""),
        F.lit('"'),
    )


def build_page_url(
    index: Column,
    page: Column,
    language: Column,
    page_size: Column,
    segment: Column,
    service_url: str = SERVICE_URL,
) -> Column:
    """Build the URL for one page of an index's portfolio. Null parameters fall back to their defaults."""
    payload = F.format_string(
        REQUEST_TEMPLATE,
        json_string(F.coalesce(language, F.lit(DEFAULT_LANGUAGE))),
        page,
        F.coalesce(page_size, F.lit(DEFAULT_PAGE_SIZE)),
        json_string(index),
        json_string(F.coalesce(segment, F.lit(DEFAULT_SEGMENT))),
    )
    # Strip line breaks, because Spark wraps base64 output at 76 characters.
    return F.concat(
        F.lit(service_url), F.replace(F.base64(payload.cast("binary")), F.lit("\r\n"))
    )
