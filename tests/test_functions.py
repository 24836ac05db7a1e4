"""Tests for column expressions, using explicit cases and random strings checked against the standard library.

The malformed inputs are synthetic.
"""

import base64
import datetime as dt
import json
import random
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tests.builders import timestamp_at, day, make_dataframe
from weightbook.functions import addresses, cleaning, dates, documents, paths
from weightbook.functions.tiers import size_tier


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    df = make_dataframe(
        spark, f"nth int, value {data_type}", enumerate(values)
    ).repartition(1)
    return [
        row[1] for row in sorted(df.select("nth", function(F.col("value"))).collect())
    ]


def generate_random_strings(tokens: Sequence[str], count: int = 3_000) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(count)]


def test_clean_text_trims_and_collapses_all_unicode_whitespace(spark):
    whitespace_chars = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    texts = generate_random_strings([*whitespace_chars, *"aÇ​﻿᠎" * 5])
    assert apply_column_function(spark, cleaning.clean_text, [*texts, None]) == [
        " ".join(text.split()) for text in texts
    ] + [""]


NUMBER_PARSING_CASES = {
    # input: (parsed quantity, parsed weight, parsed weight with strip_percent=False)
    None: (0, 0.0, 0.0),
    "": (0, 0.0, 0.0),
    "abc": (0, 0.0, 0.0),
    "5.123.456.789": (5_123_456_789, 0.0, 0.0),
    " 1 234\n": (1234, 0.0, 0.0),
    " 0,731 ": (0, 0.731, 0.731),
    "5,2%": (0, 5.2, 0.0),
    "5,2 %": (0, 5.2, 0.0),
    "1.234,5": (0, 0.0, 0.0),
    "12.0": (120, 12.0, 12.0),
    "-1.000": (-1000, -1.0, -1.0),
    "+,5": (0, 0.5, 0.5),
    "7,": (0, 7.0, 7.0),
    "1e3": (0, 1000.0, 1000.0),
    "1e999": (0, 0.0, 0.0),
    "NaN": (0, 0.0, 0.0),
    "1,5d": (0, 0.0, 0.0),
    "0x1p3": (0, 0.0, 0.0),
    "1_000": (0, 0.0, 0.0),
    "١٢": (0, 0.0, 0.0),
    str(-(2**63)): (-(2**63), -(2.0**63), -(2.0**63)),
    str(2**63): (0, 2.0**63, 2.0**63),
}


def test_numbers_are_parsed_or_default_to_zero(spark):
    def apply_parsers(text: Column) -> Column:
        unstripped_weight = cleaning.clean_percentage(text, strip_percent=False)
        return F.struct(
            cleaning.clean_number(text),
            cleaning.clean_percentage(text),
            unstripped_weight,
        )

    assert (
        dict(
            zip(
                NUMBER_PARSING_CASES,
                apply_column_function(spark, apply_parsers, list(NUMBER_PARSING_CASES)),
            )
        )
        == NUMBER_PARSING_CASES
    )


def test_tier_upper_bounds_are_inclusive(spark):
    weights = [-1.0, 0.0, 0.1, 0.101, 1.0, 1.001, None]
    assert apply_column_function(spark, size_tier, weights, "double") == [
        "pequena"
    ] * 3 + ["media"] * 2 + ["grande", None]


def test_size_tier_accepts_custom_tiers(spark):
    tiers = {"heavy": 100.0, "light": 5.0}
    assert apply_column_function(
        spark, lambda weight: size_tier(weight, tiers), [5.0, 6.0], "double"
    ) == ["light", "heavy"]


def test_paths_are_url_decoded_once_with_invalid_escapes_preserved_or_replaced(spark):
    escapes = [
        f"%{byte}"
        for byte in "25 2B 3d 20 C3 a7 E2 82 AC F0 9F 98 80 ED A0 C0 E0 F4 90 FF".split()
    ]
    texts = generate_random_strings(
        [*escapes, "%", "%z", "%2", "+", "a", "ç", "\U0001f600"]
    )
    assert apply_column_function(spark, paths.decode_path, texts) == [
        unquote(text) for text in texts
    ]


def test_partition_date_uses_first_pattern_match_in_path(spark):
    cases = {
        "a/anomesdia=2024-02-29/b": (day(0), None),
        "anomesdia=24-1-1/xanomesdia=2024-03-011": (day(1), None),
        "anomesdia=2024-02-30/anomesdia=2024-03-01/": (None, "bad_date"),
        "anomesdia=0000-01-01": (None, "bad_date"),
        "ANOMESDIA=2024-03-01": (None, "no_date"),
    }
    actual = apply_column_function(
        spark,
        lambda path: F.struct(
            paths.partition_date(path), paths.partition_date_error(path)
        ),
        list(cases),
    )
    assert actual == list(cases.values())


def test_uris_are_split_into_bucket_key_and_prefix(spark):
    cases = {
        "s3://b/x/y?z#.parquet": ("b", "x/y?z#.parquet", "x/"),
        "s3://b///x/\n/y": ("b", "x/\n/y", "x/\n/"),
        "s3://b/top": ("b", "top", "/"),
        "s3:///": ("", "", "/"),
    }
    extractors = [paths.bucket_of, paths.key_of, paths.key_prefix_of]
    assert apply_column_function(
        spark,
        lambda uri: F.struct(*(extractor(uri) for extractor in extractors)),
        list(cases),
    ) == list(cases.values())


def test_previous_day_path_also_replaces_date_in_bucket_and_file_names(spark):
    path_template = "s3://b-{0}/anomesdia={0}/{0}.parquet"
    actual = apply_column_function(
        spark,
        lambda path: paths.previous_day_path(path, paths.partition_date(path)),
        [path_template.format(day(1))],
    )
    assert actual == [path_template.format(day(0))]


def test_strings_are_serialized_as_ascii_json(spark):
    texts = generate_random_strings(
        [*map(chr, range(0x22)), *'"\\/$%sAF\x7fç \U0001f600' * 3]
    )
    assert apply_column_function(spark, addresses.json_string, texts) == [
        json.dumps(text) for text in texts
    ]


def test_long_page_url_has_no_line_breaks_and_uses_defaults(spark):
    index, null_col = "Í" * 60, F.lit(None)
    (url,) = apply_column_function(
        spark,
        lambda index_code: addresses.build_page_url(
            index_code, F.lit(3), null_col, null_col, null_col, "x/"
        ),
        [index],
    )
    request = json.loads(base64.b64decode(url.removeprefix("x/"), validate=True))
    assert list(request.values()) == ["pt-br", 3, 120, index, "1"]


def test_parse_array_field_accepts_only_complete_valid_json_objects(spark):
    valid = ['{"a": [{"b": "1"}]}', ' \n{"a":[{"b":"1"}], "c": {"complete": false}}\n']
    invalid = [
        *[None, "", " ", "null", "[]", "5", '"text"', '[{"a": [{"b": "1"}]}]'],
        *[
            '{"a": [{"b": "1"}]',
            '{"a": [{"b": "1"}]} x',
            '{"a": [{"b": "1"}]}}',
            '{"a": [{"b": "1"}]} {}',
        ],
        *[
            "{'a': []}",
            '{"a": [{"b": NaN}]}',
            '{"a": [{"b": "1"},]}',
            '{"a": [{"b": "1"}], "c": "cut',
        ],
        *['{"a": [{"b": "1"}]}, "c": 1', '{"a": [{"b": "1"}]},"complete":true}'],
        *[
            '{"a":[{"b":"1"}]}],"x":[1',
            '{"a":[{"b":"1"}]}],"complete":true}',
            '{},0],"values":[{"a":[{"b":"1"}]}',
        ],
    ]
    actual = apply_column_function(
        spark,
        lambda text: documents.parse_array_field(text, "a", "struct<b: string>"),
        valid + invalid,
    )
    expected = dict.fromkeys(valid, (True, [("1",)])) | dict.fromkeys(
        invalid, (False, None)
    )
    assert dict(zip(valid + invalid, actual)) == expected


def test_field_type_mismatch_does_not_invalidate_document(spark):
    cases = {
        "{}": None,
        '{"a": null}': None,
        '{"a": "text"}': None,
        '{"a": {"b": "1"}, "c": 1}': None,
        '{"a": []}': [],
        json.dumps({"a": ['{"b": "in a string"}', ""]}): [None, None],
        '{"a": [5, {"b": "1"}, null, [{"b": "2"}], "text"]}': [
            None,
            "1",
            None,
            None,
            None,
        ],
    }
    actual = apply_column_function(
        spark,
        lambda text: documents.parse_array_field(text, "a", "struct<b: string>"),
        list(cases),
    )
    assert [row.is_object for row in actual] == [True] * len(cases)
    assert [
        row.elements and [element and element.b for element in row.elements]
        for row in actual
    ] == list(cases.values())


def test_json_numbers_preserve_original_formatting(spark):
    numbers = ["12.0", "12345678.0", "1.50", "1e3", "-0.00001", "7", "9" * 30]

    def parse_document(text: Column) -> Column:
        return documents.parse_json_strict(
            documents.quote_numbers(text, ["n"]), "struct<n: string, s: string>"
        )

    actual = apply_column_function(
        spark,
        parse_document,
        [f'{{"s": "\\"n\\": 1.0,", "n" : {number} }}' for number in numbers],
    )
    assert actual == [(number, '"n": 1.0,') for number in numbers]


def test_weekdays_are_counted_for_every_start_day_and_range_length(spark):
    date_ranges = [
        (day(start), day(start + length)) for start in range(7) for length in range(16)
    ]
    counts_df = make_dataframe(spark, "first date, last date", date_ranges).withColumn(
        "n", dates.count_weekdays(F.col("first"), F.col("last"))
    )
    for start, end, n in counts_df.collect():
        assert n == sum(
            (start + dt.timedelta(offset)).weekday() < 5
            for offset in range((end - start).days + 1)
        )


def test_time_arithmetic_ignores_session_timezone_dst(strained):
    timestamps = [timestamp_at(10, half_hours / 2) for half_hours in range(10)]
    buckets = apply_column_function(
        strained,
        lambda timestamp: dates.time_bucket(timestamp, dt.timedelta(minutes=30)),
        timestamps,
        "timestamp_ntz",
    )
    assert [bucket - buckets[0] for bucket in buckets] == list(range(10))
    assert apply_column_function(
        strained, lambda date: dates.at_hour(date, 2), [day(10)], "date"
    ) == [timestamp_at(10, 2)]
