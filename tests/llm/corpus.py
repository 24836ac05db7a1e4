"""Helpers for building small test corpora. All words, languages and sources are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from weightbook.llm.queries import SCHEMAS

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ra", "ne", "so", "pi"],
    "bb": ["sch", "ung", "berg", "heit", "zw", "öl", "st", "ach"],
    "cc": ["да", "ри", "мо", "ск", "ве", "лу", "ты", "же"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    " two\vwords ",
    "12 34 !!",
    "a\xa0b\x1fc \U0001f600 \0 É é",
    "x" * 70_000,
]
# Names that collide with the operators' intermediate or output columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row answer parse blocks rank slice slices draw size home bucket component node vector weight cell block "
    "score accepted n_words epoch position offset fingerprint kept a.b `c`"
).split()

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder."
)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def get_shingles(
    text: str | None, width: int, lower: bool = True
) -> set[tuple[str, ...]]:
    words = split_words(text, lower)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    return " ".join(
        f"edit{mark}x{i}" if i in positions else word
        for i, word in enumerate(split_words(text))
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from rows of ``(doc_id, text)``, optionally followed by ``lang`` and ``source``."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), len(row[1]) if row[1] is not None else None)
        for row in rows
    ]
    return make_dataframe(spark, SCHEMAS["documents"], padded_rows).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
