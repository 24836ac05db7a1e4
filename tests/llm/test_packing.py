"""Tests that sequence packing preserves token IDs exactly and adds little padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.builders import make_dataframe
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    needs_tokenizer,
    generate_text,
)
from weightbook.llm import packing, queries

pytestmark = needs_tokenizer


def encode_texts(texts: list[str | None], tokenizer_path: str) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(name):
    tokenizer_path = Path(queries.default_tokenizer()).with_name(name)
    rng = random.Random(1)
    parts = [*"aZs1.,'<|>é中 \n\t\r\v\x1c\x85\xa0\N{EM SPACE}\U0001f600"]
    parts += [" ", " ", "'ll", "it", "<|endoftext|>", "endoftext"]
    texts = [
        "",
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3_000)),
    ]
    ids, offsets = packing.CachingEncoder(
        tokenizer_path.read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == encode_texts(texts, str(tokenizer_path))


def test_rare_word_encoding_matches_tokenizer():
    tokenizer_path = queries.default_tokenizer()
    rng = random.Random(2)
    alphabets = [
        "ab",
        "etaoinshr",
        "eéèêaàuüßçsStT",
        [chr(code_point) for code_point in range(0x41, 0x190)],
    ]
    texts = [
        " ".join(
            "".join(rng.choices(alphabet, k=rng.choice([1, 3, 8, 20, 101])))
            for _ in range(20)
        )
        for alphabet in alphabets * 200
    ]
    ids, offsets = packing.CachingEncoder(
        Path(tokenizer_path).read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == encode_texts(texts, tokenizer_path)


def test_packing_round_trips_all_documents_including_edge_cases(
    any_session, monkeypatch
):
    monkeypatch.setattr(packing, "SLICE_TOKENS", 40 * packing.LEAST_TOKENS)
    tokenizer_path = queries.default_tokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(generate_text(n, n % 50) for n in range(200)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(make_documents_df(any_session, rows)),
        tokenizer_path,
        max_tokens=64,
        end_id=7,
    )
    packed_df = packing.pack_chunks(with_conflicting_columns(chunks_df), max_tokens=64)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 64, pad_id=9).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    restored, sequence_lengths = [], Counter()
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        restored.append(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, tuple(ids.tolist()))
        )
    encoded_docs = [
        (row[0], (*ids, 7))
        for row, ids in zip(
            rows, encode_texts([text for _, text in rows], tokenizer_path)
        )
    ]
    expected = [
        (doc_id, i, len(ids), ids[i : i + 64])
        for doc_id, ids in encoded_docs
        for i in range(0, len(ids), 64)
    ]
    assert Counter(restored) == Counter(expected)
    for sequence_id, row in sequences.items():
        assert np.frombuffer(row.ids, "<u4")[
            sequence_lengths[sequence_id] :
        ].tolist() == [9] * (64 - row.n_tokens)


def test_handles_empty_input_and_invalid_chunk_lengths(spark):
    assert packing.pack_chunks(
        packing.tokenize_and_chunk(
            make_documents_df(spark, []), queries.default_tokenizer()
        )
    ).isEmpty()
    chunks_df = make_dataframe(
        spark,
        "doc_id int, start int, length int",
        [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, None, 8)],
    )
    assignments = to_sorted_tuples(
        packing.pack_chunks(chunks_df, max_tokens=8), "doc_id", "sequence_id", "offset"
    )
    assert assignments == [(1, None, None), (2, None, None), (3, None, None), (4, 0, 0)]


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_worst_fit_decreasing(seed):
    rng, pack_sizes = random.Random(seed), []
    lengths = sorted(
        rng.choices(rng.sample(range(1, 33), rng.randint(1, 12)), k=300), reverse=True
    )
    for length in lengths:
        pack_sizes.sort()
        pack_sizes[:1] = (
            [pack_sizes[0] + length]
            if pack_sizes and pack_sizes[0] + length <= 32
            else [*pack_sizes[:1], length]
        )
    plan = packing.plan_packs(Counter(lengths), max_tokens=32)
    assert sorted(
        pattern.used for pattern in plan for _ in range(pattern.n_packs)
    ) == sorted(pack_sizes)


def test_plan_size_is_bounded_regardless_of_chunk_count():
    assert (
        len(
            packing.plan_packs(
                {length: 10**12 // (length + 200) for length in range(1, 1025)}, 1024
            )
        )
        <= 2 * 1024
    )


def test_query_packs_each_token_once_with_little_padding(spark, medium_tables):
    docs = pq.read_table(f"{medium_tables}/documents.parquet").to_pydict()
    tokens = {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(
            docs["doc_id"], encode_texts(docs["text"], queries.default_tokenizer())
        )
    }
    sequences = defaultdict(list)
    packed_counts = Counter()
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
    ) in to_sorted_tuples(queries.sequence_packing(spark, medium_tables)):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(tokens[doc_id]))
        assert checksum == zlib.crc32(
            np.array(tokens[doc_id][start : start + length], "<u4").tobytes()
        )
        packed_counts[doc_id] += length
        sequences[sequence_id].append((offset, length))
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    for offsets, lengths in (zip(*sorted(chunks)) for chunks in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 1024
    assert packed_counts.total() / (1024 * len(sequences)) > 0.98
