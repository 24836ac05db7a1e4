"""Generators for small input tables that cover the edge cases the schemas allow.

All data, including the corrupted text, is synthetic and exists only for testing.
"""

import datetime as dt
import json
import random
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    timestamp_at,
    make_page_body,
    day,
    make_s3_notification,
    make_raw_path,
    make_raw_rows,
    make_s3_record,
)
from weightbook import schemas

TABLE_SCHEMAS = {
    "index_feeds": schemas.FEEDS_SCHEMA,
    "extract_runs": schemas.RUNS_SCHEMA,
    "page_responses": schemas.RESPONSES_SCHEMA,
    "raw_constituents": schemas.RAW_SCHEMA,
    "object_listing": schemas.LISTING_SCHEMA,
    "storage_events": schemas.EVENTS_SCHEMA,
    "json_exports": schemas.EXPORTS_SCHEMA,
}
# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_CODES = [
    "",
    "007",
    "7",
    "a/b c",
    "c1",
    "50%=x",
    "__HIVE_DEFAULT_PARTITION__",
    "L" * 300,
    "�",
    "\U0001f600",
]
PLAIN_CODES = [f"C{i}" for i in range(30)]
INDEX_MEMBERS = {
    "BROAD": PLAIN_CODES + EDGE_CASE_CODES,
    "TWIN1": PLAIN_CODES[:6],
    "TWIN2": PLAIN_CODES[:6],
    "NEAR": PLAIN_CODES[1:8],
    "FARTHER": PLAIN_CODES[3:9],
    "ÍMPAR": ["C0", *EDGE_CASE_CODES[:5]],
    "BLANK": [""],
}
# Maps a day offset to (old code, new code). The C21 and C40 changes form a cycle.
CODE_CHANGES = {
    -20: ("C20", "C31"),
    -10: ("C31", "C32"),
    -5: ("C21", "C40"),
    4: ("C40", "C21"),
}
DAYS = range(-33, 13)
MALFORMED_JSON = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "<html>busy</html>",
    '{"results": [{"cod": "C1"}',
    '{"Records": [',
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    raw_rows = [
        row for index in INDEX_MEMBERS for row in _generate_index_history(rng, index)
    ]
    listing = list(_generate_listing(rng, raw_rows))
    runs = [
        (
            run_id,
            rng.choice([*INDEX_MEMBERS, "NEW"]),
            timestamp_at(11 + run_id % 4, rng.choice([3, 3, 23.999])),
        )
        for run_id in range(-3, 45)
    ]
    feeds = [
        (index, None, None, None, 3) for index in [*list(INDEX_MEMBERS)[2:], "NEVER"]
    ]
    tables = {
        "index_feeds": [
            *feeds,
            ("BROAD", "en-us", 'a"b\\', 5, 40),
            ("IDLE \U0001f600", "", "", 0, 0),
        ],
        "extract_runs": runs,
        "page_responses": [
            row for run_id in range(-2, 47) for row in _generate_responses(rng, run_id)
        ],
        "raw_constituents": raw_rows,
        "object_listing": listing,
        "storage_events": list(_generate_events(rng, listing)),
        "json_exports": list(_generate_exports(rng, raw_rows)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_index_history(rng: random.Random, index: str) -> Iterator[tuple]:
    codes = INDEX_MEMBERS[index]
    holdings = {
        code: (
            f"CO {(PLAIN_CODES + EDGE_CASE_CODES).index(code) // 2}",
            "OR SA",
            2**33 + i,
            100 / len(codes),
        )
        for i, code in enumerate(codes)
    }
    for day_offset in DAYS:
        old_code, new_code = CODE_CHANGES.get(day_offset, (None, None))
        if old_code in holdings:
            holdings[new_code] = holdings.pop(old_code)
        if day_offset == -7 or rng.random() < 0.05:
            continue
        if day(day_offset).weekday() not in (6, 0):
            holdings = {
                code: _perturb_holding(rng, *values)
                for code, values in holdings.items()
            }
        for file_name in ["m", "a b+c", "z%"][: rng.choices([1, 2, 3], [7, 2, 1])[0]]:
            modified_at = rng.choice(
                [timestamp_at(day_offset)] * 3
                + [
                    timestamp_at(day_offset, 2.5),
                    timestamp_at(day_offset, 10),
                    timestamp_at(day_offset + 2, 3.25),
                ]
            )
            snapshot = (
                holdings if rng.random() < 0.6 else _corrupt_holdings(rng, holdings)
            )
            yield from make_raw_rows(
                day_offset, snapshot, index, file_name, modified_at
            )


def _perturb_holding(
    rng: random.Random, name: str, share_type: str, shares: int, weight: float
) -> tuple:
    if rng.random() < 0.03:
        name, share_type, shares, weight = rng.choice(
            [
                (f"CO {rng.randrange(60)}", share_type, shares, weight),
                (name, rng.choice(["PF XD S1", "OR", " OR"]), shares, weight),
                (name, share_type, shares * rng.choice([2, 3]), weight),
                (name, share_type, shares, rng.choice([0.1, 1.0, 30.0])),
            ]
        )
    return name, share_type, shares, round(weight * rng.lognormvariate(0, 0.03), 3)


def _corrupt_holdings(rng: random.Random, holdings: dict) -> dict:
    corrupted = dict(holdings)
    code = rng.choice(list(corrupted))
    name, share_type, shares, weight = corrupted.pop(code)
    if rng.random() < 0.8:
        bad_weight = rng.choice([None, None, 0.0, -1.5, 1e-7, 250.0, 0.1, 1.0])
        corrupted[code] = rng.choice(
            [
                (name, share_type, shares, bad_weight),
                ("", "", rng.choice([0, -5]), weight),
            ]
        )
    return corrupted


def _generate_listing(rng: random.Random, raw_rows: list[tuple]) -> Iterator[tuple]:
    raw_files = {row[-2]: row[-1] for row in raw_rows}
    rerun_files = {
        make_raw_path("BROAD", 10, f"rerun-{i}"): timestamp_at(
            10, 1, 900 * rng.randrange(130)
        )
        for i in range(200)
    }
    edge_case_paths = [
        "s3://lake/top.parquet",
        "loose anomesdia=2024-03-02.parquet",
        "s3://lake/raw/indice=NEAR/anomesdia=2024-02-30/a.parquet",
        "s3://lake/raw/indice=NEAR/anomesdia=2024-03-02/",
        "s3://lake/raw/indice=NEAR/anomesdia=2024-03-02/_SUCCESS",
        "s3://lake/raw/indice=NEAR/anomesdia=2024-03-02/a.PARQUET",
        "s3://lake/raw/indice=NEAR/anomesdia=2024-03-02/sub/ação.parquet",
        "s3://lake/raw/indice=/indice=NEAR/anomesdia=2024-03-03/sub/a.parquet",
        "s3://copy-2024-03-02/raw/xindice=NEAR/anomesdia=2024-03-02/2024-03-02.parquet",
        "s3://copy-2024-03-03/raw/xindice=NEAR/anomesdia=2024-03-03/2024-03-03.parquet",
    ]
    for path, modified_at in {
        **raw_files,
        **rerun_files,
        **dict.fromkeys(edge_case_paths, timestamp_at(2, 23)),
    }.items():
        yield path, modified_at, rng.choice([0, 512, 2**33])


def _generate_events(rng: random.Random, listing: list[tuple]) -> Iterator[tuple]:
    def make_event_record(path: str, size: int) -> dict:
        bucket, _, key = path.removeprefix("s3://").partition("/")
        key_variant = rng.choice(
            [quote(key)] * 6 + [key, f"/{key}", key.replace("raw", "r%E9w%zz%C3")]
        )
        return make_s3_record(key_variant, bucket, rng.choice([size, size, None]))

    for event_id, (path, modified_at, size) in enumerate(listing + listing[:1] * 40):
        records = [make_event_record(path, size)]
        if rng.random() < 0.2:
            extra_record = rng.choice(
                [
                    make_event_record(rng.choice(listing)[0], 1),
                    make_s3_record(None),
                    make_s3_record("k", None),
                    {},
                    None,
                    5,
                ]
            )
            records.insert(rng.randrange(2), extra_record)
        payload = (
            make_s3_notification(*records)
            if rng.random() < 0.9
            else rng.choice([*MALFORMED_JSON, make_s3_notification()])
        )
        delay = dt.timedelta(
            seconds=rng.choice([0, 2.5, 2.5, 600, 600.000001, -1, 200_000])
        )
        yield from [(event_id, modified_at + delay, payload)] * (
            300 if event_id == 3 else rng.choice([0, 1, 1, 1, 2])
        )


def _generate_responses(rng: random.Random, run_id: int) -> Iterator[tuple]:
    values_by_field = {
        "cod": [*PLAIN_CODES[:8], " C1 ", "c1", "", None, "007", "a/b\t\x1cc"],
        "asset": ["CO 0", "CO 1", 'AÇÃO "X"', "", None],
        "type": ["OR    SA", "OR SA", "PF", None],
        "theoricalQty": [
            "8.589.934.592",
            " 1 234",
            "-1.000",
            "+7",
            "",
            " ",
            None,
            "1,5",
            "9" * 19,
            12.0,
            12,
        ],
        "part": [
            "0,731",
            "0,1",
            "1",
            "5,2%",
            "-,5",
            "1e2",
            "1.234,5",
            "",
            "%",
            None,
            "nan",
            "1e999",
            "1,5d",
            2.25,
        ],
    }

    def generate_item() -> dict:
        fields = {
            key: rng.choice(values)
            for key, values in values_by_field.items()
            if rng.random() < 0.95
        }
        return fields | rng.choice(
            [{}] * 6 + [{"Part": True}, {"a.b/c": [1]}, {"extra": {"part": 1.5}}]
        )

    n_pages = 36 if run_id == 5 else rng.randrange(5)
    for page in range(1, n_pages + 2):
        status = 200
        body = make_page_body(
            *(
                generate_item()
                for _ in range(rng.randint(1, 6) if page <= n_pages else 0)
            )
        )
        if run_id != 5 and rng.random() < 0.2:
            status, body = rng.choice(
                [
                    (500, body),
                    (None, None),
                    (200, rng.choice(MALFORMED_JSON)),
                    (200, make_page_body()),
                ]
            )
        n_copies = (
            60
            if (run_id, page) == (5, 2)
            else rng.choice([1] * 8 + [2, int(run_id == 5)])
        )
        yield from [
            (
                run_id,
                page,
                timestamp_at(11 + run_id % 4, 23.99, 20 * page),
                status,
                body,
            )
        ] * n_copies


def _generate_exports(rng: random.Random, raw_rows: list[tuple]) -> Iterator[tuple]:
    keys = ["codigo", "acao", "tipo", "qtde_teorica", "part_pct"]
    for export_id in range(70):
        index, day_offset = rng.choice(list(INDEX_MEMBERS)), rng.choice([-8, -7, -7, 1])
        source_date = day(-8 if day_offset == -7 else day_offset)
        date_str = rng.choice(
            [str(day(day_offset))] * 4 + [None, "2024-02-30", "2024-3-1"]
        )
        records = [
            dict(zip(keys, row[2:7]), anomesdia=date_str)
            for row in raw_rows
            if row[:2] == (index, source_date)
        ]
        for record in records:
            if rng.random() < 0.15:
                record[rng.choice(keys)] = None
        content = json.dumps(records[rng.randrange(2) :], indent=2, ensure_ascii=False)
        if rng.random() < 0.2:
            content = rng.choice([*MALFORMED_JSON, content[:-1], f"{content} x"])
        yield export_id, index, timestamp_at(
            day_offset, rng.choice([15, 15, 24.5])
        ), content
