"""Explicit schemas for the input and published tables. Input schemas are never inferred.

The stored column names are Portuguese: ``indice`` (index), ``anomesdia`` (snapshot date), ``codigo``
(security code), ``acao`` (company), ``tipo`` (share type), ``qtde_teorica`` (theoretical share count),
``part_pct`` (weight in percent) and ``nivel_participacao`` (size tier).
"""

INDEX_DAY_KEY = ["indice", "anomesdia"]
HOLDING_KEY = ["indice", "ticker"]

FEEDS_SCHEMA = (
    "indice string, lang string, segment string, page_size int, max_pages int"
)
RUNS_SCHEMA = "run_id bigint, indice string, started_at timestamp_ntz"
RESPONSES_SCHEMA = (
    "run_id bigint, page int, fetched_at timestamp_ntz, status int, body string"
)
LISTING_SCHEMA = "file_path string, modified_at timestamp_ntz, size_bytes bigint"
EVENTS_SCHEMA = "event_id bigint, sent_at timestamp_ntz, payload string"
EXPORTS_SCHEMA = (
    "export_id bigint, indice string, exported_at timestamp_ntz, content string"
)

SNAPSHOT_SCHEMA = (
    "indice string, anomesdia date, codigo string, acao string, tipo string, "
    "qtde_teorica bigint, part_pct double"
)
RAW_SCHEMA = f"{SNAPSHOT_SCHEMA}, file_path string, modified_at timestamp_ntz"
EXTRACTED_SCHEMA = f"run_id bigint, {SNAPSHOT_SCHEMA}, started_at timestamp_ntz"

UNTIERED_SCHEMA = (
    "indice string, anomesdia date, ticker string, acao string, tipo string, "
    "n_acoes_teoricas bigint, part_pct double, diff_part_pct double"
)
REFINED_SCHEMA = f"{UNTIERED_SCHEMA}, nivel_participacao string"
