"""Data quality audits of the stored history: stale or null deltas, and mismatches between sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.dates import month_start
from weightbook.functions.tiers import WEIGHT_STEP, size_tier
from weightbook.operators.exports import get_latest_exported_snapshots
from weightbook.operators.joins import lookup_join
from weightbook.operators.refinement import IDENTITY_COLUMNS, previous_day_value
from weightbook.operators.snapshots import (
    get_latest_files,
    list_raw_files,
    get_snapshots,
    join_latest_file_as_of,
)
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.scratch import materialize


def find_stale_deltas(raw: DataFrame) -> DataFrame:
    """Find deltas that changed after their file arrived because the previous day's file was late or redelivered.

    Candidate snapshots are identified from file metadata first, so only their rows are shuffled.
    """
    files = materialize(list_raw_files(raw))
    previous_day_lookups = get_latest_files(files).withColumn(
        "anomesdia", F.date_sub("anomesdia", 1)
    )
    paths_by_role = F.create_map(
        F.lit("own"),
        "file_path",
        F.lit("at_arrival"),
        "file_then",
        F.lit("now"),
        "file_now",
    )
    files_to_read = (
        join_latest_file_as_of(
            previous_day_lookups, files, INDEX_DAY_KEY, "modified_at"
        )
        .filter(~F.col("file_then").eqNullSafe(F.col("file_now")))
        .select(
            F.date_add("anomesdia", 1).alias("anomesdia"),
            F.explode(paths_by_role).alias("role", "file_path"),
        )
        .dropna()
    )

    def get_weight(role: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col("part_pct")))

    return (
        lookup_join(
            raw.drop("anomesdia"), files_to_read, ["file_path"], spread_by="codigo"
        )
        .groupBy(*INDEX_DAY_KEY, F.col("codigo").alias("ticker"), *IDENTITY_COLUMNS)
        .agg(
            *(
                (get_weight("own") - get_weight(role)).alias(f"diff_{role}")
                for role in ("at_arrival", "now")
            )
        )
        .filter(~F.col("diff_at_arrival").eqNullSafe(F.col("diff_now")))
        .drop(*IDENTITY_COLUMNS)
    )


def delta_null_reasons(refined_with_calendar: DataFrame) -> DataFrame:
    """Count refined rows per index and month by the reason their delta is null, or ``has_delta`` if it is not."""
    previous_day = F.col("previous_day")
    reason = (
        F.when(previous_day.isNull(), "first_day")
        .when(previous_day != F.date_sub("anomesdia", 1), "missing_day")
        .when(previous_day_value("anomesdia", same=()).isNull(), "new_ticker")
        .when(previous_day_value("acao", same=()) != F.col("acao"), "name_changed")
        .when(previous_day_value("tipo", same=()) != F.col("tipo"), "type_changed")
        .when(F.col("diff_part_pct").isNull(), "null_weight")
        .otherwise("has_delta")
    )
    return (
        refined_with_calendar.withColumn("reason", reason)
        .groupBy("indice", month_start("anomesdia").alias("month"), "reason")
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("ticker").alias("n_tickers")
        )
    )


def find_unchanged_snapshots(refined: DataFrame) -> DataFrame:
    """Find ranges of consecutive days with an identical portfolio, such as over weekends or when the source is stale.

    No checksum is used: a snapshot is unchanged if every row and the row count match the previous day's.
    """
    is_row_unchanged = previous_day_value(
        "anomesdia", same=(*IDENTITY_COLUMNS, "n_acoes_teoricas", "part_pct")
    ).isNotNull()
    index_window = Window.partitionBy("indice").orderBy("anomesdia")
    is_snapshot_unchanged = F.col("all_repeat") & F.lag("n_constituents").over(
        index_window
    ).eqNullSafe(F.col("n_constituents"))
    return (
        refined.withColumn("repeats", is_row_unchanged)
        .groupBy(*INDEX_DAY_KEY)
        .agg(
            F.count("*").alias("n_constituents"),
            F.bool_and("repeats").alias("all_repeat"),
        )
        .withColumn("first_day", F.when(~is_snapshot_unchanged, F.col("anomesdia")))
        .withColumn("first_day", F.max("first_day").over(index_window))
        .groupBy("indice", "first_day")
        .agg(
            F.max("anomesdia").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.max("n_constituents").alias("n_constituents"),
        )
        .filter(F.col("n_days") > 1)
    )


def find_security_conflicts(refined: DataFrame) -> DataFrame:
    """Find holdings whose name or type differs from the majority value across indices for that security and day.

    Each index is fetched independently, so a conflict indicates a stale or corrupt delivery. Indices are
    counted per name and type rather than compared pairwise.
    """
    security_key = ["ticker", "anomesdia"]
    n_agreeing = F.col("n_agreeing")
    holdings = refined.filter(F.col("ticker") != "").select(
        *INDEX_DAY_KEY, "ticker", *IDENTITY_COLUMNS
    )
    conflicting_securities = (
        holdings.groupBy(
            *security_key,
            *(F.col(name).alias(f"usual_{name}") for name in IDENTITY_COLUMNS),
        )
        .agg(F.count("*").alias("n_agreeing"))
        .groupBy(*security_key)
        .agg(
            F.max(F.struct(n_agreeing, "usual_acao", "usual_tipo")).alias("usual"),
            F.sum(n_agreeing).alias("n_indices"),
        )
        .select(*security_key, "usual.*", "n_indices")
        .filter(F.col("n_indices").between(n_agreeing + 1, 2 * n_agreeing - 1))
    )
    return (
        lookup_join(holdings, conflicting_securities, security_key)
        .filter(
            (F.col("acao") != F.col("usual_acao"))
            | (F.col("tipo") != F.col("usual_tipo"))
        )
        .select(*holdings.columns, "usual_acao", "usual_tipo", n_agreeing, "n_indices")
    )


def compute_implied_weights(refined: DataFrame) -> DataFrame:
    """For snapshots with exactly one null or zero weight, impute it as 100 percent minus the other weights.

    A constituent with an unparseable weight is published as small. This estimates its weight and tier, assuming
    the snapshot is otherwise complete, and excludes residuals within the rounding tolerance.
    """
    is_weight_missing = F.zeroifnull("part_pct") == 0
    implied_weight = F.col("implied_part_pct")
    return (
        refined.groupBy(
            *INDEX_DAY_KEY, F.when(is_weight_missing, F.col("ticker")).alias("ticker")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.zeroifnull("part_pct")).alias("weight"),
        )
        .groupBy(*INDEX_DAY_KEY)
        .agg(
            F.when(F.count("ticker") == 1, F.max("ticker")).alias("ticker"),
            F.round(100 - F.sum("weight"), 6).alias("implied_part_pct"),
            (F.sum("n_rows") * WEIGHT_STEP / 2).alias("rounding"),
        )
        .filter(F.col("ticker").isNotNull() & (implied_weight > F.col("rounding")))
        .select(
            *INDEX_DAY_KEY,
            "ticker",
            implied_weight,
            size_tier(implied_weight).alias("implied_tier"),
        )
    )


def reconcile_exports(exports: DataFrame, raw: DataFrame) -> DataFrame:
    """Count equal, differing and unmatched codes for each index-day that has both an export and a snapshot."""
    join_key = [*INDEX_DAY_KEY, "codigo"]
    values = F.struct("acao", "tipo", "qtde_teorica", "part_pct")
    exported_values = F.col("exported")
    stored_values = F.col("stored")
    export_snapshots = materialize(
        get_latest_exported_snapshots(exports).select(
            *join_key, "export_id", values.alias("exported")
        )
    )
    raw_snapshots = get_snapshots(
        lookup_join(
            raw,
            export_snapshots.select(*INDEX_DAY_KEY).distinct(),
            INDEX_DAY_KEY,
            "left_semi",
        )
    )
    return (
        export_snapshots.join(
            raw_snapshots.select(*join_key, values.alias("stored")), join_key, "full"
        )
        .groupBy(*INDEX_DAY_KEY)
        .agg(
            F.max("export_id").alias("export_id"),
            F.count_if(stored_values.isNull()).alias("n_only_export"),
            F.count_if(exported_values.isNull()).alias("n_only_raw"),
            F.count_if(exported_values == stored_values).alias("n_equal"),
            F.count_if(exported_values != stored_values).alias("n_different"),
        )
        .filter(F.col("n_only_raw") + F.col("n_equal") + F.col("n_different") > 0)
    )
