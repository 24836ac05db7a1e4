"""Track securities and companies across ticker, name and share type changes."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.operators.graphs import connected_components, resolve_chain_ends
from weightbook.operators.joins import lookup_join
from weightbook.operators.refinement import previous_day_value, holding_window
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.scratch import materialize


def resolve_issuers(raw: DataFrame) -> DataFrame:
    """Group tickers connected by shared company names into issuers, each keyed by its minimum ticker.

    Each ticker is linked only to the minimum ticker for its company name, so the edge count grows
    linearly rather than quadratically with the number of tickers sharing a name.
    """
    ticker_names = materialize(
        raw.filter(F.col("codigo") != "")
        .select(F.col("codigo").alias("ticker"), "acao")
        .distinct()
    )
    company_name = F.nullif("acao", F.lit(""))
    named_tickers = ticker_names.filter(company_name.isNotNull())
    min_tickers = named_tickers.groupBy("acao").agg(F.min("ticker").alias("anchor"))
    components = connected_components(
        lookup_join(named_tickers, min_tickers, ["acao"]).select("ticker", "anchor")
    )
    with_issuer_key = lookup_join(
        ticker_names, components.toDF("ticker", "component"), ["ticker"], "left"
    ).withColumn("issuer_key", F.coalesce("component", "ticker"))
    issuer_counts = with_issuer_key.groupBy("issuer_key").agg(
        F.count_distinct("ticker").alias("n_tickers"),
        F.count_distinct(company_name).alias("n_names"),
    )
    issuers = lookup_join(
        with_issuer_key.select("ticker", "issuer_key").distinct(),
        issuer_counts,
        ["issuer_key"],
    )
    return issuers.select("ticker", "issuer_key", "n_tickers", "n_names")


def detect_type_changes(refined: DataFrame) -> DataFrame:
    """Return day-over-day share type changes, with the tokens added and dropped and the number of indices affected.

    This includes temporary markers, such as the ex-dividend marker, which make the daily weight change null.
    """

    def token_difference(left_col: str, right_col: str) -> Column:
        tokens = F.array_except(F.split(left_col, " "), F.split(right_col, " "))
        return F.array_join(F.array_sort(F.array_remove(tokens, "")), " ")

    return (
        refined.filter((F.col("ticker") != "") & (F.col("tipo") != ""))
        .withColumn("old_tipo", previous_day_value("tipo", same=()))
        .filter(F.col("old_tipo") != F.col("tipo"))
        .groupBy("ticker", "anomesdia", "old_tipo", F.col("tipo").alias("new_tipo"))
        .agg(F.count("*").alias("n_indices"))
        .withColumns(
            {
                "added": token_difference("new_tipo", "old_tipo"),
                "dropped": token_difference("old_tipo", "new_tipo"),
            }
        )
    )


def detect_code_changes(snapshots: DataFrame) -> DataFrame:
    """Find each ``ticker`` that exits an index as a ``successor`` with the same name, type and quantity enters.

    Expects refined rows with the `with_calendar` columns. Tickers are compared ignoring ASCII case, so a snapshot
    may contain duplicates. Matching entries are reduced to the minimum ticker before the join to avoid fan-out.
    """
    ticker = F.col("ticker")
    match_cols = ["acao", "tipo", "n_acoes_teoricas"]
    upper_ticker = F.translate(ticker, string.ascii_lowercase, string.ascii_uppercase)
    history_window = holding_window()
    same_day_window = history_window.rangeBetween(Window.currentRow, Window.currentRow)
    membership_changes = materialize(
        snapshots.filter(ticker != "")
        .withColumn(
            "ticker", F.when(ticker.rlike("[a-z]"), upper_ticker).otherwise(ticker)
        )
        .withColumn(
            "enters",
            ~F.lag("anomesdia").over(history_window).eqNullSafe(F.col("previous_day")),
        )
        .withColumn(
            "leaves",
            ~F.lead("anomesdia").over(history_window).eqNullSafe(F.col("next_day")),
        )
        .filter(F.col("enters") | F.col("leaves"))
        .withColumns(
            {
                flag: F.bool_and(flag).over(same_day_window)
                for flag in ("enters", "leaves")
            }
        )
        .filter((F.col("acao") != "") & (F.col("n_acoes_teoricas") > 0))
        .select(*INDEX_DAY_KEY, "next_day", "ticker", *match_cols, "enters", "leaves")
    )
    entries = (
        membership_changes.filter("enters")
        .groupBy(*INDEX_DAY_KEY, *match_cols)
        .agg(F.min(ticker).alias("successor"))
    )
    exits = membership_changes.filter("leaves").withColumn(
        "anomesdia", F.col("next_day")
    )
    return lookup_join(exits, entries, [*INDEX_DAY_KEY, *match_cols]).select(
        *INDEX_DAY_KEY, "ticker", "successor"
    )


def ticker_lineage(snapshots: DataFrame) -> DataFrame:
    """Return each renamed ticker's latest successor and the final ticker in its chain (null for a cycle)."""
    latest_successor = F.min(F.struct(-F.unix_date("anomesdia"), "successor"))[
        "successor"
    ]
    successors = (
        detect_code_changes(snapshots)
        .groupBy("ticker")
        .agg(latest_successor)
        .toDF("node", "successor")
    )
    return resolve_chain_ends(successors).select(
        F.col("node").alias("ticker"),
        "successor",
        F.col("end").alias("final_ticker"),
        F.col("steps").cast("int").alias("n_steps"),
    )
