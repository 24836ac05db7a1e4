"""Predict which constituents will leave their index."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.models import training
from weightbook.operators.joins import coded_join
from weightbook.operators.refinement import holding_window
from weightbook.operators.running import with_running_sums
from weightbook.operators.succession import build_snapshot_calendar
from weightbook.schemas import HOLDING_KEY, INDEX_DAY_KEY
from weightbook.scratch import materialize


def _label_holdings(refined: DataFrame, as_of: dt.date, horizon_days: int) -> DataFrame:
    """Label each row through ``as_of`` by whether its holding is absent from the snapshot ``horizon_days`` later.

    ``label`` is null if that snapshot does not exist. ``weight`` is forward-filled over days without a
    valid weight, and ``newcomer`` flags a ticker that the index has never held before.
    """
    window = holding_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def exists_at_horizon(*keys: str) -> Column:
        horizon_window = (
            Window.partitionBy(*keys)
            .orderBy(F.unix_date("anomesdia"))
            .rangeBetween(horizon_days, horizon_days)
        )
        return F.count("*").over(horizon_window) > 0

    calendar = build_snapshot_calendar(refined).select(
        *INDEX_DAY_KEY,
        F.col("previous_day").isNotNull().alias("has_past"),
        exists_at_horizon("indice").alias("observed"),
    )
    return (
        coded_join(
            refined.select(*INDEX_DAY_KEY, "ticker", "part_pct"),
            calendar,
            INDEX_DAY_KEY,
            spread_by="ticker",
        )
        .select(
            *INDEX_DAY_KEY,
            "ticker",
            "part_pct",
            F.last(F.when(F.col("part_pct") > 0, F.col("part_pct")), ignorenulls=True)
            .over(cumulative_window)
            .alias("weight"),
            (F.lag("anomesdia").over(window).isNull() & F.col("has_past")).alias(
                "newcomer"
            ),
            F.when(F.col("observed"), ~exists_at_horizon("ticker", "indice"))
            .cast("double")
            .alias("label"),
        )
        .filter(F.col("anomesdia") <= as_of)
    )


def predict_exits(
    refined: DataFrame, as_of: dt.date, folder: str, horizon_days: int = 28
) -> DataFrame:
    """Predict the probability that each constituent on ``as_of`` has left its index ``horizon_days`` later.

    Indices mostly drop their lowest-weight constituents, so the features describe a holding's weight rank.
    Training uses only labels known on ``as_of``; later labels are used for the evaluation report.
    """
    is_label_known = F.date_add("anomesdia", horizon_days) <= as_of
    is_current = F.col("anomesdia") == as_of
    holdings = materialize(
        _label_holdings(refined, as_of, horizon_days).filter(
            is_label_known | is_current
        )
    )
    ranked_df = with_running_sums(
        holdings, INDEX_DAY_KEY, ["weight", "ticker"], place=F.lit(1)
    )
    percentile_rank = (F.col("place") - 0.5) / F.col("place_total")
    features = {
        "standing": percentile_rank,
        "log_standing": F.log(percentile_rank),
        "inverse_place": 1 / F.col("place"),
        "inverse_size": 1 / F.col("place_total"),
        "is_newcomer": F.col("newcomer").cast("double"),
        "odd_code": ((F.col("ticker") == "") | F.col("ticker").rlike("[a-z]")).cast(
            "double"
        ),
    }
    features_df = ranked_df.withColumns(features)

    training.train_classifier(
        features_df.filter(is_label_known), features, resolution=0.05, folder=folder
    )
    scored_df = materialize(training.score(features_df.filter(is_current), folder))
    training.save_report(training.evaluate_classifier(scored_df), folder)
    return scored_df.select(
        *HOLDING_KEY, "part_pct", F.col("chance").alias("exit_probability")
    )
