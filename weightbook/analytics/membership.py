"""Index membership over time.

Each snapshot is compared with the index's previous snapshot, regardless of the gap between them, so these functions
expect refined rows with the columns added by `operators.succession.with_calendar`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.operators.succession import streak_start_date, compute_transitions
from weightbook.schemas import HOLDING_KEY, INDEX_DAY_KEY


def membership_changes(snapshots: DataFrame) -> DataFrame:
    """Return each ``entry`` and ``exit``, with the name and weight from the snapshot containing the security."""
    is_entry = F.col("before").isNull()
    holding = F.coalesce("after", "before")
    return (
        compute_transitions(snapshots, ["acao", "part_pct"])
        .filter(is_entry | F.col("after").isNull())
        .select(
            *INDEX_DAY_KEY,
            "ticker",
            "previous_day",
            F.when(is_entry, "entry").otherwise("exit").alias("change"),
            holding["acao"].alias("acao"),
            holding["part_pct"].alias("part_pct"),
        )
    )


def membership_spells(snapshots: DataFrame) -> DataFrame:
    """Return each holding's continuous membership periods, flagging those that reach either end of the history."""
    return (
        snapshots.withColumn("first_day", streak_start_date())
        .groupBy(*HOLDING_KEY, "first_day")
        .agg(
            F.max("anomesdia").alias("last_day"),
            F.count("*").cast("int").alias("n_snapshots"),
            F.min_by("part_pct", "anomesdia").alias("entry_part_pct"),
            F.max_by("part_pct", "anomesdia").alias("last_part_pct"),
            F.bool_or(F.col("previous_day").isNull()).alias("since_start"),
            F.bool_or(F.col("next_day").isNull()).alias("still_member"),
        )
    )


def compute_turnover(snapshots: DataFrame) -> DataFrame:
    """Compute one-way turnover between consecutive snapshots and count entries, exits and quantity changes."""
    abs_weight_change = F.abs(
        F.zeroifnull("after.part_pct") - F.zeroifnull("before.part_pct")
    )
    return (
        compute_transitions(snapshots, ["part_pct", "n_acoes_teoricas"])
        .groupBy(*INDEX_DAY_KEY, "previous_day")
        .agg(
            (F.sum(abs_weight_change) / 2).alias("turnover"),
            F.count_if(F.col("before").isNull()).alias("n_entries"),
            F.count_if(F.col("after").isNull()).alias("n_exits"),
            F.count_if(
                F.col("before.n_acoes_teoricas") != F.col("after.n_acoes_teoricas")
            ).alias("n_resized"),
        )
    )


def calendar_fill(snapshots: DataFrame) -> DataFrame:
    """Build a gap-free daily panel by forward-filling each snapshot until the index's next one."""
    fill_days = F.zeroifnull(F.datediff("next_day", "anomesdia") - 1)
    return snapshots.withColumn(
        "age", F.explode(F.sequence(F.lit(0), fill_days))
    ).select(
        "indice",
        F.date_add("anomesdia", "age").alias("anomesdia"),
        "ticker",
        F.col("n_acoes_teoricas").alias("qtde_teorica"),
        "part_pct",
        F.col("anomesdia").alias("source_day"),
        (F.col("age") > 0).alias("filled"),
    )
