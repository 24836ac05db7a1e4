"""Graph algorithms whose iteration count grows logarithmically with the length of the longest chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.operators.joins import lookup_join
from weightbook.scratch import materialize, materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, the smallest node in its component.

    The smallest node itself is omitted from the output. Implements the alternating large-star / small-star
    algorithm of Kiveris et al. (2014). Neighbours are only ever aggregated to their minimum, so those of
    a high-degree node are partially aggregated before the shuffle and never collected.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = lookup_join(
        edges, _get_min_neighbours(edges).toDF("low", "smallest"), ["low"], "left"
    )
    return materialize(
        with_min_neighbour.select(
            "high", F.coalesce("smallest", "low").alias("low")
        ).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = lookup_join(edges, _get_min_neighbours(edges), ["high"])
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return materialize(
        with_min_neighbour.select(
            new_high.alias("high"), F.col("smallest").alias("low")
        ).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()


def resolve_chain_ends(successors: DataFrame) -> DataFrame:
    """Add ``end`` and ``steps`` to ``(node, successor)`` rows, where ``node`` is unique.

    ``end`` is the first node in the chain with no successor. Uses pointer jumping: each iteration doubles the
    distance covered by unresolved chains. Every iteration resolves at least one remaining finite chain, so
    chains left after an iteration with no progress lead into a cycle and get nulls.
    """
    done = F.col("done")
    initial_columns = {
        "end": F.col("successor"),
        "steps": F.lit(1).cast("bigint"),
        "done": F.lit(False),
    }
    jump_columns = {
        "end": F.coalesce("next_end", "end"),
        "steps": F.col("steps") + F.zeroifnull("next_steps"),
        "done": F.coalesce("next_done", F.lit(True)),
    }
    chains, metrics = materialize_with_metrics(
        successors.withColumns(initial_columns), n_open=F.count_if(~done)
    )
    prev_n_open = None
    while metrics.n_open not in (0, prev_n_open):
        next_hops = chains.select("node", "end", "steps", "done").toDF(
            "end", "next_end", "next_steps", "next_done"
        )
        advanced = (
            lookup_join(chains.filter(~done), next_hops, ["end"], "left")
            .withColumns(jump_columns)
            .select(*chains.columns)
        )
        prev_n_open = metrics.n_open
        chains, metrics = materialize_with_metrics(
            chains.filter(done).union(advanced).hint("rebalance"),
            n_open=F.count_if(~done),
        )
    return chains.withColumns(
        {name: F.when(done, F.col(name)) for name in ("end", "steps")}
    ).drop("done")
