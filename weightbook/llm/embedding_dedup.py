"""Find groups of near-duplicate vectors with NN-descent (Dong et al., 2011).

Random-hyperplane LSH seeds each vector's neighbour list. Each iteration then compares a vector's neighbours with
one another, and every vector keeps its nearest candidates so far. All pairs found at or above the threshold are
kept as links. A list saturated with links may be missing more, so it is expanded to every node reachable through
saturated lists. In a bucket too large to compare at once, pairs outside those expanded lists are compared in blocks.
Finally, recall is estimated from brute-force link counts for a sample, and the search repeats if it is too low.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weightbook.llm import arrays
from weightbook.llm.tasks import (
    batch_column,
    limit_resource_usage,
    map_cells,
    with_grid,
    with_salt,
)
from weightbook.operators.graphs import connected_components
from weightbook.operators.joins import Lookup, build_lookup, lookup_join
from weightbook.scratch import materialize, materialize_with_metrics

# Target number of vectors per LSH bucket. Buckets over about four times this size are split into slices.
BUCKET_VECTORS = 256
SLICE_VECTORS = 4 * BUCKET_VECTORS
# Seed candidates per vector across all its buckets, excluding links, as a multiple of the neighbour list size.
INITIAL_LIST_FACTOR = 3
# Stop iterating once a step grows the number of links in the neighbour lists by no more than this fraction.
CONVERGENCE_THRESHOLD = 0.001

PAIRS_SCHEMA = "node bigint, other bigint, cosine double"
LINKS_SCHEMA = "node bigint, other bigint"
COUNTS_SCHEMA = "node bigint, n_links bigint"
LINK_COUNT_COLUMNS = ["node", "vector", "weight", "host", "central"]


@dataclass(frozen=True)
class NNDescent:
    """Search settings for pairs with cosine similarity of at least ``threshold``, using lists of size ``neighbours``.

    Each pass uses enough LSH tables to miss a pair at the threshold with probability at most ``miss_rate``, then
    runs up to ``max_steps`` iterations. To estimate recall, one vector in ``audit_one_in``, or about
    ``audit_queries`` if that is more, is compared with all the others. Passes repeat while recall is below
    ``min_recall``, up to ``max_passes`` in total.
    """

    threshold: float = 0.9
    neighbours: int = 6
    miss_rate: float = 0.01
    max_steps: int = 10
    audit_queries: int = 1000
    min_recall: float = 0.98
    max_passes: int = 3
    audit_one_in: int = 50

    def hyperplanes(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of LSH tables per pass and the number of hyperplanes per table."""
        n_planes = max(math.ceil(math.log2(max(n_vectors, 1) / BUCKET_VECTORS)), 1)
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            math.ceil(math.log(self.miss_rate, miss_prob)) if miss_prob else 1
        ), n_planes

    def buckets(
        self, n_vectors: int, attempt: int, vectors: pa.Array
    ) -> list[list[np.ndarray]]:
        """Return each vector's bucket in each LSH table. Vectors of different dimensions never share a bucket."""
        n_tables, n_planes = self.hyperplanes(n_vectors)
        rows = vectors.to_numpy(zero_copy_only=False)
        dims = np.diff(arrays.list_offsets(vectors))
        buckets = np.empty((len(rows), n_tables), np.int64)
        for dim in np.unique(dims):
            rng = np.random.default_rng([attempt, dim])
            sign_bits = (
                _l2_normalize(rows[dims == dim])
                @ rng.normal(size=(dim, n_tables * n_planes))
                > 0
            )
            codes = sign_bits.reshape(-1, n_tables, n_planes) @ (
                1 << np.arange(n_planes)
            )
            buckets[dims == dim] = codes ^ rng.integers(1 << 63, size=n_tables)
        return [list(buckets)]

    def meet(
        self,
        nodes: np.ndarray,
        vectors: np.ndarray,
        cutoffs: np.ndarray | None = None,
        n_nearest: int = 0,
    ) -> tuple:
        """Compare vectors pairwise and return each one's links and candidate neighbours, up to the list size.

        A candidate must exceed the node's cutoff, the cosine of its farthest current neighbour. Without
        ``cutoffs``, the candidates are the next ``n_nearest`` vectors after its links.
        """
        order = np.argsort(nodes)
        nodes = nodes[order]
        normalized = _l2_normalize(vectors[order])
        cosines = normalized @ normalized.T
        np.fill_diagonal(cosines, -np.inf)
        is_link = cosines >= self.threshold
        n_links = is_link.sum(axis=1)
        n_candidates = (
            n_links + n_nearest
            if cutoffs is None
            else (cosines > cutoffs[order, None]).sum(axis=1)
        )
        limits = np.minimum(np.maximum(n_links, n_candidates), len(nodes) - 1)
        rows, ranks = np.nonzero(np.arange(self.neighbours) < limits[:, None])
        columns = np.argsort(-cosines, axis=1)[rows, ranks]
        if n_links.max() > self.neighbours:
            rows, columns = np.hstack([(rows, columns), _spanning_forest(is_link)])
        return nodes[rows], nodes[columns], cosines[rows, columns]

    def link(
        self, nodes: np.ndarray, vectors: np.ndarray, is_query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the links from a grid cell's queries (rows with ``host`` set) to its targets (the other rows).

        A query with more links than fit in a list emits a full list, plus enough to connect all of them to its region.
        """
        normalized = _l2_normalize(vectors)
        queries = np.flatnonzero(is_query)
        targets = np.flatnonzero(~is_query)
        is_link = (normalized[queries] @ normalized[targets].T >= self.threshold) & (
            nodes[queries, None] != nodes[targets]
        )
        rows, columns = np.nonzero(
            is_link & (is_link.cumsum(axis=1) <= self.neighbours)
        )
        overflows = is_link.sum(axis=1) > self.neighbours
        adjacency = np.zeros((len(nodes), len(nodes)), bool)
        adjacency[np.ix_(queries[overflows], targets)] = is_link[overflows]
        src, dst = np.hstack(
            [
                (queries[rows], targets[columns]),
                _spanning_forest(adjacency | adjacency.T),
            ]
        )
        return nodes[src], nodes[dst]

    def is_central(self, vectors: pa.Array, centres: pa.Array) -> list[list[bool]]:
        """Flag vectors within half the threshold angle of their centre. Any two with the same centre are linked."""
        min_cosine = math.cos(math.acos(self.threshold) / 2) + 1e-9
        pairs = map(
            _l2_normalize,
            zip(
                vectors.to_numpy(zero_copy_only=False),
                centres.to_numpy(zero_copy_only=False),
            ),
        )
        return [[bool(vector @ centre >= min_cosine) for vector, centre in pairs]]

    def count_links(
        self,
        nodes: np.ndarray,
        vectors: np.ndarray,
        weights: np.ndarray,
        is_query: np.ndarray,
        central: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count a grid cell's weighted links from queries to targets, and from central targets back to queries."""
        normalized = _l2_normalize(vectors)
        is_link = (normalized[is_query] @ normalized[~is_query].T >= self.threshold) & (
            nodes[is_query, None] != nodes[~is_query]
        )
        counts = np.append(
            is_link @ weights[~is_query],
            weights[is_query] @ is_link * central[~is_query],
        )
        return (
            np.append(nodes[is_query], nodes[~is_query])[counts > 0],
            counts[counts > 0],
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Stack vectors of equal dimension into unit-norm float64 rows, rescaling first to avoid overflow."""
    rows = np.concatenate(vectors, dtype=np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _spanning_forest(is_link: np.ndarray) -> np.ndarray:
    """Return the edge endpoints of a spanning forest of an adjacency matrix.

    These preserve connectivity, for example between two tight clusters whose neighbour lists are saturated.
    """
    parents = np.full(len(is_link), -1)
    unvisited = is_link.any(axis=1)
    while unvisited.any():
        queue = [int(unvisited.argmax())]
        unvisited[queue] = False
        for node in queue:
            children = np.flatnonzero(is_link[node] & unvisited)
            parents[children], unvisited[children] = node, False
            queue.extend(children)
    return np.array([np.flatnonzero(parents >= 0), parents[parents >= 0]])


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: NNDescent = NNDescent()
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, in double precision, is at least the search threshold.

    Returns for each row: ``vec_id``, ``n_links`` (the number of other vectors linked directly), ``component_id``
    (the smallest id in its connected component), ``kept`` (whether the row has that id) and ``audited_recall``, the
    mean fraction of true links found for the sampled vectors, or null if they have none. Pairs below the threshold
    are never linked.

    Vectors that are null, empty or zero, or have a null or non-finite element, have no links, and vectors of
    different dimensions are never linked. Identical vectors are deduplicated for the search, but every copy is
    counted. Rows that share an id are treated as one vector, the minimum of their valid ones. A row with a null id
    is kept and has no component. Other columns are ignored, and empty input gives empty output.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    with limit_resource_usage(embeddings.sparkSession):
        deduped = materialize(
            valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )
        distinct_vectors = deduped.groupBy("vector").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("weight")
        )
        nodes = Lookup(
            *materialize_with_metrics(
                distinct_vectors,
                n_bytes=F.sum(8 * F.size("vector") + 48),
                n_nodes=F.count("*"),
            )
        )
        duplicates = materialize(
            lookup_join(deduped, nodes.rows.filter("weight > 1"), ["vector"]).drop(
                "vector"
            )
        )
        links, counts, recall = _run_nn_descent(nodes, search)
        linked = counts.join(connected_components(links), "node", "left")
        row_nodes = (
            rows.select("vec_id")
            .join(duplicates, "vec_id", "left")
            .withColumn("node", F.coalesce("node", "vec_id"))
        )
        result = lookup_join(row_nodes, linked, ["node"], "left")

    component_id = F.coalesce("component", "node")
    return result.select(
        "vec_id",
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("weight") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _run_nn_descent(
    nodes: Lookup, search: NNDescent
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return links that connect each component, per-node link counts, and the estimated recall if available."""
    is_link = F.col("cosine") >= search.threshold
    ground_truth = build_lookup(
        _sample_exact_link_counts(nodes, search), n_linked=F.count("*")
    )
    graph = nodes.rows.sparkSession.createDataFrame([], PAIRS_SCHEMA).limit(0)
    links = graph.select("node", "other")
    for attempt in range(search.max_passes):
        members = _assign_lsh_buckets(nodes, search, attempt)
        pairs = _generate_seed_pairs(members, nodes, search)
        prev_n_listed = None
        for steps_left in range(search.max_steps, -1, -1):
            candidates = _symmetrize_pairs(materialize(pairs))
            links = links.union(candidates.filter(is_link).select("node", "other"))
            graph, metrics = materialize_with_metrics(
                _update_neighbour_lists(graph, candidates, search.neighbours),
                n_listed=F.count_if(is_link),
            )
            if not steps_left or (
                prev_n_listed is not None
                and metrics.n_listed <= (1 + CONVERGENCE_THRESHOLD) * prev_n_listed
            ):
                break
            pairs = _local_join_neighbours(graph, nodes, search)
            prev_n_listed = metrics.n_listed
        links = materialize(links.distinct())
        regions = _find_dense_regions(links, search)
        sliced = members.filter("slices > 1")
        if not sliced.isEmpty():
            cross_links = materialize(_find_cross_slice_links(sliced, regions, search))
            links = materialize(
                links.union(cross_links)
                .union(cross_links.select("other", "node"))
                .distinct()
            )
            regions = _find_dense_regions(links, search)
        counts = materialize(_count_links(links, regions, nodes, search))
        recall_sum = counts.join(ground_truth.hinted, "node").agg(
            F.sum(F.col("n_links") / F.col("n_true"))
        )
        recall = (
            None
            if ground_truth.is_empty
            else (recall_sum.first()[0] or 0.0) / ground_truth.figures.n_linked
        )
        if recall is None or recall >= search.min_recall:
            break
    return links, counts, recall


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select("other", "node", "cosine"))


def _top_n_neighbours(
    pairs: DataFrame, node_col: str, neighbour_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` pairs per node. Each task shuffles only its local top ``n``, so hot keys cause no skew."""
    rank = F.row_number().over(
        Window.partitionBy(node_col).orderBy(F.desc("cosine"), neighbour_col)
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= n).drop("rank")


def _update_neighbour_lists(
    graph: DataFrame, candidates: DataFrame, n: int
) -> DataFrame:
    """Merge candidate pairs into the neighbour lists, flagging newly added entries with ``is_new``."""
    combined = graph.withColumn("is_new", F.lit(False)).union(
        candidates.withColumn("is_new", F.lit(True))
    )
    distinct = combined.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
    )
    return _top_n_neighbours(distinct, "node", "other", n)


def _assign_lsh_buckets(nodes: Lookup, search: NNDescent, attempt: int) -> DataFrame:
    """Return one row per node and ``bucket``, with its salt (``slice``) and the bucket's salt count (``slices``)."""
    lsh = batch_column(
        partial(search.buckets, nodes.figures.n_nodes, attempt),
        "ids array<bigint>",
        F.col("vector"),
    )
    hashed = materialize(
        nodes.rows.select("node", "vector", lsh["ids"].alias("buckets"))
    )
    members = hashed.select("node", "vector", F.explode("buckets").alias("bucket"))
    return with_salt(members, "bucket", "node", F.lit(1), SLICE_VECTORS)


def _generate_seed_pairs(
    members: DataFrame, nodes: Lookup, search: NNDescent
) -> DataFrame:
    n_nearest = math.ceil(
        INITIAL_LIST_FACTOR
        * search.neighbours
        / search.hyperplanes(nodes.figures.n_nodes)[0]
    )
    return map_cells(
        members,
        ["bucket", "slice"],
        ["node", "vector"],
        partial(search.meet, n_nearest=n_nearest),
        PAIRS_SCHEMA,
    )


def _local_join_neighbours(
    graph: DataFrame, nodes: Lookup, search: NNDescent
) -> DataFrame:
    """Compare each node's neighbours and nearest reverse neighbours pairwise, if any of them is new."""
    reverse_edges = _top_n_neighbours(graph, "other", "node", search.neighbours).select(
        "other", "node", "is_new"
    )
    edges = (
        graph.select("node", "other", "is_new")
        .union(reverse_edges)
        .toDF("hub", "node", "is_new")
    )
    neighbourhoods = edges.groupBy("hub").agg(
        F.collect_set("node").alias("nodes"), F.max("is_new").alias("is_new")
    )
    cutoff = (
        F.when(F.count("*") == search.neighbours, F.min("cosine"))
        .otherwise(-math.inf)
        .alias("bar")
    )
    candidates = neighbourhoods.filter("is_new").select(
        "hub", F.explode("nodes").alias("node")
    )
    members = materialize(
        lookup_join(candidates, graph.groupBy("node").agg(cutoff), ["node"])
    )
    return map_cells(
        lookup_join(members, nodes, ["node"]),
        ["hub"],
        ["node", "vector", "bar"],
        search.meet,
        PAIRS_SCHEMA,
    )


def _find_dense_regions(links: DataFrame, search: NNDescent) -> Lookup:
    """Group saturated nodes and their neighbours into connected regions. A node's expanded list is its ``region``."""
    saturated = (
        links.groupBy("node")
        .count()
        .filter(F.col("count") >= search.neighbours)
        .select("node")
    )
    components = connected_components(
        lookup_join(links, saturated, ["node"], "left_semi")
    ).toDF("node", "region")
    return build_lookup(
        components.union(
            components.select(F.col("region").alias("node"), "region").distinct()
        )
    )


def _find_cross_slice_links(
    sliced: DataFrame, regions: Lookup, search: NNDescent
) -> DataFrame:
    """Find links missed due to salting by comparing members outside a bucket's largest region with the whole bucket.

    Pairs inside that region are skipped because all links within a region are counted separately.
    """
    members = materialize(
        sliced.select("bucket", "node", "vector").join(regions.hinted, "node", "left")
    )
    members = members.withColumn("region", F.coalesce("region", "node"))
    region_sizes = members.groupBy("bucket", "region").count()
    largest = F.max(F.struct("count", "region"))["region"].alias("largest")
    mixed_buckets = (
        region_sizes.groupBy("bucket")
        .agg(largest, F.count("*").alias("n_parts"))
        .filter("n_parts > 1")
    )

    in_largest_region = F.col("region") == F.col("largest")
    roles = F.when(in_largest_region, F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    exploded = lookup_join(
        members, mixed_buckets, ["bucket"], spread_by="node"
    ).withColumn("host", F.explode(roles))
    cells = with_grid(exploded, "bucket", "node", F.lit(1), SLICE_VECTORS)
    return map_cells(
        cells, ["bucket", "cell"], ["node", "vector", "host"], search.link, LINKS_SCHEMA
    )


def _count_links(
    links: DataFrame, regions: Lookup, nodes: Lookup, search: NNDescent
) -> DataFrame:
    """Compute ``n_links`` for each linked node from the symmetric ``links`` and the dense regions."""
    endpoints = (
        nodes.rows.select("node", "weight")
        .join(regions.hinted, "node", "left")
        .toDF("other", "n_links", "theirs")
    )
    joined = lookup_join(
        lookup_join(links, regions, ["node"], "left"), endpoints, ["other"]
    )
    counts = joined.filter(
        F.coalesce(F.col("region") != F.col("theirs"), F.lit(True))
    ).select("node", "n_links")
    if not regions.is_empty:
        counts = counts.union(
            _count_links_within_regions(nodes.rows.join(regions.hinted, "node"), search)
        )
    return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _count_links_within_regions(members: DataFrame, search: NNDescent) -> DataFrame:
    """Return partial counts (`COUNTS_SCHEMA`) of each member's links within its region, without materializing them.

    Members close to a region's centre (its first vector) are all linked to one another, so a tight cluster of any
    size needs only one sum. Only the remaining members are compared with the whole region, slice by slice.
    """
    central = F.col("central")
    centres = members.filter("node = region").select(
        "region", F.col("vector").alias("centre")
    )
    is_central = batch_column(
        search.is_central, "central boolean", F.col("vector"), F.col("centre")
    )["central"]
    flagged = materialize(
        lookup_join(members, centres, ["region"])
        .withColumn("central", is_central)
        .drop("centre")
    )
    region_stats = flagged.groupBy("region").agg(
        F.sum(F.when(central, F.col("weight"))).alias("n_central"),
        F.bool_or(~central).alias("has_rim"),
    )
    with_stats = lookup_join(flagged, region_stats, ["region"])

    roles = F.when(central, F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    exploded = with_stats.filter("has_rim").withColumn("host", F.explode(roles))
    cells = with_grid(exploded, "region", "node", F.lit(1), SLICE_VECTORS)
    cell_counts = map_cells(
        cells, ["region", "cell"], LINK_COUNT_COLUMNS, search.count_links, COUNTS_SCHEMA
    )
    return cell_counts.union(
        with_stats.filter(central).select("node", F.col("n_central") - F.col("weight"))
    )


def _sample_exact_link_counts(nodes: Lookup, search: NNDescent) -> DataFrame:
    """Compute the exact link count ``n_true`` for a hash-based sample of nodes, omitting those with no links."""
    one_in = max(
        min(search.audit_one_in, nodes.figures.n_nodes // max(search.audit_queries, 1)),
        1,
    )
    # Salt the hash: the grid partitions by the plain node hash, so sampling on it would skew a few slices.
    is_sampled = F.pmod(F.xxhash64(F.lit("audit"), "node"), F.lit(one_in)) == 0
    roles = F.when(is_sampled, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False))
    )
    exploded = nodes.rows.withColumn("length", F.size("vector")).withColumn(
        "host", F.explode(roles)
    )
    cells = with_grid(exploded, "length", "node", F.lit(1), SLICE_VECTORS).withColumn(
        "central", F.lit(False)
    )
    cell_counts = map_cells(
        cells, ["length", "cell"], LINK_COUNT_COLUMNS, search.count_links, COUNTS_SCHEMA
    )
    return cell_counts.groupBy("node").agg(F.sum("n_links").alias("n_true"))
