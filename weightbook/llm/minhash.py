"""Near-duplicate document detection using MinHash with LSH banding (Broder, 1997).

Documents whose signatures match on a band share a bucket. A candidate pair from a bucket gets an edge if the rest
of the signatures match closely enough and the exact Jaccard similarity of the shingle sets confirms it. Duplicate
groups are the connected components, found by alternating large-star and small-star steps.

Candidate pairs are never materialized. Documents are compared in cells of bounded size, which emit only edges that
merge components. A first pass, linear in the input, resolves nearly all groups. A second pass compares documents
outside a bucket's largest component with the rest of that bucket, so every edge that could change the result is
checked. It skips only documents with too many exclusive shingles to match, such as pages built from one template.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.llm import arrays
from weightbook.llm.columns import text_or_empty
from weightbook.llm.tasks import (
    limit_resource_usage,
    map_batches,
    map_cells,
    with_grid,
    with_salt,
)
from weightbook.operators.graphs import connected_components
from weightbook.operators.joins import build_lookup, lookup_join
from weightbook.scratch import materialize

# Approximate number of shingles and signature values on one side of a cell.
SLICE_VALUES = 150_000
# Approximate documents per side in the first pass: few enough to compare all pairs cheaply, enough to find a match.
MOST_DOCUMENTS, FEWEST_DOCUMENTS = 24, 4
# Shingles are hashed in chunks that fit in the CPU cache.
SHINGLE_CHUNK_SIZE = 1 << 15
# A pair gets the exact check unless its signature agreement is this many standard deviations below the threshold.
SIGNATURE_MARGIN = 6
# Approximate shard size when counting shingles.
SHINGLES_PER_SHARD = 1 << 20

LINKS_SCHEMA = "doc_id bigint, other bigint"
POSTINGS_SCHEMA = "shard int, hashes binary, owners binary"
CELL_COLUMNS = ["component", "signature", "shingles"]


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``min_percent``.

    The number of bands, each of ``band_rows`` hashes, is chosen so that the false negative rate for pairs exactly
    at the threshold is at most ``miss_rate``. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing."""
        words = arrays.split_words(pc.ascii_lower(texts))
        # Zero-pad each text so that one shorter than a shingle still produces a single shingle.
        offsets = arrays.lengths_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        hashes = arrays.rolling_hashes(padded, self.shingle_words)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return [
            arrays.value_counts(hashes[start : start + count])[0]
            for start, count in zip(offsets, counts)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using `n_hashes` multiply-shift hashes (a universal family)."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 64, size=self.n_hashes, dtype=np.uint64
            )
            | 1
        )
        shingles = np.concatenate(sets)
        set_idx = arrays.segment_ids(np.array(list(map(len, sets))))
        minima = np.full((self.n_hashes, len(sets)), np.iinfo(np.uint64).max, np.uint64)
        for chunk_start in range(0, len(shingles), SHINGLE_CHUNK_SIZE):
            chunk = slice(chunk_start, chunk_start + SHINGLE_CHUNK_SIZE)
            values, starts = shingles[chunk], arrays.run_offsets(set_idx[chunk])[:-1]
            chunk_set_idx, products = set_idx[chunk][starts], np.empty_like(values)
            chunk_minima = [
                np.minimum.reduceat(np.multiply(values, factor, out=products), starts)
                for factor in multipliers
            ]
            minima[:, chunk_set_idx] = np.minimum(
                minima[:, chunk_set_idx], chunk_minima
            )
        return np.ascontiguousarray(minima.T >> np.uint64(32), np.uint32)

    def summarise(self, doc_ids: pa.Array, texts: pa.Array) -> tuple:
        """Return each text's id, shingle count, shingle set digest and LSH bucket for each band."""
        sets = self.shingle_sets(texts)
        bands = self.signatures(sets).reshape(len(sets), self.n_bands, self.band_rows)
        buckets = np.arange(self.n_bands, dtype=np.uint64) * arrays.GOLDEN
        for row in range(self.band_rows):
            buckets = arrays.mix_hash64(buckets + bands[:, :, row])
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return doc_ids, list(map(len, sets)), digests, list(buckets.view(np.int64))

    def describe(
        self, doc_ids: pa.Array, blocking_keys: pa.Array, texts: pa.Array
    ) -> tuple:
        """Return each text's id, blocking key, shingle count, signature and shingle hashes."""
        sets = self.shingle_sets(texts)
        sizes = np.array(list(map(len, sets)))
        signatures = arrays.to_binaries(self.signatures(sets), np.arange(len(sets) + 1))
        return (
            doc_ids,
            blocking_keys,
            sizes,
            signatures,
            arrays.to_binaries(np.concatenate(sets), arrays.lengths_to_offsets(sizes)),
        )

    def link(
        self, components: np.ndarray, signatures: np.ndarray, shingles: np.ndarray
    ) -> tuple:
        """Merge the components of matching documents in a cell. Return the old and new ids of those that change."""
        signature_matrix = np.frombuffer(b"".join(signatures), np.uint32).reshape(
            len(components), self.n_hashes
        )
        threshold = self.min_percent / 100
        min_matches = (
            self.n_hashes * threshold
            - SIGNATURE_MARGIN * math.sqrt(self.n_hashes * threshold * (1 - threshold))
            - 2
        )
        merged = components.copy()
        for i in range(len(merged) - 1):
            candidates = i + 1 + np.flatnonzero(merged[i + 1 :] != merged[i])
            matches = signature_matrix[candidates] == signature_matrix[i]
            is_similar = np.count_nonzero(matches, axis=1) >= min_matches
            shares_band = (
                matches[is_similar]
                .reshape(-1, self.n_bands, self.band_rows)
                .all(axis=2)
                .any(axis=1)
            )
            candidates = candidates[is_similar][shares_band]
            if len(candidates):
                linked = np.append(
                    merged[
                        candidates[self._confirmed(shingles[i], shingles[candidates])]
                    ],
                    merged[i],
                )
                merged[np.isin(merged, linked)] = linked.min()
        return components[merged != components], merged[merged != components]

    def _confirmed(self, query: bytes, candidates: np.ndarray) -> np.ndarray:
        query_hashes = np.frombuffer(query, np.uint64)
        candidate_hashes = np.frombuffer(b"".join(candidates), np.uint64)
        sizes = (
            np.fromiter(map(len, candidates), np.int64, len(candidates))
            // query_hashes.itemsize
        )
        is_shared = (
            query_hashes.take(query_hashes.searchsorted(candidate_hashes), mode="clip")
            == candidate_hashes
        )
        n_shared = arrays.segment_sums(is_shared, arrays.lengths_to_offsets(sizes))
        return 100 * n_shared >= self.min_percent * (
            len(query_hashes) + sizes - n_shared
        )


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the group, and ``kept`` is true for the document with that id.

    A text shorter than a shingle counts as one shingle. Null texts and texts without words have no shingles and
    match nothing. Texts are never truncated, and the similarity threshold is inclusive. Rows that share an id are
    treated as one document, which can match through any of its texts. A row with a null id is kept and has a null
    component. Other columns are ignored, and empty input gives empty output.
    """
    doc_id = F.col("doc_id")
    texts = docs.select(doc_id.cast("bigint"), text_or_empty().alias("text"))
    with limit_resource_usage(docs.sparkSession):
        schema = (
            "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
        )
        summaries = materialize(map_batches(texts, minhash.summarise, schema))
        valid_df = summaries.filter(doc_id.isNotNull() & (F.col("n_shingles") > 0))

        # Deduplicate identical shingle sets before bucketing, keeping the smallest id.
        exact_matches = _with_min_doc_id(valid_df.select("doc_id", "digest"), "digest")
        duplicates = build_lookup(exact_matches.filter(doc_id != F.col("smallest")))
        deduplicated_df = valid_df.join(
            duplicates.hinted, ["doc_id", "digest"], "left_anti"
        )
        bucket_members = deduplicated_df.select(
            "doc_id", F.explode("buckets").alias("bucket")
        )
        edges = _edges_within_buckets(
            materialize(_with_min_doc_id(bucket_members, "bucket")), texts, minhash
        )
        components = connected_components(
            edges.union(duplicates.rows.select("doc_id", "smallest"))
        )

    labelled_df = summaries.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    component_id = F.coalesce("component", "doc_id").alias("component_id")
    return labelled_df.select(
        "doc_id", "n_shingles", component_id, F.col("component").isNull().alias("kept")
    )


def _with_min_doc_id(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is shared by multiple documents, adding the key's minimum id as ``smallest``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest")
    )
    return lookup_join(
        rows,
        id_ranges.filter(F.col("smallest") != F.col("largest")).drop("largest"),
        [key],
    )


def _document_cost(minhash: MinHash) -> Column:
    return F.col("n_shingles") + minhash.n_hashes


def _edges_within_buckets(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges that give the same components as all confirmed pairs among each bucket's ``members``.

    A document's blocking key (``home``) is the smallest id in any of its buckets, so near-duplicates usually share it.
    """
    blocking_keys = build_lookup(
        members.groupBy("doc_id").agg(F.min("smallest").alias("home"))
    )
    schema = "doc_id bigint, home bigint, n_shingles bigint, signature binary, shingles binary"
    candidates = texts.join(blocking_keys.hinted, "doc_id").select(
        "doc_id", "home", "text"
    )
    features = map_batches(candidates, minhash.describe, schema).filter(
        "n_shingles > 0"
    )
    shingle_sets = materialize(
        features.withColumn("set_id", F.monotonically_increasing_id())
    )

    # Each group also includes its anchor, the document whose id is the blocking key. If a group spans several slices,
    # each document is replicated to a random second one, which connects them without copying any to every slice.
    slice_fraction = F.greatest(
        F.least(_document_cost(minhash) / SLICE_VALUES, F.lit(1 / FEWEST_DOCUMENTS)),
        F.lit(1 / MOST_DOCUMENTS),
    )
    salted_df = with_salt(
        shingle_sets,
        "home",
        "doc_id",
        F.ceil(slice_fraction * SLICE_VALUES),
        SLICE_VALUES,
    )
    group_members = salted_df.select("doc_id", "home", "slice", "slices")
    anchors = salted_df.select(
        F.col("home").alias("doc_id"), "home", F.lit(0), "slices"
    )
    cell_ids = F.array_distinct(
        F.array("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
    )
    replicated_df = (
        group_members.union(anchors)
        .distinct()
        .join(shingle_sets.drop("home"), "doc_id")
        .withColumn("cell", F.explode(cell_ids))
    )
    cells = replicated_df.withColumnRenamed("doc_id", "component")
    components = connected_components(
        map_cells(cells, ["home", "cell"], CELL_COLUMNS, minhash.link, LINKS_SCHEMA)
    )

    assignments = salted_df.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "set_id",
        "n_shingles",
        "home",
        "slice",
        F.coalesce("component", "doc_id").alias("component"),
    )
    return components.union(
        _cross_component_edges(members, assignments, shingle_sets.drop("home"), minhash)
    )


def _cross_component_edges(
    members: DataFrame, standing: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between components, from buckets whose members are neither all connected nor all compared.

    ``standing`` holds each document's slice and component assignment from the first pass.
    """
    labelled_df = members.select("bucket", "doc_id").join(
        build_lookup(standing).hinted, "doc_id"
    )
    slice_key = F.xxhash64("home", "slice")
    min_shingles = F.min("n_shingles").alias("n_shingles")
    component_stats = labelled_df.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.min(slice_key).alias("low"),
        F.max(slice_key).alias("high"),
        min_shingles,
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", "size").alias("largest"),
        min_shingles.alias("shortest"),
        ((F.count("*") > 1) & (F.min("low") != F.max("high"))).alias("is_open"),
    )
    unresolved_buckets = build_lookup(bucket_stats.filter("is_open").drop("is_open"))
    if unresolved_buckets.is_empty:
        return members.select("doc_id", "smallest").limit(0)

    # Documents outside the largest component keep their blocking key. Each document that shares a bucket with them
    # is replicated to that key once, regardless of how many buckets they share.
    candidates = _filter_by_similarity_bound(
        materialize(lookup_join(labelled_df, unresolved_buckets, ["bucket"])),
        shingle_sets,
        minhash,
    )
    minority_df = candidates.filter(F.col("component") != F.col("largest"))
    probe_df = lookup_join(
        candidates.drop("home"),
        minority_df.select("bucket", "home").distinct(),
        ["bucket"],
    )
    tagged_df = minority_df.withColumn("host", F.lit(True)).unionByName(
        probe_df.withColumn("host", F.lit(False))
    )
    comparison_df = materialize(
        tagged_df.select("doc_id", "component", "home", "host").distinct()
    ).join(shingle_sets, "doc_id")
    cells = with_grid(
        comparison_df, "home", "doc_id", _document_cost(minhash), SLICE_VALUES
    )
    return map_cells(cells, ["home", "cell"], CELL_COLUMNS, minhash.link, LINKS_SCHEMA)


def _filter_by_similarity_bound(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members whose upper bound on Jaccard similarity reaches the threshold.

    The bound assumes the bucket's smallest set (of size ``shortest``) has all of a member's non-exclusive shingles.
    """
    member_sets = shingle_sets.join(
        build_lookup(members.select("set_id").distinct()).hinted, "set_id"
    )
    members_with_counts = members.join(
        build_lookup(_count_exclusive_shingles(member_sets)).hinted, "set_id", "left"
    )
    n_exclusive = F.zeroifnull("n_private")
    n_shared = F.col("n_shingles") - n_exclusive
    return members_with_counts.filter(
        100 * n_shared
        >= minhash.min_percent * (n_exclusive + F.greatest("shortest", n_shared))
    )


def _count_exclusive_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count the shingles exclusive to each ``set_id`` as ``n_private``. Postings are deduplicated within each batch."""
    n_shards = (
        shingle_sets.agg(F.sum("n_shingles")).first()[0] or 0
    ) // SHINGLES_PER_SHARD + 1

    def find_exclusive_owners(
        hashes: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distinct, first_idx, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        return distinct, np.where(counts == 1, owners[first_idx], -1)

    def build_postings(set_ids: pa.Array, sizes: pa.Array, shingles: pa.Array) -> tuple:
        hashes, owners = find_exclusive_owners(
            arrays.from_binaries(shingles, np.uint64), np.repeat(set_ids, sizes)
        )
        shards = arrays.assign_shards(hashes, n_shards).astype(np.int32)
        offsets = arrays.run_offsets(shards)
        return (
            shards[offsets[:-1]],
            arrays.to_binaries(hashes, offsets),
            arrays.to_binaries(owners, offsets),
        )

    def count_in_shard(shard: pa.Table) -> pa.Table:
        _, owners = find_exclusive_owners(
            *(
                arrays.from_binaries(shard[name], np.int64)
                for name in ("hashes", "owners")
            )
        )
        return pa.table(
            arrays.value_counts(owners[owners >= 0]), names=["set_id", "n_private"]
        )

    postings = map_batches(
        shingle_sets.select("set_id", "n_shingles", "shingles"),
        build_postings,
        POSTINGS_SCHEMA,
    )
    shard_counts = postings.groupBy("shard").applyInArrow(
        count_in_shard, "set_id bigint, n_private bigint"
    )
    return shard_counts.groupBy("set_id").agg(F.sum("n_private").alias("n_private"))
