"""Exact top-k search by inner product on a pivot-distance index (Jagadish et al., "iDistance", 2005).

Every vector is keyed by its nearest pivot and its distance to it. A vector x at distance r from a pivot is at
least |d - r| away from a query q at distance d, and 2<q, x> = |q|^2 + |x|^2 - |q - x|^2. This bounds the scores in
a whole annulus around the pivot, so a search expands from the query's own distance and stops at the first annulus
whose upper bound is below the k-th best score. Vectors are integers, so scores and ties are exact.

Pruning happens at two levels. Wide annuli, called rings here, determine which tasks a query is routed to, and
narrow ones determine where the scan stops within a task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.expressions import nested_literal
from patronlens.llm.corpus import sample_by_hash
from patronlens.sources.scratch import materialize, materialize_with_metrics
from patronlens.tuning import ConfigLimit

# Approximate number of indexed vectors and of queries in each cogroup.
SHARD_VECTORS = ConfigLimit("spark.patronlens.shardVectors", 16_384)
BLOCK_QUERIES = ConfigLimit("spark.patronlens.blockQueries", 4096)

_MAX_RINGS = 64
_ANNULUS_VECTORS = 128
_LLOYD_STEPS = 8
_LOWEST = -(2**62)
# Relative tolerance added to score bounds, well above any floating-point rounding error.
_SLACK = 1e-9

_ENTRY = "vec_id long, vector array<long>, pivot long, distance double"
_VISIT = "query_id long, vector array<long>, floor long, pivot long, distance double"
_HIT = "query_id long, vec_id long, score long"


class Ring(NamedTuple):
    """Count and score-bound statistics for the vectors within a distance range of a pivot."""

    number: int
    pivot: int
    size: int
    inner: float
    outer: float
    max_square: float


@dataclass(frozen=True)
class PivotIndex:
    """Materialized ``entries`` (``vec_id``, ``vector``, ``pivot``, ``distance``, ``ring``) and bounded-size metadata.

    ``cuts`` holds, for each pivot, the boundary distances between consecutive rings.
    """

    entries: DataFrame
    pivots: np.ndarray
    cuts: list[list[float]]
    rings: list[Ring]


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector``, floor(``scale`` * x), for each valid ``embedding``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm so large (2^31 after
    scaling) that a score could overflow. Deduplicates by id, keeping the lexicographically smallest vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = F.isnotnull("vec_id") & (_squared_norm_column(scaled) < 0.99 * -_LOWEST)
    vector = F.transform(scaled, lambda x: F.floor(x))
    return (
        embeddings.filter(is_valid)
        .groupBy(F.col("vec_id").cast("long"))
        .agg(F.min(vector))
        .toDF("vec_id", "vector")
    )


def build_index(
    vectors: DataFrame, n_pivots: int = 64, sample_size: int = 8192
) -> PivotIndex:
    """Build an index over all rows, fitting the pivots by k-means on at most ``sample_size`` vectors.

    Vectors of different lengths are treated as zero-padded.
    """
    materialized, metrics = materialize_with_metrics(
        vectors.select("vec_id", "vector"), width=F.max(F.size("vector"))
    )
    sampled = sample_by_hash(materialized, sample_size, "vec_id").toArrow()["vector"]
    pivots = _fit_pivots(
        _to_padded_matrix(sampled, metrics["width"] or 1).astype(float), n_pivots
    )
    assigned = materialized.mapInArrow(partial(_assign_pivots, pivots), _ENTRY)
    entries = materialize(assigned.sortWithinPartitions("pivot", "distance"))
    boundaries = _compute_ring_boundaries(entries, len(pivots))
    entries = entries.withColumn("ring", _ring_number(boundaries))
    ring_aggs = (
        F.count("*"),
        F.min("distance"),
        F.max("distance"),
        F.max(_squared_norm_column(F.col("vector"))),
    )
    rings = sorted(
        Ring(*row) for row in entries.groupBy("ring", "pivot").agg(*ring_aggs).collect()
    )
    return PivotIndex(entries, pivots, boundaries, rings)


def search_top_k(
    index: PivotIndex, queries: DataFrame, k: int = 10, skip_own_id: bool = True
) -> DataFrame:
    """Return the top ``k`` hits (``query_id``, ``rank``, ``vec_id``, ``score``) per query (``vec_id``, ``vector``).

    Ties go to the smaller id, and a query has fewer than ``k`` rows only if there are fewer candidates. Each query
    searches its own ring first, then probes only the other rings whose upper bound reaches the k-th score found.
    """
    initial_queries = queries.select(
        F.col("vec_id").alias("query_id"), "vector", F.lit(_LOWEST).alias("floor")
    )
    assigned = initial_queries.mapInArrow(partial(_assign_pivots, index.pivots), _VISIT)
    initial_probes = materialize(assigned.withColumn("ring", _ring_number(index.cuts)))
    initial_hits = materialize(
        _select_top_k(_search_rings(index, initial_probes, k, skip_own_id), k)
    )

    kth_scores = initial_hits.filter(F.col("rank") == k).select("query_id", "score")
    with_thresholds = (
        initial_probes.join(kth_scores, "query_id", "left")
        .withColumn("floor", F.coalesce("score", "floor"))
        .drop("score")
    )
    remaining_probes = with_thresholds.mapInArrow(
        partial(_route_queries, index.pivots, index.rings), f"{_VISIT}, ring long"
    )
    return _select_top_k(
        initial_hits.drop("rank").unionByName(
            _search_rings(index, remaining_probes, k, skip_own_id)
        ),
        k,
    )


def _compute_ring_boundaries(entries: DataFrame, n_pivots: int) -> list[list[float]]:
    """Return distances that split each pivot's vectors into up to ``_MAX_RINGS`` rings of about one shard each."""
    shard_size = SHARD_VECTORS.of(entries.sparkSession)
    boundaries = [[] for _ in range(n_pivots)]
    quantiles = F.percentile_approx(
        "distance", [step / _MAX_RINGS for step in range(_MAX_RINGS)], 1000
    )
    for pivot, size, distances in (
        entries.groupBy("pivot").agg(F.count("*"), quantiles).collect()
    ):
        n_rings = min(_MAX_RINGS, ceil(size / shard_size))
        boundaries[pivot] = [
            distances[ring * _MAX_RINGS // n_rings] for ring in range(1, n_rings)
        ]
    return boundaries


def _ring_number(boundaries: list[list[float]]) -> Column:
    pivot_boundaries = F.get(
        nested_literal(boundaries, "array<array<double>>"), F.col("pivot").cast("int")
    )
    return F.col("pivot") * _MAX_RINGS + F.size(
        F.filter(pivot_boundaries, lambda boundary: boundary < F.col("distance"))
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_rings(
    index: PivotIndex, visits: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Search each probed ring, splitting its vectors into shards and its queries into blocks to limit skew."""

    def count_splits(ring_sizes: dict[int, int], limit: ConfigLimit) -> Column:
        split_size = limit.of(visits.sparkSession)
        split_counts = [
            ceil(ring_sizes.get(ring, 0) / split_size)
            for ring in range(len(index.pivots) * _MAX_RINGS)
        ]
        return F.get(
            nested_literal(split_counts, "array<long>"), F.col("ring").cast("int")
        )

    n_shards = count_splits(
        {ring.number: ring.size for ring in index.rings}, SHARD_VECTORS
    )
    n_blocks = count_splits(
        dict(visits.groupBy("ring").count().collect()), BLOCK_QUERIES
    )
    is_active_ring = (n_shards > 0) & (n_blocks > 0)
    entries = index.entries.filter(is_active_ring).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), n_shards)
    )
    entries = entries.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    visits = visits.filter(is_active_ring).withColumn(
        "block", F.pmod(F.xxhash64("query_id"), n_blocks)
    )
    visits = visits.withColumn("shard", F.explode(F.sequence(F.lit(0), n_shards - 1)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, width, k, skip_own_id)

    width = index.pivots.shape[1]
    group_keys = ("ring", "shard", "block")
    return (
        entries.groupBy(*group_keys)
        .cogroup(visits.groupBy(*group_keys))
        .applyInArrow(search, _HIT)
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, width: int, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top-k hits in a shard, scanning outward and then inward from the query's own annulus."""
    shard = shard.sort_by("distance")
    vectors = _to_padded_matrix(shard["vector"], width)
    vec_ids = shard["vec_id"].to_numpy()
    radii = shard["distance"].to_numpy()
    queries = _to_padded_matrix(block["vector"], width)
    query_ids = block["query_id"].to_numpy()
    distances = block["distance"].to_numpy()
    thresholds = block["floor"].to_numpy()
    squared_norm_sums = _squared_norms(queries) + _squared_norms(vectors).max(initial=0)
    best_scores = np.full((len(block), k), _LOWEST)
    best_ids = np.zeros((len(block), k), np.int64)

    def scan_annulus(start: int, query_mask: np.ndarray) -> None:
        annulus = slice(start, start + _ANNULUS_VECTORS)
        bounds = _score_upper_bound(
            squared_norm_sums, distances, radii[annulus][0], radii[annulus][-1]
        )
        active = np.flatnonzero(
            query_mask & (bounds >= np.maximum(thresholds, best_scores[:, -1]))
        )
        scores = _inner_products(
            queries[active], vectors[annulus], squared_norm_sums.max(initial=0)
        )
        if skip_own_id:
            scores[query_ids[active, None] == vec_ids[annulus]] = _LOWEST
        can_improve = scores.max(axis=1) >= np.maximum(
            thresholds[active], best_scores[active, -1]
        )
        active, scores = active[can_improve], scores[can_improve]
        ids = np.hstack(
            [best_ids[active], np.broadcast_to(vec_ids[annulus], scores.shape)]
        )
        scores = np.hstack([best_scores[active], scores])
        top_k_indices = np.lexsort((ids, -scores))[:, :k]
        best_scores[active], best_ids[active] = (
            np.take_along_axis(matrix, top_k_indices, 1) for matrix in (scores, ids)
        )

    annulus_starts = range(0, len(shard), _ANNULUS_VECTORS)
    query_starts = (
        np.searchsorted(radii, distances) // _ANNULUS_VECTORS * _ANNULUS_VECTORS
    )
    for start in annulus_starts:
        scan_annulus(start, query_starts <= start)
    for start in reversed(annulus_starts):
        scan_annulus(start, query_starts > start)
    is_hit = (best_scores > _LOWEST) & (best_scores >= thresholds[:, None])
    return pa.table(
        {
            "query_id": query_ids[is_hit.nonzero()[0]],
            "vec_id": best_ids[is_hit],
            "score": best_scores[is_hit],
        }
    )


def _score_upper_bound(
    squared_norm_sums: np.ndarray,
    distances: np.ndarray,
    inner_radius: float,
    outer_radius: float,
) -> np.ndarray:
    """Return an upper bound on scores between two radii. ``squared_norm_sums`` is |q|^2 plus the largest |x|^2."""
    min_distances = np.maximum(
        0, np.maximum(inner_radius - distances, distances - outer_radius)
    )
    return (squared_norm_sums - min_distances**2) / 2 + _SLACK * (
        squared_norm_sums + (distances + outer_radius) ** 2
    )


def _route_queries(
    pivots: np.ndarray, rings: list[Ring], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each query to every ring, other than its own, whose upper bound reaches its ``floor`` threshold."""
    for batch in batches:
        queries = _to_padded_matrix(batch["vector"], pivots.shape[1])
        squared_norms = _squared_norms(queries)
        thresholds = batch["floor"].to_numpy()
        initial_rings = batch["ring"].to_numpy()
        for pivot, pivot_rings in groupby(rings, key=lambda ring: ring.pivot):
            distances = np.linalg.norm(queries - pivots[pivot], axis=1)
            assigned = _append_pivot_columns(
                batch.drop_columns(["pivot", "distance", "ring"]),
                np.full(len(batch), pivot),
                distances,
            )
            for ring in pivot_rings:
                bounds = _score_upper_bound(
                    squared_norms + ring.max_square, distances, ring.inner, ring.outer
                )
                probes = assigned.filter(
                    (bounds >= thresholds) & (initial_rings != ring.number)
                )
                yield probes.append_column("ring", pa.repeat(ring.number, len(probes)))


def _assign_pivots(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(float)
        nearest = _nearest_pivot(vectors, pivots)
        yield _append_pivot_columns(
            batch, nearest, np.linalg.norm(vectors - pivots[nearest], axis=1)
        )


def _append_pivot_columns(
    batch: pa.RecordBatch, pivot: np.ndarray, distance: np.ndarray
) -> pa.RecordBatch:
    return batch.append_column("pivot", pa.array(pivot)).append_column(
        "distance", pa.array(distance)
    )


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    pivots = (
        np.unique(sample[:n_pivots], axis=0)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_LLOYD_STEPS):
        nearest = _nearest_pivot(sample, pivots)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin(_squared_norms(pivots) - 2 * vectors @ pivots.T, axis=1)


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, largest: float
) -> np.ndarray:
    """Compute exact inner products, using doubles (much faster than integers) when no sum can reach 2^53."""
    if largest < 2**52:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Zero-pad or truncate lists to rows of ``width`` integers. Truncated components would only multiply zeros."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(width, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _squared_norm_column(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
