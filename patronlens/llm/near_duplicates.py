"""Near-duplicate detection: SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find grouping.

The result is the same as verifying every pair in every bucket, but those pairs are never materialized:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is verified against the leader (smallest node) of each of its buckets. This connects most duplicate
   groups, however large, in time linear in their size.
3. A bucket whose remaining nodes still span several groups is split into blocks of bounded size. Tasks compare
   pairs of blocks, skipping pairs within the bucket's largest group, and emit only edges that merge two groups.

Texts are scanned twice, and shuffled once only if the candidate nodes (those that share a bucket) are too many to
broadcast. Shingle sets are materialized only for the candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.batches import build_list_array, iter_text_chunks
from patronlens.llm.components import UnionFind, connected_components
from patronlens.llm.corpus import (
    doc_id,
    sanitize_text,
    configure_arrow_batch_size,
    row_struct,
)
from patronlens.llm.superminhash import (
    compute_band_buckets,
    shingle_set,
    compute_signatures,
)
from patronlens.operators.joins import join_lookup, join_stored_lookup
from patronlens.sources.scratch import materialize
from patronlens.tuning import ConfigLimit

# Approximate number of shingles per block of a large bucket. A task compares two blocks at a time.
BLOCK_SHINGLES = ConfigLimit("spark.patronlens.blockShingles", 400_000)

# Smaller sets are weighted as if they had this many shingles, which also bounds the number of sets per block.
_MIN_WEIGHT = 200

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"
_SHINGLE_SET_SCHEMA = "node long, shingles array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near-duplicates if their word shingles have a Jaccard similarity of at least ``percent``.

    With the default bands, the LSH false negative rate is 1 in 1,500 at exactly 80% similarity and 1 in 85,000 at 85%.
    """

    percent: int = 80
    words_per_shingle: int = 5
    n_bands: int = 24
    slots_per_band: int = 6

    def links(self, intersection_size, size, other_size):
        """Check whether two sets meet the Jaccard threshold. The sizes may be columns or arrays."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    A text that is null or has no words matches nothing. Rows that share an id form one node, which can match through
    any of their texts. A row with a null id is not compared: it has a null component and is kept.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(doc_id(), sanitize_text().cast("binary").alias("text"))
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    )
    nodes = materialize(
        sketches.dropna()
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("node"))
    )
    members = materialize(_find_shared_buckets(nodes))
    candidate_ids = materialize(
        members.select(F.col("node").alias("doc_id")).distinct()
    )
    candidates = join_stored_lookup(texts, candidate_ids, ["doc_id"], "semi")
    shingle_sets = materialize(
        candidates.mapInArrow(
            partial(_compute_shingle_sets, similarity), _SHINGLE_SET_SCHEMA
        ).distinct()
    )

    leader_groups = connected_components(
        _link_to_leaders(members, shingle_sets, similarity)
    )
    cross_group_edges = materialize(
        _link_across_groups(members, leader_groups, shingle_sets, similarity)
    )
    doc_to_node = join_lookup(
        sketches.select("digest", "doc_id"), nodes.select("digest", "node"), ["digest"]
    )
    edges = leader_groups.union(cross_group_edges).union(
        doc_to_node.filter("doc_id != node").select("doc_id", "node")
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return join_stored_lookup(
        sketches.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group, with all its columns: the smallest id, with ties broken by the smallest text."""
    id_counts = (
        find_near_duplicate_groups(docs, similarity)
        .dropna()
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter("not kept or count > 1"))
    rows = docs.select(doc_id(), row_struct())
    unique_rows = join_stored_lookup(rows, duplicate_ids, ["doc_id"], "anti")
    repeated_id_rows = join_stored_lookup(
        rows, duplicate_ids.filter("kept"), ["doc_id"], "semi"
    )
    deduplicated = repeated_id_rows.groupBy("doc_id").agg(
        F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each bucket with more than one node, with the bucket's smallest node as ``leader``."""
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    members = nodes.select("node", weight, F.explode("buckets").alias("bucket"))
    shared = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return join_lookup(members, materialize(shared.drop("size")), ["bucket"])


def _link_to_leaders(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = members.filter("node != leader").select("node", "leader").distinct()
    with_sets = join_lookup(
        pairs.join(shingle_sets, "node"),
        shingle_sets.toDF("leader", "leading"),
        ["leader"],
        likely_hot=members,
    )
    intersection = F.array_intersect("shingles", "leading")
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (intersection, "shingles", "leading")
    )
    return with_sets.filter(similarity.links(*sizes)).select("node", "leader")


def _link_across_groups(
    members: DataFrame,
    groups: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges between groups that share a bucket. Leaders are skipped, as they were already compared with all members."""
    non_leaders = join_stored_lookup(
        members.filter("node != leader"), groups, ["node"], "left"
    )
    non_leaders = non_leaders.select(
        "bucket", "node", "weight", F.coalesce("component", "node").alias("group")
    )
    unresolved = materialize(_find_unresolved_buckets(non_leaders))

    # Outer blocks (nodes outside the largest group) are numbered first and are compared with every block.
    # Inner blocks (the largest group) are compared only with outer blocks.
    is_outer = F.col("group") != F.col("largest_group")
    node_hash = F.xxhash64("node")
    n_outer = F.col("outer_blocks")
    n_inner = F.col("inner_blocks")
    block = F.when(is_outer, F.pmod(node_hash, n_outer)).otherwise(
        n_outer + F.pmod(node_hash, n_inner)
    )
    n_replicas = F.when(is_outer, n_outer + n_inner).otherwise(n_outer)
    replicated = (
        join_stored_lookup(non_leaders, unresolved, ["bucket"])
        .join(shingle_sets, "node")
        .select(
            "bucket",
            "group",
            "shingles",
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("met"),
        )
    )
    block_pairs = replicated.withColumns(
        {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
    )

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, similarity)

    return block_pairs.groupBy("bucket", "low", "high").applyInArrow(
        compare_block_pair, "group long, other long"
    )


def _find_unresolved_buckets(non_leaders: DataFrame) -> DataFrame:
    """Return the buckets that span several groups, with their block counts, deduplicated by member set."""
    block_weight = BLOCK_SHINGLES.of(non_leaders.sparkSession)
    group_stats = non_leaders.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    buckets = group_stats.groupBy("bucket").agg(
        F.max_by("group", "weight").alias("largest_group"),
        F.ceil(F.max("weight") / block_weight).alias("inner_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "outer_blocks"
        ),
        F.bit_xor("members").alias("members"),
    )
    by_members = buckets.filter("outer_blocks > 0").groupBy(
        "members", "largest_group", "inner_blocks", "outer_blocks"
    )
    return by_members.agg(F.min("bucket").alias("bucket")).drop("members")


def _compare_blocks(block_pair: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare each set in the lower block with all sets in the higher one, unless they are all in its group already."""
    blocks = block_pair["block"].to_numpy()
    groups = block_pair["group"].to_numpy()
    probes, targets = (
        np.flatnonzero(blocks == block_pair[side][0].as_py())
        for side in ("low", "high")
    )
    shingle_sets = block_pair["shingles"].combine_chunks()
    encoded = shingle_sets.flatten().dictionary_encode()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    encoded_sets = build_list_array(encoded.indices, sizes)
    target_sets = encoded_sets.take(targets)
    target_codes = target_sets.values.to_numpy().astype(np.intp)
    target_starts = target_sets.offsets.to_numpy()[:-1]

    union_find, edges = UnionFind(), []
    target_groups = groups[targets]
    for probe in probes:
        probe_group = union_find.find(groups[probe])
        if (target_groups == probe_group).all():
            continue
        in_probe = np.zeros(len(encoded.dictionary), bool)
        in_probe[encoded_sets[probe].values.to_numpy()] = True
        intersection_sizes = np.add.reduceat(
            in_probe.take(target_codes), target_starts, dtype=np.int64
        )
        matched_groups = np.unique(
            target_groups[
                similarity.links(intersection_sizes, sizes[probe], sizes[targets])
            ]
        )
        edges += [
            (probe_group, other)
            for other in matched_groups
            if union_find.union(probe_group, other)
        ]
        target_groups[np.isin(target_groups, [probe_group, *matched_groups])] = (
            union_find.find(probe_group)
        )
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["group", "other"]
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = [
            shingle_set(text, similarity.words_per_shingle)
            for text in chunk["text"].to_pylist()
        ]
        buckets = compute_band_buckets(
            compute_signatures(
                shingle_sets, similarity.n_bands * similarity.slots_per_band
            ),
            similarity.n_bands,
        )
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": list(map(len, shingle_sets)),
                "digest": pa.array(digests, pa.binary()),
                "buckets": build_list_array(
                    buckets.ravel(), [similarity.n_bands] * len(shingle_sets)
                ),
            }
        )


def _compute_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = [
            shingle_set(text, similarity.words_per_shingle)
            for text in chunk["text"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = build_list_array(np.concatenate(shingle_sets).view(np.int64), sizes)
        yield pa.record_batch({"node": chunk["doc_id"], "shingles": shingles}).filter(
            sizes > 0
        )
