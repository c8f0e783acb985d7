"""Group near-duplicate documents using MinHash LSH, odd sketches and exact Jaccard verification.

Documents with identical shingle sets are collapsed into one node. Nodes with a matching band share an LSH bucket.
A skewed bucket may hold a third of the corpus, so its candidate pairs are never materialized. Instead:

1. Each node is compared with one leader, the node with the most collisions across its buckets. That is usually the
   original of a group of near duplicates, so this links most of the group with one comparison per member.
2. Nodes left outside their bucket leader's group are flagged as ``stray``. Their odd sketches are compared with all
   others in the bucket, in tiles of bounded size. A tile emits only the candidate text shards for each node.
3. Those nodes are joined with their texts and compared, two bounded shards at a time and once across all bands.
   Candidate pairs are verified there, and only the edges needed to connect them are emitted.

Every edge is verified against the full shingle sets, and the groups are the connected components of the graph.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.values import named
from terrace.llm.batches import map_text_batches
from terrace.llm.columns import document_key, pack_row, unpack_row
from terrace.llm.minhash import MinHash
from terrace.operators.bounded import broadcast_if_small
from terrace.operators.components import connected_components
from terrace.sources.scratch import materialize

_SIGNATURE_SCHEMA = "n_shingles long, digest binary, buckets array<long>, sketch binary"
_NODES_PER_CHUNK = 32


@dataclass(frozen=True)
class TileSize:
    """Approximate number of sketches and bytes of text per side of a tile. These do not affect the results."""

    nodes: int = 2048
    text_bytes: int = 4 << 20


class _Tile(NamedTuple):
    """Nodes on the left, right or both sides of a comparison, with current ``group`` and payload (``brought``)."""

    node: np.ndarray
    group: np.ndarray
    left: np.ndarray
    right: np.ndarray
    brought: np.ndarray
    sketches: np.ndarray

    def lookalikes(self, minhash: MinHash) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left index with its candidates, if any: right indices in other groups with similar sketches."""
        left_indices = np.flatnonzero(self.left)
        right_indices = np.flatnonzero(self.right)
        for start in range(0, len(left_indices), _NODES_PER_CHUNK):
            chunk = left_indices[start : start + _NODES_PER_CHUNK]
            for idx, similar in zip(
                chunk,
                minhash.look_alike(
                    self.sketches[chunk, None], self.sketches[right_indices]
                ),
            ):
                if len(
                    candidates := right_indices[
                        similar & (self.group[right_indices] != self.group[idx])
                    ]
                ):
                    yield idx, candidates


def _build_tiles(
    assignments: DataFrame, *keys: str, own: str, partner: str, brought: str
) -> DataFrame:
    """Collect nodes into one tile per ``keys`` and unordered pair of ``own`` and ``partner`` values."""
    left_id = F.least(own, partner)
    right_id = F.greatest(own, partner)
    member = F.struct(
        "node",
        "group",
        F.col(own) == left_id,
        F.col(own) == right_id,
        brought,
        "sketch",
    )
    return (
        assignments.groupBy(*keys, left_id, right_id)
        .agg(F.collect_list(member).alias("members"))
        .select("members")
    )


def _read_tiles(batch: pa.RecordBatch, minhash: MinHash) -> Iterator[_Tile]:
    *fields, sketches = batch["members"].values.flatten()
    columns = [field.to_numpy(zero_copy_only=False, writable=True) for field in fields]
    columns.append(minhash.sketch_words(sketches.to_pylist()))
    for start, end in pairwise(batch["members"].offsets.to_pylist()):
        yield _Tile(*(values[start:end] for values in columns))


def _pairs_batch(pairs: Collection[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(list(pairs), np.int64).reshape(-1, 2).T), names=["a", "b"]
    )


def _aggregate_buckets(members: DataFrame, *aggregations: Column) -> DataFrame:
    """Aggregate buckets with multiple members. Materializing them lets Spark split a skewed bucket in a join."""
    summary = members.groupBy("bucket").agg(F.count("*").alias("size"), *aggregations)
    return materialize(summary.filter(F.col("size") > 1))


def _members(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select(F.explode("buckets").alias("bucket"), "node", *columns)


def _find_colliding_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with only their shared ``buckets`` and their number of ``collisions``."""
    members = _members(nodes)
    colliding = members.join(_aggregate_buckets(members), "bucket").groupBy("node")
    colliding = colliding.agg(
        F.collect_list("bucket").alias("buckets"), F.sum("size").alias("collisions")
    )
    return materialize(
        colliding.join(nodes.select("node", "document", "sketch"), "node")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return node pairs ``(a, b)`` with similar sketches whose full shingle sets meet the Jaccard threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows with the same leader are adjacent after the join, so one cache entry is enough.
        get_leader_shingles = lru_cache(maxsize=1)(minhash.shingles)
        for batch in batches:
            sketches = (
                minhash.sketch_words(batch[name].to_pylist())
                for name in ("a_sketch", "b_sketch")
            )
            a_texts, b_texts = batch["a_text"], batch["b_text"]
            verified_indices = [
                i
                for i in np.flatnonzero(minhash.look_alike(*sketches)).tolist()
                if minhash.linked(
                    minhash.shingles(a_texts[i].as_py()),
                    [get_leader_shingles(b_texts[i].as_py())],
                )[0]
            ]
            yield batch.select(["a", "b"]).take(pa.array(verified_indices, pa.int64()))

    for side in ("a", "b"):
        pairs = pairs.join(
            texts.select("node", "sketch", "text").toDF(
                side, f"{side}_sketch", f"{side}_text"
            ),
            side,
        )
    return materialize(pairs.mapInArrow(verify_batches, "a long, b long"))


def _assign_shards(texts: DataFrame, tile_size: TileSize) -> DataFrame:
    """Assign each node a shard (``shelf``), using as few shards per ``leader`` as ``tile_size`` allows."""
    shard_fraction = F.greatest(
        F.length("text") / tile_size.text_bytes, F.lit(1 / tile_size.nodes)
    )
    shard_counts = materialize(
        texts.groupBy("leader").agg(F.ceil(F.sum(shard_fraction)).alias("shelves"))
    )
    shard_id = F.xxhash64("leader", F.pmod(F.xxhash64("node"), "shelves"))
    return (
        texts.select("node", "leader")
        .join(shard_counts, "leader")
        .select("node", shard_id.alias("shelf"))
    )


def _find_candidate_shards(
    members: DataFrame, minhash: MinHash, tile_size: TileSize
) -> DataFrame:
    """Pair each ``node`` with every ``partner`` shard holding a similar node from another group in a shared bucket.

    A bucket's ``stray`` nodes are hashed into its first blocks and the leader's followers into the rest. Every pair
    of blocks forms a tile, unless both hold followers.
    """
    counts = _aggregate_buckets(members, F.count_if("stray").alias("strays")).filter(
        F.col("strays") > 0
    )
    n_stray_blocks = F.ceil(F.col("strays") / tile_size.nodes)
    n_follower_blocks = F.ceil((F.col("size") - F.col("strays")) / tile_size.nodes)
    is_stray = F.col("stray")
    node_hash = F.xxhash64("node")
    block = F.when(is_stray, F.pmod(node_hash, n_stray_blocks)).otherwise(
        n_stray_blocks + F.pmod(node_hash, n_follower_blocks)
    )
    n_partners = F.when(is_stray, n_stray_blocks + n_follower_blocks).otherwise(
        n_stray_blocks
    )
    assignments = members.join(counts, "bucket").withColumn("block", block)
    assignments = assignments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_shard_pairs = set()
            for tile in _read_tiles(batch, minhash):
                shard_ids, shard_indices = np.unique(tile.brought, return_inverse=True)
                is_candidate = np.zeros((len(shard_indices), len(shard_ids)), bool)
                for idx, candidates in tile.lookalikes(minhash):
                    is_candidate[idx, shard_indices[candidates]] = is_candidate[
                        candidates, shard_indices[idx]
                    ] = True
                rows, cols = np.nonzero(is_candidate)
                node_shard_pairs.update(
                    zip(tile.node[rows].tolist(), shard_ids[cols].tolist())
                )
            yield _pairs_batch(node_shard_pairs)

    tiles = _build_tiles(
        assignments, "bucket", own="block", partner="partner", brought="shelf"
    )
    return (
        tiles.mapInArrow(compare_sketches, "a long, b long")
        .distinct()
        .toDF("node", "partner")
    )


def _find_spanning_edges(assignments: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidates for each shard pair, keeping only edges ``(a, b)`` that merge two groups within the tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for tile in _read_tiles(batch, minhash):
                shingles, group_ids = [
                    minhash.shingles(text) for text in tile.brought
                ], tile.group
                for idx, candidates in tile.lookalikes(minhash):
                    matches = candidates[
                        minhash.linked(
                            shingles[idx],
                            [shingles[other] for other in candidates.tolist()],
                        )
                    ]
                    matched_groups, first_indices = np.unique(
                        group_ids[matches], return_index=True
                    )
                    edges += [
                        (tile.node[idx], other)
                        for other in tile.node[matches[first_indices]]
                    ]
                    group_ids[np.isin(group_ids, matched_groups)] = group_ids[idx]
            yield _pairs_batch(edges)

    tiles = _build_tiles(assignments, own="shelf", partner="partner", brought="text")
    return materialize(tiles.mapInArrow(find_edges, "a long, b long"))


def _links(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash, tile_size: TileSize
) -> DataFrame:
    """Return verified edges ``(a, b)`` that yield the same connected components as the full edge set."""
    colliding = _find_colliding_nodes(nodes)
    members = _members(colliding, "collisions")
    leaders = _aggregate_buckets(
        members, F.max(F.struct("collisions", "node")).alias("best")
    ).drop("size")
    node_leaders = (
        members.join(leaders, "bucket")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("leader"))
    )

    candidate_texts = texts.join(
        broadcast_if_small(colliding.select("document")), "document", "left_semi"
    )
    texts = colliding.join(node_leaders, "node").join(
        candidate_texts.dropDuplicates(["document"]), "document"
    )
    texts = materialize(texts.select("node", "leader", "sketch", "text"))
    candidate_pairs = (
        texts.filter(F.col("node") != F.col("leader"))
        .select("node", "leader")
        .toDF("a", "b")
    )
    leader_edges = _verify_candidate_pairs(candidate_pairs, texts, minhash)

    node_shards = _assign_shards(texts, tile_size).join(
        leader_edges.toDF("node", "followed"), "node", "left"
    )
    node_shards = materialize(
        node_shards.select(
            "node", "shelf", F.coalesce("followed", "node").alias("group")
        )
    )
    members = _members(
        colliding.join(node_shards, "node"), "group", "shelf", "sketch"
    ).join(leaders, "bucket")
    candidates = _find_candidate_shards(
        members.withColumn("stray", F.col("group") != F.col("best.node")),
        minhash,
        tile_size,
    )
    return leader_edges.union(
        _find_spanning_edges(
            candidates.join(node_shards, "node").join(texts, "node"), minhash
        )
    )


def _assign_components(
    docs: DataFrame,
    minhash: MinHash,
    id_column: str,
    text_column: str,
    tile_size: TileSize,
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and its component's canonical document (``first``)."""
    doc_key = document_key(id_column, text_column).alias("document")
    texts = docs.select(doc_key, named(text_column).cast("binary").alias("text"))
    signatures = map_text_batches(
        texts,
        "text",
        lambda batch: map(minhash.signature, batch),
        _SIGNATURE_SCHEMA,
        keep=["document"],
    )
    signatures = materialize(signatures)

    min_doc_key = F.min(F.struct(F.isnull("document.id"), "document"))["document"]
    by_digest = signatures.filter(F.col("n_shingles") > 0).groupBy("digest")
    by_digest = by_digest.agg(
        min_doc_key.alias("document"),
        *(F.first(name).alias(name) for name in ("buckets", "sketch")),
    )
    nodes = materialize(by_digest.withColumn("node", F.monotonically_increasing_id()))

    components = connected_components(_links(texts, nodes, minhash, tile_size))
    linked = nodes.select("node", "digest", "document").join(components, "node")
    canonical = linked.join(
        materialize(linked.groupBy("component").agg(min_doc_key.alias("first"))),
        "component",
    )
    digest_lookup = nodes.join(canonical.select("node", "first"), "node", "left")
    digest_lookup = digest_lookup.select(
        "digest", F.coalesce("first", "document").alias("first")
    )
    blank_docs = signatures.filter(F.col("n_shingles") == 0).select(
        "document", "n_shingles", F.col("document").alias("first")
    )
    return (
        signatures.join(digest_lookup, "digest")
        .select("document", "n_shingles", "first")
        .union(blank_docs)
    )


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_size: TileSize = TileSize(),
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Words are split on ASCII whitespace, and A to Z are lowercased. A null or blank text matches nothing.
    Rows with the same id and text get the same result, and different texts with the same id are evaluated separately.
    Null ids sort last. No other column is read.
    """
    components = _assign_components(docs, minhash, id_column, text_column, tile_size)
    doc_id = F.col("document.id")
    canonical_id = F.col("first.id")
    is_canonical = F.col("document") == F.col("first")
    return components.select(
        doc_id.alias(id_column),
        "n_shingles",
        canonical_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row that :func:`near_duplicate_groups` marks as ``kept`` in each group, with all its columns.

    Among rows with the same id and text, an arbitrary one is retained.
    """
    components = _assign_components(docs, minhash, id_column, text_column, TileSize())
    duplicate_keys = materialize(
        components.filter(F.col("document") != F.col("first")).select("document")
    )
    rows = docs.select(
        document_key(id_column, text_column).alias("document"),
        pack_row(docs).alias("row"),
    )
    deduplicated = rows.dropDuplicates(["document"]).join(
        duplicate_keys, "document", "left_anti"
    )
    return deduplicated.select(*unpack_row(F.col("row"), docs.columns))
