"""Cluster bucketed candidates into near-duplicate groups without emitting all pairs.

Exact duplicates collapse into one *node*. An oversized bucket is split into chunks, and each pair
of chunks forms a *tile* compared by one task. A tile emits one row per linked node, with its link
count and the smallest node it is connected to. Connected components then merges those edges.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    when,
)

from candlewright.llm.components import connected_components
from candlewright.llm.execution import materialize, get_shuffle_partitions
from candlewright.llm.expressions import indices
from candlewright.operators.joins import join_dimension

# Up to this many chunks, comparing all pairs costs no more than working out which to skip.
MAX_PLAIN_CHUNKS = 12

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
# Takes a tile and the row indices of its two chunks (the same object for a self-comparison).
PairComparator = Callable[[pa.Table, np.ndarray, np.ndarray], Pairs]


def build_nodes(members_df: DataFrame) -> DataFrame:
    """Group (id, key) rows by key, with the smallest id as ``node`` and the count as ``copies``."""
    return members_df.groupBy("key").agg(
        F.min("id").alias("node"), count("*").alias("copies")
    )


def compare_in_tiles(
    nodes: DataFrame,
    compare: PairComparator,
    load: Column,
    min_chunk_rows: int,
    every_link: bool = True,
) -> DataFrame:
    """Compare nodes that share any of their ``buckets`` and return (node, root, links) rows.

    ``nodes`` is read more than once, so it should be materialized. ``load`` is the fraction of a
    chunk's memory that a node uses. Buckets are split to fit in memory, then further into as many
    tiles as there are tasks, provided chunks keep ``min_chunk_rows``. If a pair shares several
    buckets, ``compare`` must emit it in only one of them.

    Counting every link takes quadratic time in the bucket size. If ``every_link`` is false, the
    components are the same, but pairs that are already connected may not be counted.
    """
    chunks_for_parallelism = lit(
        math.isqrt(2 * get_shuffle_partitions(nodes.sparkSession))
    )
    required_chunks = greatest(
        ceil(F.sum(least(load, lit(1.0)))),
        least(floor(count("*") / min_chunk_rows), chunks_for_parallelism),
    ).cast("int")
    bucketed_df = nodes.withColumn("bucket", explode("buckets")).drop("buckets")
    split_buckets_df = materialize(
        bucketed_df.groupBy("bucket")
        .agg(required_chunks.alias("chunks"))
        .filter("chunks > 1")
    )
    n_chunks = col("chunks")
    bucketed_df = (
        join_dimension(bucketed_df, split_buckets_df, ["bucket"], "left")
        .fillna(1, "chunks")
        .withColumn("chunk", pmod(F.hash("node"), n_chunks))
    )
    if every_link or split_buckets_df.filter(n_chunks > MAX_PLAIN_CHUNKS).isEmpty():
        return _reports(bucketed_df, indices(n_chunks), compare)

    # In a hot bucket, first compare each chunk only with itself and its binary tree neighbours.
    chunk = col("chunk")
    is_hot_bucket = n_chunks > MAX_PLAIN_CHUNKS
    neighbours = array_distinct(
        array(chunk, shiftright(chunk, 1), 2 * chunk, 2 * chunk + 1)
    )
    valid_neighbours = F.filter(neighbours, lambda neighbour: neighbour < n_chunks)
    first_pass_df = _reports(
        bucketed_df,
        when(is_hot_bucket, valid_neighbours).otherwise(indices(n_chunks)),
        compare,
    )
    return first_pass_df.union(
        _compare_outside_largest_component(
            bucketed_df.filter(is_hot_bucket), first_pass_df, required_chunks, compare
        )
    )


def assign_components(
    members_df: DataFrame, nodes: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Add ``component_id``, ``n_links`` and its node's other columns to each member.

    Copies of a node are linked with each other. A member without a node stands alone.
    """
    components_df = connected_components(edges_df.select("node", "root"))
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_df = materialize(
        nodes.join(components_df, "node", "left").join(link_counts_df, "node", "left")
    )
    return members_df.join(labelled_df, "key", "left").withColumns(
        {
            "component_id": coalesce("component", "node", "id"),
            "n_links": coalesce("copies", lit(1)) - 1 + coalesce("links", lit(0)),
        }
    )


def _compare_outside_largest_component(
    hot_buckets_df: DataFrame,
    edges_df: DataFrame,
    required_chunks: Column,
    compare: PairComparator,
) -> DataFrame:
    """Compare all pairs in each bucket except those within its largest known component."""
    components_df = connected_components(edges_df.select("node", "root"))
    labelled_df = hot_buckets_df.drop("chunks", "chunk").join(
        components_df, "node", "left"
    )
    labelled_df = labelled_df.withColumn("component", coalesce("component", "node"))
    sizes_df = labelled_df.groupBy("bucket", "component").count()
    largest_df = sizes_df.groupBy("bucket").agg(
        max_by("component", "count").alias("largest")
    )
    is_in_largest = col("component") == col("largest")
    flagged_df = materialize(
        join_dimension(labelled_df, materialize(largest_df), ["bucket"]).withColumn(
            "inside", is_in_largest
        )
    )
    # Assign the largest component to a bucket's first chunks and all other nodes to the rest.
    chunk_counts_df = (
        flagged_df.groupBy("bucket", "inside")
        .agg(required_chunks.alias("chunks"))
        .groupBy("bucket")
        .agg(
            F.max(when(col("inside"), col("chunks"))).alias("inner"),
            F.max(when(~col("inside"), col("chunks"))).alias("outer"),
        )
        .filter("outer > 0")
    )
    is_inside = col("inside")
    n_inner = col("inner")
    n_outer = col("outer")
    node_hash = F.hash("node")
    chunk = when(is_inside, pmod(node_hash, n_inner)).otherwise(
        n_inner + pmod(node_hash, n_outer)
    )
    other_chunks = sequence(
        when(is_inside, n_inner).otherwise(0), n_inner + n_outer - 1
    )
    rechunked_df = join_dimension(
        flagged_df, materialize(chunk_counts_df), ["bucket"]
    ).withColumn("chunk", chunk)
    return _reports(rechunked_df, other_chunks, compare)


def _reports(
    placed: DataFrame, other_chunks: Column, compare: PairComparator
) -> DataFrame:
    """Replicate nodes to the tiles pairing their chunk with ``other_chunks``; compare each tile."""
    tiles_df = placed.withColumn("other", explode(other_chunks)).withColumns(
        {"across": least("chunk", "other"), "down": greatest("chunk", "other")}
    )

    def summarize_tile(tile: pa.Table) -> pa.Table:
        return _summarize_tile_links(tile.sort_by("node"), compare)

    schema = "node long, root long, links long"
    return materialize(
        tiles_df.groupBy("bucket", "across", "down").applyInArrow(
            summarize_tile, schema
        )
    )


def _summarize_tile_links(tile: pa.Table, compare: PairComparator) -> pa.Table:
    nodes, copy_counts, chunk_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "chunk")
    )
    left_chunk, right_chunk = (tile[name][0].as_py() for name in ("across", "down"))
    left = np.flatnonzero(chunk_ids == left_chunk)
    right = (
        left if left_chunk == right_chunk else np.flatnonzero(chunk_ids == right_chunk)
    )
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    if len(left) and len(right):
        for left_idx, right_idx in compare(tile, left, right):
            np.add.at(link_counts, left_idx, copy_counts[right_idx])
            np.add.at(link_counts, right_idx, copy_counts[left_idx])
            roots = _union_pairs(roots, left_idx, right_idx)
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "root": nodes[roots[is_linked]],
            "links": link_counts[is_linked],
        }
    )


def _union_pairs(
    roots: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find on the pairs, mapping each row to the smallest index in its set."""
    while (is_unmerged := roots[left_idx] != roots[right_idx]).any():
        left_idx = roots[left_idx[is_unmerged]]
        right_idx = roots[right_idx[is_unmerged]]
        np.minimum.at(
            roots, np.maximum(left_idx, right_idx), np.minimum(left_idx, right_idx)
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
