"""Near-duplicate detection for embeddings, using a forest of random-projection trees.

Each tree node splits its vectors with a random hyperplane, and vectors close to the plane *spill*
into both children. The plane is derived from the seed and the node's path, so any task can route
any vector without materializing the tree. Vectors that share a leaf are compared exactly. The
planes are data-independent, so the probability of finding a pair depends only on its angle and
the depth: about 96% per level and tree at the threshold, and higher above it.

Each vector is assigned to about 25 leaves at a million vectors, and 180 at ten billion. Leaves are
therefore compared in batches (*waves*), each freeing its shuffle files before the next begins.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from candlewright.llm import linking
from candlewright.llm.execution import prepare_python_workers, materialize
from candlewright.llm.expressions import content_hash
from candlewright.llm.text_arrays import Ragged, mix64, lengths_to_offsets, ranges
from candlewright.operators.joins import join_dimension

# The spill margin, in standard deviations of the gap between two linked vectors' projections,
# and the resulting fraction of such pairs that still share a node after a split.
SPILL_FRACTION = 1 / 3
RECALL_PER_SPLIT = 0.96
# In dense regions, leaves over CROWDED times the expected size are split FURTHER_LEVELS deeper.
CROWDED, FURTHER_LEVELS = 16, 5

# These sizes affect performance only, never the result.
MIN_CHUNK_VECTORS, MAX_CHUNK_VECTORS = 512, 2_048
COPIES_PER_WAVE, MIN_WAVE_VECTORS = 2, 200_000

_NUM_PROJECTIONS = 1_024
_ROUTING_BATCH_SIZE = 1_024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9999,
    leaf_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates and return ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two vectors are linked only if their double-precision cosine similarity is at least
    ``threshold``. The number of trees is chosen to achieve ``recall`` for pairs exactly at the
    threshold; recall is slightly lower in oversized leaves. ``n_links`` counts a vector's linked
    neighbours. ``component_id`` is the smallest id in its connected component, which is the one kept.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, is never
    linked, nor are vectors of different dimensions. Identical valid vectors are always linked. Rows
    with a null id are dropped, and duplicate ids keep the vector with the smallest hash.
    Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and leaf_size > 0):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1) and leaf_size positive"
        )
    prepare_python_workers(embeddings.sparkSession)
    is_valid = forall("embedding", lambda x: F.abs(x) < math.inf) & exists(
        "embedding", lambda x: x != 0
    )
    vectors = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long").alias("id"),
        when(is_valid, content_hash("embedding")).alias("key"),
        "embedding",
    )
    members = materialize(vectors.groupBy("id").agg(F.min("key").alias("key")))
    distinct_vectors = vectors.drop("id").dropDuplicates(["key"])
    nodes = materialize(linking.build_nodes(members).join(distinct_vectors, "key"))

    depth = (max(nodes.count() - 1, 0) // leaf_size).bit_length()
    miss_probability = 1 - RECALL_PER_SPLIT**depth
    n_trees = math.ceil(math.log(1 - recall, miss_probability)) if depth else 1
    routed = _assign_leaves(
        nodes.drop("key"), _TreeRouter(threshold, seed), n_trees, depth, leaf_size
    )
    compare = partial(_find_similar_pairs, threshold=threshold)
    load = lit(1 / MAX_CHUNK_VECTORS)
    wave_results = [
        linking.compare_in_tiles(wave, compare, load, MIN_CHUNK_VECTORS)
        for wave in _waves(routed)
    ]
    link_results = reduce(DataFrame.union, wave_results)
    return linking.assign_components(
        members, nodes.drop("embedding"), link_results
    ).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _TreeRouter:
    """Routes vectors down the trees. Each tree node is identified by a hash of its path."""

    threshold: float
    seed: int

    def descend(
        self, embeddings: pa.Array, start_nodes: pa.Array, levels: int
    ) -> pa.Array:
        """Return the nodes each vector reaches after descending ``levels`` from ``start_nodes``."""
        vectors = Ragged.of(embeddings)
        nodes = Ragged.of(start_nodes)
        assignments = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for dim in np.unique(vectors.lengths):
            rows = np.flatnonzero(vectors.lengths == dim)
            assignments.extend(self._descend_alike(vectors, nodes, rows, dim, levels))
        row_ids, leaves = map(np.concatenate, zip(*assignments))
        offsets = lengths_to_offsets(
            np.bincount(row_ids, minlength=len(embeddings))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, leaves[np.argsort(row_ids)].view(np.int64)
        )

    def _descend_alike(
        self, vectors: Ragged, nodes: Ragged, rows: np.ndarray, dim: int, levels: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        directions = np.random.default_rng(self.seed).standard_normal(
            (dim, _NUM_PROJECTIONS)
        )
        margin = SPILL_FRACTION * math.sqrt(2 - 2 * self.threshold)
        for batch in np.array_split(rows, len(rows) // _ROUTING_BATCH_SIZE + 1):
            projections = _normalize_vectors(vectors, batch) @ directions
            counts = nodes.lengths[batch]
            row_ids = np.repeat(np.arange(len(batch)), counts)
            node_ids = nodes.values[ranges(nodes.offsets[batch], counts)].view(
                np.uint64
            )
            for _ in range(levels):
                projection = projections[row_ids, node_ids % _NUM_PROJECTIONS]
                below = projection <= margin
                above = projection > -margin
                row_ids = np.concatenate([row_ids[below], row_ids[above]])
                node_ids = mix64(np.concatenate([node_ids[below], ~node_ids[above]]))
            yield batch[row_ids], node_ids


def _assign_leaves(
    nodes: DataFrame, router: _TreeRouter, n_trees: int, depth: int, leaf_size: int
) -> DataFrame:
    """Add a ``leaves`` column with each vector's leaf ids across all trees."""

    def make_descend_udf(levels: int):
        def descend(embeddings: pa.Array, start_nodes: pa.Array) -> pa.Array:
            return router.descend(embeddings, start_nodes, levels)

        return arrow_udf(descend, "array<long>")

    roots = array(*(xxhash64(lit(tree), size("embedding")) for tree in range(n_trees)))
    routed = materialize(
        nodes.withColumn("leaves", make_descend_udf(depth)("embedding", roots))
    )
    assignments = routed.select("node", explode("leaves").alias("leaf"))
    sizes = materialize(assignments.groupBy("leaf").count())
    expected_size = max(
        leaf_size, (sizes.agg(F.sum("count")).first()[0] or 0) / n_trees / 2**depth
    )
    oversized_leaves = sizes.filter(col("count") > CROWDED * expected_size).select(
        "leaf"
    )
    if oversized_leaves.isEmpty():
        return routed
    oversized_assignments = join_dimension(assignments, oversized_leaves, ["leaf"])
    to_reroute = oversized_assignments.groupBy("node").agg(
        collect_list("leaf").alias("at")
    )
    to_split = coalesce("at", array())
    new_leaves = concat(
        array_except("leaves", to_split),
        make_descend_udf(FURTHER_LEVELS)("embedding", to_split),
    )
    return materialize(
        routed.join(to_reroute, "node", "left")
        .withColumn("leaves", new_leaves)
        .drop("at")
    )


def _waves(routed: DataFrame) -> list[DataFrame]:
    """Return one DataFrame of all vectors per wave, with that wave's leaves as ``buckets``."""
    n_vectors, n_copies = routed.agg(count("*"), F.sum(size("leaves"))).first()
    n_waves = math.ceil(
        (n_copies or 1) / max(COPIES_PER_WAVE * n_vectors, MIN_WAVE_VECTORS)
    )

    def filter_leaves(wave: int) -> Column:
        return F.filter("leaves", lambda leaf: pmod(leaf, lit(n_waves)) == wave)

    return [
        routed.withColumn("buckets", filter_leaves(wave)) for wave in range(n_waves)
    ]


def _normalize_vectors(vectors: Ragged, rows: np.ndarray) -> np.ndarray:
    """L2-normalize the selected vectors in double precision. They must have the same dimension."""
    values = vectors.values[ranges(vectors.offsets[rows], vectors.lengths[rows])]
    matrix = values.astype(np.float64).reshape(len(rows), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_similar_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float
) -> linking.Pairs:
    vectors = Ragged.of(tile["embedding"])
    linked = (
        _normalize_vectors(vectors, left) @ _normalize_vectors(vectors, right).T
        >= threshold
    )
    if left is right:
        linked = np.triu(linked, 1)
    rows = np.flatnonzero(linked.any(axis=1))
    cols = np.flatnonzero(linked.any(axis=0))
    left = left[rows]
    right = right[cols]
    linked = linked[np.ix_(rows, cols)]

    # A pair may share several leaves. Emit it only from the smallest leaf id to avoid duplicates.
    leaves = Ragged.of(tile["leaves"])
    is_linked = np.isin(leaves.owners, np.concatenate([left, right]))
    prior_leaves = leaves.keeping(
        is_linked & (leaves.values < tile["bucket"][0].as_py())
    )
    _, inverse, counts = np.unique(
        prior_leaves.values, return_inverse=True, return_counts=True
    )
    prior_leaves = prior_leaves.keeping(counts[inverse] > 1)
    leaf_ids, inverse = np.unique(prior_leaves.values, return_inverse=True)
    membership = np.zeros((len(tile), len(leaf_ids)), np.float32)
    membership[prior_leaves.owners, inverse] = 1
    left_indices, right_indices = np.nonzero(
        linked & (membership[left] @ membership[right].T == 0)
    )
    yield left[left_indices], right[right_indices]
