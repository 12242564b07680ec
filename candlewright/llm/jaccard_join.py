"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because its upper bitmaps would be all
ones. Texts are therefore partitioned into cells without losing any match, then joined per cell:

1. Count shingles across the corpus. Each block of texts sends packed counts to the task that owns
   each hash range and receives the totals, so no shingle becomes a hot key.
2. Apply prefix filtering. With shingles sorted by ascending frequency, matching texts must have
   overlapping *prefixes*. Most prefixes contain only unique shingles, so those texts are pruned.
3. Assign each remaining text to the cell of its *home*, its prefix shingle that occurs in the
   most prefixes. Replicate it to the higher-ranked homes of texts that share a prefix shingle
   with it. Near duplicates are thus co-located once rather than once per shingle.
4. Find matches in each cell, or tile of an oversized cell, by dual traversal of signature trees.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from candlewright.functions.columns import get_latest_per_key
from candlewright.llm import linking, signature_tree, text_arrays
from candlewright.llm.execution import prepare_python_workers, materialize
from candlewright.llm.expressions import content_hash, null_to_empty
from candlewright.llm.text_arrays import Ragged
from candlewright.operators.joins import HOT_KEYS
from candlewright.sources.workspace import materialize_to_parquet

# These sizes affect performance only, never the result.
BLOCK_BYTES = 4 * 2**20
CELL_SHINGLES = 40_000
SHINGLES_PER_CHUNK = 400_000
MIN_CHUNK_TEXTS, MAX_CHUNK_TEXTS = 200, 1_000


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    Each text becomes a set of word shingles, ASCII-lowercased and compared by 64-bit hash. A text
    shorter than ``shingle_words`` has one shingle. Two documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``. ``n_links`` counts the other documents
    linked to a document, and ``component_id`` is the smallest id in its connected component. If
    ``count_links`` is false, ``n_links`` is omitted and most pairs in huge groups are skipped.

    Null and blank texts have no shingles and no links. Texts are never truncated. Rows with a null
    id are dropped. Rows that share an id are treated as one document, using the text with the
    smallest hash. Other columns are ignored, and empty input yields empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be in (0, 1] and a shingle needs at least one word"
        )
    prepare_python_workers(documents.sparkSession)
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts_df = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("id"),
        _text_hash_key(),
        null_to_empty("text").alias("text"),
    )
    sizes_df = texts_df.select("id", "key", octet_length("text").alias("bytes"))
    members_df = materialize(
        sizes_df.groupBy("id").agg(*(F.min(c).alias(c) for c in ("key", "bytes")))
    )
    n_blocks = (members_df.agg(F.sum("bytes")).first()[0] or 0) // BLOCK_BYTES + 1
    nodes_df = materialize(linking.build_nodes(members_df))
    profiles_df = _profiles(
        _partition_into_blocks(texts_df, nodes_df, n_blocks),
        n_blocks,
        threshold_ratio,
        shingle_words,
    )
    shingle_sets_df = materialize(
        nodes_df.join(profiles_df, "key").filter("n_shingles > 0")
    )
    load = greatest(size("shared") / SHINGLES_PER_CHUNK, lit(1 / MAX_CHUNK_TEXTS))
    compare = partial(_find_similar_pairs, threshold=threshold_ratio)
    edges_df = linking.compare_in_tiles(
        _assign_cells(shingle_sets_df), compare, load, MIN_CHUNK_TEXTS, count_links
    )
    return linking.assign_components(
        members_df, shingle_sets_df.drop("shared", "n_prefix"), edges_df
    ).select(
        col("id").alias("doc_id"),
        coalesce("n_shingles", lit(0)).alias("n_shingles"),
        "component_id",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The retained row has the group's smallest id. Rows with a null id are ungrouped and always kept.
    """
    groups_df = find_near_duplicate_groups(
        documents, threshold, shingle_words, count_links=False
    )
    canonical_ids_df = groups_df.filter("doc_id = component_id").select("doc_id")
    canonical_df = documents.select(
        "doc_id", _text_hash_key(), struct("*").alias("row")
    ).join(canonical_ids_df, "doc_id")
    # Invert the bits so that the smallest key, whose text was the one compared, sorts last.
    inverted_key = [bitwise_not(f"key.{field}") for field in ("high", "low")]
    deduplicated_df = get_latest_per_key(
        canonical_df.withColumn("choice", struct(*inverted_key)), ["doc_id"], ["choice"]
    )
    return deduplicated_df.select("row.*").union(
        documents.filter(col("doc_id").isNull())
    )


def _text_hash_key() -> Column:
    return content_hash(null_to_empty("text")).alias("key")


def _partition_into_blocks(
    texts: DataFrame, nodes_df: DataFrame, blocks: int
) -> DataFrame:
    """Return distinct texts partitioned by ``block``, deduplicating hot keys before the shuffle."""
    # Use Parquet: a checkpoint would stop Spark reusing the shuffle for both readers of the blocks.
    duplicates_df = nodes_df.filter("copies > 1").orderBy(desc("copies"))
    hot_keys_df = materialize_to_parquet(duplicates_df.limit(HOT_KEYS), "most-copied")
    # The row whose id equals the node holds its text, so every key keeps at least one row.
    return (
        texts.join(broadcast(hot_keys_df), "key", "left")
        .filter(col("id") == coalesce("node", "id"))
        .select(pmod("key.high", lit(blocks)).alias("block"), "key", "text")
        .repartition("block")
        .dropDuplicates(["block", "key"])
    )


def _profiles(
    texts: DataFrame, blocks: int, threshold: Fraction, width: int
) -> DataFrame:
    """Return ``n_shingles`` per ``key``, plus ``shared`` shingles for texts that could match.

    ``shared`` lists the shingles also found in other texts, rarest first. The first ``n_prefix``
    of them belong to the text's prefix.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_shingles_by_hash_range(
            block, _build_shingle_sets(block, width), blocks
        )

    def build_profiles(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _build_prefix_profiles(
            block, _build_shingle_sets(block, width), frequencies, threshold
        )

    frequencies_df = (
        texts.groupBy("block")
        .applyInArrow(
            count_shingles, "range long, block long, shingles binary, counts binary"
        )
        .groupBy("range")
        .applyInArrow(
            _compute_frequency_codes, "range long, block long, rarities binary"
        )
    )
    return (
        texts.select("*")
        .groupBy("block")
        .cogroup(frequencies_df.groupBy("block"))
        .applyInArrow(
            build_profiles,
            "key struct<high:long,low:long>, n_shingles long, n_prefix long, shared array<long>",
        )
    )


def _build_shingle_sets(block: pa.Table, width: int) -> Ragged:
    parts = []
    for texts in text_arrays.iter_text_chunks(block["text"].combine_chunks()):
        words = text_arrays.split_words(pc.ascii_lower(texts), text_arrays.is_not_space)
        parts.append(text_arrays.build_shingle_sets(words.hashes(), width))
    lengths = np.concatenate([part.lengths for part in parts])
    return Ragged(
        np.concatenate([part.values for part in parts]),
        text_arrays.lengths_to_offsets(lengths),
    )


def _serialize_rows(rows: Ragged) -> pa.Array:
    return pa.array([row.tobytes() for row in rows.rows()], pa.binary())


def _deserialize_rows(column: pa.ChunkedArray) -> Ragged:
    return text_arrays.raw_bytes(column.combine_chunks())


def _count_shingles_by_hash_range(
    block: pa.Table, shingle_sets: Ragged, n_ranges: int
) -> pa.Table:
    """Return a block's distinct shingles and counts by hash range, packed into five bytes each.

    Within a range, a shingle is identified by its low 32 bits. A hash collision inflates both
    shingles' frequencies consistently for all texts, so at worst it causes an extra comparison.
    """
    shingles, counts = np.unique(shingle_sets.values, return_counts=True)
    range_ids = ((shingles >> 32) * n_ranges >> 32).astype(np.int64)
    range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    offsets = np.append(range_starts, len(shingles))
    return pa.table(
        {
            "range": range_ids[range_starts],
            "block": pa.repeat(block["block"][0], len(range_starts)),
            "shingles": _serialize_rows(Ragged(shingles.astype(np.uint32), offsets)),
            "counts": _serialize_rows(
                Ragged(np.minimum(counts, 255).astype(np.uint8), offsets)
            ),
        }
    )


def _compute_frequency_codes(asked: pa.Table) -> pa.Table:
    """Return, per block, each shingle's log-scaled document frequency as a byte (0 if unique)."""
    counts = _deserialize_rows(asked["counts"])
    hashes = pa.array(_deserialize_rows(asked["shingles"]).values.view(np.uint32))
    shingle_ids = hashes.dictionary_encode().indices.to_numpy()
    totals = np.bincount(shingle_ids, counts.values)
    frequency_codes = np.minimum(8 * np.log2(totals), 255).astype(np.uint8)[shingle_ids]
    serialized_codes = _serialize_rows(Ragged(frequency_codes, counts.offsets))
    return asked.select(["range", "block"]).append_column("rarities", serialized_codes)


def _build_prefix_profiles(
    block: pa.Table, shingle_sets: Ragged, frequencies: pa.Table, threshold: Fraction
) -> pa.Table:
    frequency_codes = _deserialize_rows(frequencies.sort_by("range")["rarities"]).values
    distinct_shingles, _ = np.unique(shingle_sets.values, return_counts=True)
    is_shared = frequency_codes > 0
    by_frequency = distinct_shingles[is_shared][
        np.argsort(frequency_codes[is_shared], kind="stable")
    ]
    ranks = (
        pc.index_in(shingle_sets.values, value_set=pa.array(by_frequency))
        .fill_null(-1)
        .to_numpy()
    )
    shared_ranks = Ragged(ranks, shingle_sets.offsets).keeping(ranks >= 0)
    min_overlap = -(
        -shingle_sets.lengths * threshold.numerator // threshold.denominator
    )
    n_prefix = np.maximum(shared_ranks.lengths - min_overlap + 1, 0)
    shared_ranks = shared_ranks.keeping(n_prefix[shared_ranks.owners] > 0)
    for row in shared_ranks.rows():
        row.sort()
    hashes = by_frequency[shared_ranks.values].view(np.int64)
    return pa.table(
        {
            "key": block["key"].cast(
                pa.struct({"high": pa.int64(), "low": pa.int64()})
            ),
            "n_shingles": shingle_sets.lengths,
            "n_prefix": n_prefix,
            "shared": pa.ListArray.from_arrays(
                shared_ranks.offsets.astype(np.int32), hashes
            ),
        }
    )


def _assign_cells(shingle_sets_df: DataFrame) -> DataFrame:
    """Return texts with overlapping prefixes, adding ``home``, ``home_cell`` and ``buckets``."""
    candidates_df = shingle_sets_df.filter("n_prefix > 0")
    n_cells = (
        candidates_df.agg(F.sum(size("shared"))).first()[0] or 0
    ) // CELL_SHINGLES + 1

    def hash_to_cell(home_col: str) -> Column:
        return pmod(xxhash64(home_col), lit(n_cells))

    prefixes_df = candidates_df.select(
        "node", explode(F.slice("shared", 1, "n_prefix")).alias("shingle")
    )
    shared_shingles_df = (
        prefixes_df.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    home_keys_df = materialize(
        prefixes_df.join(materialize(shared_shingles_df), "shingle")
        .groupBy("node")
        .agg(
            F.max(struct("holders", "shingle")).alias("home"),
            collect_list("shingle").alias("prefix"),
        )
    )
    postings_df = home_keys_df.select(
        "node", "home", explode("prefix").alias("shingle")
    )
    target_keys_df = materialize(
        postings_df.select("shingle", col("home").alias("host")).distinct()
    )
    assignments_df = (
        postings_df.join(target_keys_df, "shingle")
        .filter(col("host") >= col("home"))
        .groupBy("node", "home")
        .agg(collect_set(hash_to_cell("host")).alias("buckets"))
        .withColumn("home_cell", hash_to_cell("home"))
    )
    return materialize(
        assignments_df.join(candidates_df.drop("key", "n_prefix"), "node")
    )


def _find_similar_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> linking.Pairs:
    sizes = tile["n_shingles"].to_numpy()
    home_counts, home_shingles = (field.to_numpy() for field in tile["home"].flatten())
    # Rank by home, then size, so similar texts are adjacent and a greater home has a higher rank.
    ranks = np.argsort(np.lexsort((sizes, home_shingles, home_counts)))
    is_home_cell = pc.equal(tile["home_cell"], tile["bucket"]).to_numpy()
    bitmaps = signature_tree.build_token_bitmaps(Ragged.of(tile["shared"]))

    def build_sorted_tree(
        rows: np.ndarray,
    ) -> tuple[np.ndarray, list[signature_tree.TreeLevel]]:
        rows = rows[np.argsort(ranks[rows])]
        return rows, signature_tree.build_tree(bitmaps[rows], sizes[rows])

    left_rows, left_tree = build_sorted_tree(left)
    right_rows, right_tree = (
        (left_rows, left_tree) if left is right else build_sorted_tree(right)
    )
    for left_idx, right_idx in signature_tree.find_similar_leaves(
        left_tree, right_tree, threshold
    ):
        left_idx = left_rows[left_idx]
        right_idx = right_rows[right_idx]
        # A pair can occur in several cells. Emit it only in the higher-ranked text's home cell.
        should_emit = is_home_cell[
            np.where(ranks[left_idx] > ranks[right_idx], left_idx, right_idx)
        ]
        yield left_idx[should_emit], right_idx[should_emit]
