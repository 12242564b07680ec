"""Signature trees for an exact Jaccard similarity join within a single task.

A leaf stores one set's token bitmap and size. An internal node stores the OR of its children's
bitmaps and the range of their sizes. Two nodes' bitmaps give an upper bound on the overlap of any
two sets below them, so a dual-tree traversal can prune whole subtrees. Each token has its own
bit, which makes the bound exact at the leaves.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from candlewright.llm.linking import Pairs
from candlewright.llm.text_arrays import Ragged

FAN_OUT = 4

_WORDS_PER_STEP = 2**18


class TreeLevel(NamedTuple):
    """The nodes at one level of a tree. The children of node i start at ``i * FAN_OUT``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def build_token_bitmaps(sets: Ragged) -> np.ndarray:
    """Build one row of 64-bit words per set. Tokens that occur in only one set need no bit."""
    _, tokens, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    shared_mask = is_shared[tokens]
    bits = (np.cumsum(is_shared) - 1)[tokens[shared_mask]]
    width = is_shared.sum() // 64 + 1
    bitmaps = np.zeros(len(sets.lengths) * width, np.uint64)
    np.add.at(
        bitmaps,
        sets.owners[shared_mask] * width + bits // 64,
        1 << (bits % 64).astype(np.uint64),
    )
    return bitmaps.reshape(-1, width)


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray) -> list[TreeLevel]:
    """Build the levels from leaves to root. Similar sets should be adjacent in the input."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    while len((child_level := levels[-1]).bitmaps) > 1:
        group_starts = np.arange(0, len(child_level.bitmaps), FAN_OUT)
        levels.append(
            TreeLevel(
                np.bitwise_or.reduceat(child_level.bitmaps, group_starts),
                np.minimum.reduceat(child_level.smallest, group_starts),
                np.maximum.reduceat(child_level.largest, group_starts),
            )
        )
    return levels


def find_similar_leaves(
    left: list[TreeLevel], right: list[TreeLevel], threshold: Fraction
) -> Pairs:
    """Yield leaf pairs with a Jaccard similarity of at least ``threshold``, in bounded batches.

    A self-join yields each pair of distinct leaves once.
    """
    batch_size = max(1, _WORDS_PER_STEP // left[0].bitmaps.shape[1])
    root = np.zeros(1, np.int64)
    stack = [(len(left) - 1, len(right) - 1, root, root)]
    while stack:
        left_height, right_height, left_nodes, right_nodes = stack.pop()
        is_candidate = _may_reach(
            left[left_height], right[right_height], left_nodes, right_nodes, threshold
        )
        left_nodes = left_nodes[is_candidate]
        right_nodes = right_nodes[is_candidate]
        if left_height == right_height == 0:
            is_distinct = (left_nodes != right_nodes) | (left is not right)
            yield left_nodes[is_distinct], right_nodes[is_distinct]
            continue
        if left_height:
            left_height -= 1
            left_nodes, right_nodes = _expand_child_pairs(
                left[left_height], left_nodes, right_nodes
            )
        if right_height:
            right_height -= 1
            right_nodes, left_nodes = _expand_child_pairs(
                right[right_height], right_nodes, left_nodes
            )
        if left is right:
            left_nodes, right_nodes = (
                left_nodes[left_nodes <= right_nodes],
                right_nodes[left_nodes <= right_nodes],
            )
        for i in range(0, len(left_nodes), batch_size):
            stack.append(
                (
                    left_height,
                    right_height,
                    left_nodes[i : i + batch_size],
                    right_nodes[i : i + batch_size],
                )
            )


def _may_reach(
    left: TreeLevel,
    right: TreeLevel,
    ones: np.ndarray,
    others: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    shared_bits = np.bitwise_count(left.bitmaps[ones] & right.bitmaps[others]).sum(
        1, dtype=np.int64
    )
    max_overlap = np.minimum(
        shared_bits, np.minimum(left.largest[ones], right.largest[others])
    )
    size_sum = np.maximum(left.smallest[ones], max_overlap) + np.maximum(
        right.smallest[others], max_overlap
    )
    return (
        max_overlap * threshold.denominator
        >= (size_sum - max_overlap) * threshold.numerator
    )


def _expand_child_pairs(
    child_level: TreeLevel, nodes: np.ndarray, paired_nodes: np.ndarray
) -> tuple[np.ndarray, ...]:
    children = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    in_bounds = children < len(child_level.bitmaps)
    return children[in_bounds], np.repeat(paired_nodes, FAN_OUT)[in_bounds]
