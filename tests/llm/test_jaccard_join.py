import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from comparing import get_physical_plan
from corpus_rows import (
    index_by_id,
    apply_random_edits,
    random_text,
    find_connected_components,
    table,
    make_texts_df,
)
from pyspark.sql.functions import explode

from candlewright.llm import jaccard_join, linking, signature_tree
from candlewright.llm.components import connected_components
from candlewright.llm.text_arrays import Ragged, lengths_to_offsets


def brute_force_groups(texts, percent=80, width=5):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n_shingles = max(len(words) - width + 1, min(len(words), 1))
        shingle_sets.append({tuple(words[i : i + width]) for i in range(n_shingles)})
    links = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    components = find_connected_components(range(len(shingle_sets)), links)
    degrees = Counter(node for link in links for node in link)
    return {
        i: (len(shingles), components[i], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    }


def collect_duplicate_groups(documents, *args):
    groups_df = jaccard_join.find_near_duplicate_groups(documents, *args)
    return index_by_id(groups_df, "n_shingles", "component_id", "n_links")


def make_edge_case_corpus():
    rng = random.Random(1)
    passage = random_text(rng, 120)
    base_text = random_text(rng, 150)
    long_text = random_text(rng, 40_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "two one",
        "É",
        "é",
        "a\x00",
        "a",
    ]
    texts += [
        "x" * 5_000,
        "x" * 5_000 + "y",
        "a b",
        "a b",
        long_text,
        apply_random_edits(rng, long_text, 200),
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g h i j k",
        "z " * 9,
        "z " * 5,
    ]
    texts += [base_text] * 30 + [
        apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)
    ]
    texts += [f"{passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(60)]
    chain_text = random_text(rng, 100)
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(20)]
    for text in (random_text(rng, rng.randint(3, 200)) for _ in range(60)):
        texts += [text, apply_random_edits(rng, text, rng.randint(0, 5))]
    rng.shuffle(texts)
    return texts


def test_links_and_groups_match_brute_force(spark):
    texts = make_edge_case_corpus()
    assert collect_duplicate_groups(make_texts_df(spark, texts)) == brute_force_groups(
        texts
    )


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (50, 1)])
def test_small_block_cell_and_tile_sizes_do_not_change_results(
    spark, monkeypatch, percent, width
):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 5_000)
    monkeypatch.setattr(jaccard_join, "MAX_CHUNK_TEXTS", 25)
    monkeypatch.setattr(jaccard_join, "HOT_KEYS", 1)
    rng = random.Random(2)
    overlapping_texts = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 9))) for _ in range(80)
    ]
    texts = make_edge_case_corpus() + overlapping_texts
    assert collect_duplicate_groups(
        make_texts_df(spark, texts), percent / 100, width
    ) == brute_force_groups(texts, percent, width)


def test_skips_tiles_within_connected_cluster_when_not_counting_links(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "MAX_CHUNK_TEXTS", 20)
    rng = random.Random(4)
    tile_row_counts = []
    original_reports = linking._reports

    def spy_reports(chunked_df, other_chunks, compare):
        tile_row_counts.append(chunked_df.select(explode(other_chunks)).count())
        return original_reports(chunked_df, other_chunks, compare)

    monkeypatch.setattr(linking, "_reports", spy_reports)
    base_text = random_text(rng, 150)
    texts = [apply_random_edits(rng, base_text, 1) for _ in range(600)]
    # Each of these texts is a near-duplicate of at most one cluster member.
    texts += [apply_random_edits(rng, text, 3) for text in texts[:15]]
    groups_df = jaccard_join.find_near_duplicate_groups(
        make_texts_df(spark, texts), count_links=False
    )
    assert index_by_id(groups_df, "component_id") == {
        i: row[1] for i, row in brute_force_groups(texts).items()
    }
    assert len(tile_row_counts) == 2 and sum(tile_row_counts) < 6 * len(texts)


def test_texts_are_shuffled_only_once(spark, tmp_path, monkeypatch):
    original_profiles = jaccard_join._profiles
    plans = []

    def spy_profiles(*args):
        (result := original_profiles(*args)).collect()
        plans.append(get_physical_plan(result))
        return result

    monkeypatch.setattr(jaccard_join, "_profiles", spy_profiles)
    make_texts_df(spark, ["a b", "a b", "c"]).write.parquet(
        path := f"{tmp_path}/documents"
    )
    jaccard_join.find_near_duplicate_groups(spark.read.parquet(path))
    assert re.search(r"ReusedExchange.*\nOutput.*text", plans[0])


def test_handles_edge_case_rows(spark):
    rows = [
        (5, "a b", 1),
        (5, "a b", 1),
        (7, "A b", 2),
        (None, "a b", 3),
        (8, None, 4),
        (9, "", 5),
    ]
    documents = table(spark, "doc_id long, text string, component_id int", rows)
    assert collect_duplicate_groups(documents) == {
        5: (1, 5, 1),
        7: (1, 5, 1),
        8: (0, 8, 0),
        9: (0, 9, 0),
    }
    deduplicated_df = jaccard_join.drop_near_duplicates(documents).orderBy(
        "component_id"
    )
    assert deduplicated_df.collect() == [rows[0], *rows[3:]]
    assert collect_duplicate_groups(make_texts_df(spark, [])) == {}


def test_traversal_prunes_dissimilar_subtrees(monkeypatch):
    token_sets = [np.arange(20) + 100 * (leaf // 2) for leaf in range(512)]
    bitmaps = signature_tree.build_token_bitmaps(
        Ragged(np.concatenate(token_sets), lengths_to_offsets([20] * 512))
    )
    tree = signature_tree.build_tree(bitmaps, np.full(512, 20))
    visited_nodes = []
    original_may_reach = signature_tree._may_reach
    monkeypatch.setattr(
        signature_tree,
        "_may_reach",
        lambda *args: visited_nodes.extend(args[2]) or original_may_reach(*args),
    )
    batches = signature_tree.find_similar_leaves(tree, tree, Fraction(4, 5))
    pairs = sorted(pair for batch in batches for pair in zip(*batch))
    assert pairs == [(leaf, leaf + 1) for leaf in range(0, 512, 2)]
    assert len(visited_nodes) < 4 * 512


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = random.Random(3).sample(range(1_000, 6_000), 5_000)
    links = [
        *zip(chain, chain[1:]),
        *((500, spoke) for spoke in range(400, 600) if spoke != 500),
    ]
    edges = table(
        spark,
        "a long, b long",
        [*links, *links[:5], (700, 700), (None, 3), (701, None)],
    )
    expected = find_connected_components(
        {node for link in links for node in link}, links
    )
    actual = index_by_id(connected_components(edges), "component")
    assert actual == {node: root for node, root in expected.items() if node != root}
