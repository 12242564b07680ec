import math

import numpy as np
import pytest
from corpus_rows import index_by_id, find_connected_components, table

from candlewright.llm import embedding_dedup, linking

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def collect_duplicate_groups(spark, rows, schema=EMBEDDING_SCHEMA, **options):
    groups_df = embedding_dedup.find_near_duplicate_vectors(
        table(spark, schema, rows), **options
    )
    return index_by_id(groups_df, "n_links", "component_id", "kept")


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_with_similarity(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(matrix):
    normalized = l2_normalize(matrix.astype(np.float32).astype(np.float64))
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(len(matrix), dtype=bool)
    components = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return {i: (adjacency[i].sum(), root, root == i) for i, root in components.items()}


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((800, 48)))
    matrix = np.vstack(
        [
            base,
            make_vectors_with_similarity(rng, base[:400], 0.9501),
            make_vectors_with_similarity(rng, base[400:], 0.9499),
        ]
    )
    matrix *= rng.uniform(0.01, 100, (len(matrix), 1))
    actual = collect_duplicate_groups(spark, enumerate(matrix.tolist()), leaf_size=50)
    expected = brute_force_groups(matrix)
    assert all(
        actual[vec_id][0] <= degree for vec_id, (degree, _, _) in expected.items()
    )
    assert sum(degree for degree, _, _ in actual.values()) >= 0.995 * 800


@pytest.mark.parametrize("crowded", [16, 2])
def test_tiles_dense_cluster_and_counts_each_edge_once(spark, monkeypatch, crowded):
    monkeypatch.setattr(embedding_dedup, "MAX_CHUNK_VECTORS", 80)
    monkeypatch.setattr(embedding_dedup, "CROWDED", crowded)
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((400, 32)))
    chain = [base[1:2]]
    for _ in range(8):
        chain.append(make_vectors_with_similarity(rng, chain[-1], 0.97))
    dense_cluster = make_vectors_with_similarity(
        rng, np.repeat(base[:1], 200, axis=0), 0.995
    )
    matrix = rng.permutation(
        np.vstack(
            [base, *chain, dense_cluster, dense_cluster[:3], np.tile(base[2], (50, 1))]
        )
    )
    assert collect_duplicate_groups(
        spark, enumerate(matrix.tolist()), leaf_size=64
    ) == brute_force_groups(matrix)


def test_batching_bounds_shuffle_size_and_counts_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MIN_WAVE_VECTORS", 1)
    rng = np.random.default_rng(3)
    shuffle_sizes = []
    original_compare = linking.compare_in_tiles

    def compare_spy(batch_df, *args):
        shuffle_sizes.append(batch_df.selectExpr("explode(buckets)").count())
        return original_compare(batch_df, *args)

    monkeypatch.setattr(linking, "compare_in_tiles", compare_spy)
    base = l2_normalize(rng.standard_normal((300, 32)))
    matrix = np.vstack([base, make_vectors_with_similarity(rng, base, 0.99)])
    assert collect_duplicate_groups(
        spark, enumerate(matrix.tolist()), leaf_size=64
    ) == brute_force_groups(matrix)
    assert len(shuffle_sizes) > 2 and max(shuffle_sizes) < 3 * len(matrix) < sum(
        shuffle_sizes
    )


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_embeddings),
        (20, [1e200, 0.0]),
        (20, [1e200, 0.0]),
        (21, [1e-200, 0.0]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), (None, [1.0, 0.0])]
    schema = "vec_id long, embedding array<double>, kept string, node string"
    expected = {vec_id: (0, vec_id, True) for vec_id in [*range(12), 22, 23]}
    actual = collect_duplicate_groups(spark, [(*row, "x", "y") for row in rows], schema)
    assert actual == expected | {20: (1, 20, True), 21: (1, 20, False)}
    assert collect_duplicate_groups(spark, []) == {}
