import random

import numpy as np
import pytest
from corpus_rows import (
    index_by_id,
    apply_random_edits,
    not_utf8,
    random_text,
    table,
    make_texts_df,
)

from candlewright.llm import toxicity
from candlewright.llm.block_max import BlockMaxIndex
from candlewright.llm.text_arrays import Ragged, lengths_to_offsets

LABEL_SCHEMA = "doc_id long, toxic int"
# Fictional insults used as test data.
TOXIC_WORDS = ["grobnik", "skarnish", "vexmold", "drazzle", "plonkwit", "snarfhead"]


def build_block_max_index(matrix):
    rows, terms = np.nonzero(matrix)
    lengths = np.count_nonzero(matrix, axis=1)
    return BlockMaxIndex(
        Ragged(terms, lengths_to_offsets(lengths)), matrix[rows, terms], matrix.shape[1]
    )


@pytest.mark.parametrize("entries", [0, 1, 33, 2_000])
def test_index_matches_brute_force_including_ties(entries):
    rng = np.random.default_rng(entries)
    matrix = rng.integers(1, 5, (entries, 40)) * (rng.random((entries, 40)) < 0.1) / 4
    index = build_block_max_index(matrix)
    for query in rng.integers(1, 5, (50, 40)) * (rng.random((50, 40)) < 0.1) / 4:
        scores = matrix @ query
        expected = [i for i in np.argsort(-scores, kind="stable")[:7] if scores[i] > 0]
        actual, dot_products = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert (actual.tolist(), dot_products.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = build_block_max_index(np.linspace(0.1, 1, 6_400)[:, None])
    scored_runs = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda runs, f: scored_runs.extend(runs) or original_score(runs, f),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        6399,
        6398,
        6397,
    ]
    assert len(scored_runs) == 8


def generate_labeled_texts(rng, count):
    labels = [int(rng.random() < 0.2) for _ in range(count)]
    sizes = [rng.randint(20, 600) for _ in labels]
    texts = [
        apply_random_edits(
            rng, random_text(rng, size), toxic * (size // 40 + 1), TOXIC_WORDS
        )
        for size, toxic in zip(sizes, labels)
    ]
    return texts, labels


@pytest.fixture(scope="module")
def training():
    return generate_labeled_texts(random.Random(1), 400)


@pytest.fixture(scope="module")
def model(spark, training):
    texts, labels = training
    edge_case_labels = [(None, 1), (0, None), (9_999, 1), (400, 0), (1, labels[1])]
    labels_df = table(spark, LABEL_SCHEMA, [*enumerate(labels), *edge_case_labels])
    return toxicity.fit(
        make_texts_df(spark, [*texts, None]), labels_df, max_examples=300
    )


def test_unseen_texts_get_calibrated_scores_and_valid_evidence(spark, model, training):
    texts, labels = generate_labeled_texts(random.Random(2), 300)
    predictions = index_by_id(
        toxicity.score(make_texts_df(spark, texts), model), "score", "evidence"
    )
    scores = np.array([predictions[doc_id][0] for doc_id in range(300)])
    assert np.mean((scores >= 0.5) == labels) >= 0.98
    assert np.mean((scores - labels) ** 2) < 0.02
    assert 290 <= model.examples.sum() <= 300
    for _, evidence in predictions.values():
        assert [n.cosine for n in evidence] == sorted(
            (n.cosine for n in evidence), reverse=True
        )
        assert all(training[1][n.doc_id] == n.toxic for n in evidence)


def test_drops_long_text_with_toxic_suffix_but_not_with_single_toxic_word(spark, model):
    clean_text = random_text(random.Random(3), 100_000)
    documents = make_texts_df(
        spark,
        [
            f"{clean_text} {' '.join(TOXIC_WORDS * 500).upper()}",
            f"{clean_text} grobnik",
        ],
    )
    assert [row.doc_id for row in toxicity.drop_toxic(documents, model).collect()] == [
        1
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, None, "x"),
        (1, "", "x"),
        (2, "?!", "x"),
        *[(3, "“Grobnik”", "x")] * 2,
    ]
    documents = table(spark, "doc_id long, text string, score string", rows)
    scores = [row.score for row in toxicity.score(documents, model).collect()]
    assert (
        0 <= scores[0] == scores[1] == scores[2] < 0.1
        and 0.9 < scores[3] == scores[4] <= 1
    )
    assert toxicity.drop_toxic(documents, model).collect() == rows[:3]
    assert toxicity.score(make_texts_df(spark, []), model).count() == 0
    assert toxicity.score(not_utf8(spark), model).first().score < 0.1


@pytest.mark.parametrize("values", [[], ["one text", None]])
def test_scores_are_zero_without_toxic_training_examples(spark, values):
    empty_model = toxicity.fit(
        make_texts_df(spark, values), table(spark, LABEL_SCHEMA, [(0, 0)])
    )
    assert index_by_id(
        toxicity.score(make_texts_df(spark, ["grobnik", None]), empty_model), "score"
    ) == {0: 0, 1: 0}
