import random

import pytest
from corpus_rows import index_by_id, random_text, uses_python_udf, table, make_texts_df
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from candlewright.llm import fingerprints
from candlewright.llm.fingerprints import Sketcher, with_sketch


def get_shingles(text):
    words = text.lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def test_sketch_contains_all_hashes_below_threshold(spark):
    rng = random.Random(1)
    texts = [random_text(rng, size) for size in (1, 4, 5, 6, 300, 30_000)] + [
        "a b c d e " * 9
    ]
    documents = make_texts_df(spark, texts)
    all_hashes = index_by_id(with_sketch(documents, Sketcher(fraction=1)), "sketch")
    sampled = index_by_id(with_sketch(documents), "sketch")
    for doc_id, text in enumerate(texts):
        assert len(all_hashes[doc_id]) == len(get_shingles(text))
        assert sampled[doc_id] == (
            [h for h in all_hashes[doc_id] if h < 2**60] or all_hashes[doc_id][:1]
        )
    assert not uses_python_udf(with_sketch(documents))


def test_estimates_containment_and_jaccard_for_passages_and_merged_sketches(spark):
    rng, sketcher = random.Random(2), Sketcher()
    passage = random_text(rng, 400)
    rest = random_text(rng, 20_000)
    row = (passage, rest, f"{rest} {passage}", f"{passage} {random_text(rng, 400)}")
    df = table(spark, "passage string, rest string, book string, half string", [row])
    sketches = df.select(*(sketcher.sketch(name).alias(name) for name in df.columns))
    actual = sketches.select(
        sketcher.containment("passage", "book"),
        sketcher.containment("passage", "rest"),
        sketcher.containment("half", "book"),
        fingerprints.estimate_jaccard("passage", "book"),
        sketcher.containment(sketcher.merge("passage", "rest"), "book"),
        fingerprints.estimate_jaccard(sketcher.merge("passage", "rest"), "book"),
        fingerprints.sketch_from_hex(fingerprints.sketch_to_hex("book")) == col("book"),
    ).first()
    approx = pytest.approx
    assert actual == (
        1,
        0,
        approx(0.5, abs=0.15),
        approx(0.02, abs=0.01),
        1,
        approx(1, 0.01),
        True,
    )


def test_estimates_containment_in_collection(spark):
    rng, sketcher = random.Random(3), Sketcher()
    text_a = random_text(rng, 500)
    text_b = random_text(rng, 500)
    collection = sketcher.merge_all(
        make_texts_df(spark, [text_a, text_a, text_b, None])
    )
    query_df = make_texts_df(spark, [text_b, random_text(rng, 500), None])
    assert index_by_id(sketcher.contained_in(query_df, collection), "containment") == {
        0: 1,
        1: 0,
        2: None,
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, 1),
        (1, "", 1),
        (2, " \n", 1),
        (3, "A  b", 1),
        (3, "a\tB", 1),
        (4, "b a", 1),
    ]
    documents = table(spark, "doc_id long, text string, sketch int", rows)
    sketched_df = with_sketch(documents)
    sketches = [row.sketch for row in sketched_df.collect()]
    assert sketches[:3] == [[], [], []] and sketches[3] == sketches[4] != sketches[5]
    assert (
        sketched_df.select(
            F.min(fingerprints.estimate_jaccard("sketch", "sketch"))
        ).first()[0]
        == 1
    )
    assert with_sketch(make_texts_df(spark, [])).count() == 0
