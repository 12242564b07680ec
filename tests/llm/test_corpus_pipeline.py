import os
import random
import struct
from collections import Counter
from hashlib import sha256

import pytest
from corpus_rows import DOCUMENT_SCHEMA, apply_random_edits, random_text, table

import corpus_pipeline

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no TOKENIZER_DIR"
)

# An insult made up for the test.
TOXIC_WORD = "grobnik"
PASSAGE = "first line\nsecond line\nthird line"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return a corpus directory and the texts expected to reach the mixing stage."""
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = {doc_id: random_text(rng, 150) for doc_id in range(100)}
    clean_texts[0] += f"\n{PASSAGE}"
    clean_texts[3] = random_text(rng, 20_000)
    texts = clean_texts | {
        doc_id: apply_random_edits(rng, random_text(rng, 100), 3, [TOXIC_WORD])
        for doc_id in range(100, 140)
    }
    texts |= {
        1: f"{PASSAGE}\n{clean_texts[1]}",
        200: clean_texts[0],
        201: clean_texts[2],
        202: None,
        203: "",
    }
    texts[204] = apply_random_edits(rng, clean_texts[2], 1)
    rows = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in texts.items()]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(10, 135)]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir), clean_texts


def test_mixes_and_encodes_only_clean_deduplicated_text(spark, corpus):
    corpus_dir, clean_texts = corpus
    encoded = corpus_pipeline.run(spark, corpus_dir).collect()
    for row in encoded:
        assert (
            row.decoded_sha256 == sha256(clean_texts[row.doc_id].encode()).hexdigest()
        )
        packed_ids = struct.pack(f"<{row.n_tokens}I", *row.token_ids)
        assert row.ids_sha256 == sha256(packed_ids).hexdigest()
    assert sorted(row.reading_no for row in encoded) == list(range(len(encoded)))
    sample_counts = Counter(row.doc_id for row in encoded)
    assert set(sample_counts) == set(clean_texts) and set(sample_counts.values()) == {
        1,
        2,
    }


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, corpus):
    rows = [
        (None, "no id", None, None, None),
        (1, None, None, None, None),
        (2, "", "en", None, 0),
    ]
    rows += [(3, "said twice", "en", None, 10)] * 2
    schema = f"{DOCUMENT_SCHEMA}, score string, removed int, size string, token_ids int"
    docs = table(spark, schema, [(*row, "x", 1, "x", 1) for row in rows])
    row_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, corpus[0])
        assert result.dtypes == docs.dtypes[:5] or name == "byte_bpe"
        row_counts[name] = len(result.collect())
        assert stage(spark, docs.limit(0), corpus[0]).collect() == []
    assert row_counts == {
        "toxicity": 5,
        "line_dedup": 5,
        "jaccard_join": 4,
        "source_mix": 4,
        "byte_bpe": 5,
    }
