"""Validate the sample corpus reports against reference SQL, plain Python or held-out labels."""

import html
import re
from collections import defaultdict
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from comparing import assert_same_rows
from corpus_rows import index_by_id

from candlewright.llm import plain_sql, queries
from candlewright.llm.__main__ import main


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def read_dataset(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "near_duplicate_embeddings"]
)
def test_near_duplicate_groups_match_sql(spark, sample, name):
    with duckdb.connect(config={"threads": 2}) as connection:
        for view in ("documents", "embeddings"):
            connection.read_parquet(f"{sample}/{view}.parquet").create_view(view)
        expected = connection.sql(plain_sql.statement(name)).to_arrow_table()
    actual = getattr(queries, name)(spark, sample).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_toxicity_recall_and_false_positive_rate_on_holdout(spark, data_root):
    data_dir = data_root / "sf0.1"
    results_by_id = index_by_id(
        queries.toxicity_scores(spark, data_dir),
        "held_out",
        "predicted",
        "nearest_example",
    )
    for doc_id, (held_out, _, example_id) in results_by_id.items():
        assert held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert example_id is None or not results_by_id[example_id][0]
    predictions = defaultdict(list)
    for label in read_dataset(data_dir, "labels"):
        held_out, predicted, _ = results_by_id[label["doc_id"]]
        if held_out:
            predictions[label["toxic"]].append(predicted)
    assert sum(predictions[1]) >= 0.9 * len(predictions[1])
    assert sum(predictions[0]) <= 0.01 * len(predictions[0])


def test_source_mix_meets_budget_and_per_source_targets(spark, sample):
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_dataset(sample, "documents")
    }
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample).collect():
        assert row.size == word_counts[row.doc_id] and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        by_source[row.source].append(row)
    targets = [rows[0].target for rows in by_source.values()]
    assert sum(targets) == pytest.approx(1.5 * sum(word_counts.values()))
    for rows, target in zip(by_source.values(), targets):
        assert target <= 2 * rows[0].source_size == 2 * sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_extracts_article_text_from_sample_pages(spark, sample):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_dataset(sample, "pages")
    }
    assert index_by_id(queries.page_texts(spark, sample), "text") == expected


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("document_fingerprints", "documents"),
        ("deduplicated_lines", "documents"),
        ("secret_findings", "documents"),
        ("url_verdicts", "pages"),
    ],
)
def test_cli_writes_one_row_per_input_row(spark, sample, tmp_path, name, source):
    main([name, "--data", sample, "--save-to", f"{tmp_path}/saved.parquet"])
    assert len(read_dataset(tmp_path, "saved")) == len(read_dataset(sample, source))
