"""Results must not change when an executor is lost along with its shuffle files and cached blocks."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from corpus_rows import DOCUMENT_SCHEMA, apply_random_edits, random_text, table

import corpus_pipeline
from candlewright.llm import queries
from candlewright.sources import workspace

# A fictional insult used as test data.
TOXIC_WORD = "grobnik"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        apply_random_edits(rng, random_text(rng, 100), 3 * (i < 20), [TOXIC_WORD])
        for i in range(60)
    ]
    texts += [
        f"{apply_random_edits(rng, text, 1)}\none\ntwo\nthree" for text in texts[40:]
    ]
    vectors = np.random.default_rng(1).standard_normal((40, 3)).tolist()
    page_template = '<link rel="canonical" href="http://site.com/de/{}"><p>{}</p>'
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)],
        ),
        "labels": ("doc_id long, toxic int", [(i, int(i < 20)) for i in range(60)]),
        "embeddings": ("vec_id long, embedding array<float>", enumerate(vectors)),
        "pages": (
            "page_id long, url string, html string",
            [
                (i, f"http://site.test/{i}", page_template.format(i % 3, texts[i]))
                for i in range(9)
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        table(spark, schema, rows).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def simulate_executor_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(
            corpus_pipeline.run,
            marks=pytest.mark.skipif(
                "TOKENIZER_DIR" not in os.environ, reason="no TOKENIZER_DIR"
            ),
        ),
        queries.url_verdicts,
        queries.page_texts,
        queries.near_duplicate_embeddings,
    ],
)
def test_executor_loss_between_steps_does_not_change_results(
    spark, folder, monkeypatch, job
):
    expected = Counter(map(str, job(spark, folder).collect()))
    executor_losses = []
    original_shared_folder = workspace.shared_folder

    def shared_folder_with_executor_loss(session):
        executor_losses.append(simulate_executor_loss(session))
        return original_shared_folder(session)

    monkeypatch.setattr(workspace, "shared_folder", shared_folder_with_executor_loss)
    result = job(spark, folder)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert Counter(map(str, result.collect())) == expected
    assert executor_losses and expected
