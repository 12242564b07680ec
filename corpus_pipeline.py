"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the
last return the ``documents`` schema and drop extra columns. Each result is materialized as Parquet
in the shared workspace, so losing an executor recomputes at most part of one stage. Every stage
returns an empty table for empty input, and texts are never truncated. Rows with a null id are
processed normally, except that they are never matched as near duplicates. Duplicate rows pass
through the first two stages together and are deduplicated in the third.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from candlewright.llm import jaccard_join, line_dedup, mixing, queries, toxicity
from candlewright.llm.corpus import DOCUMENT_SCHEMA, Corpus
from candlewright.llm.expressions import word_count
from candlewright.sources.workspace import materialize_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Null texts are kept."""
    return toxicity.drop_toxic(
        docs.select(*DOCUMENT_SCHEMA), queries.train_toxicity_model(spark, sf_dir)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, update ``n_chars``, and drop documents that this leaves blank."""
    has_removals = col("n_removed") > 0
    return (
        line_dedup.remove_repeated_lines(docs.select(*DOCUMENT_SCHEMA))
        .filter(~has_removals | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(has_removals, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_SCHEMA)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Texts without words are always kept."""
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_SCHEMA))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sample in training order. Each document is sampled zero to two times.

    Texts without words are never sampled. A null source is treated as its own source.
    """
    curriculum_df = queries.build_curriculum(
        docs.select(*DOCUMENT_SCHEMA), word_count("text")
    )
    return mixing.explode_in_training_order(curriculum_df).select(*DOCUMENT_SCHEMA)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's sample index and token ids, with checksums to verify the round trip."""
    return queries.tokenize_documents(
        mixing.with_sample_index(docs.select("doc_id", "text"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the materialized tokens."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
