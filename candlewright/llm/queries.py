"""The corpus reports. Each applies one operator, with production settings, to a whole dataset."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    get,
    length,
    sha2,
    transform,
)

from candlewright.llm import (
    bpe,
    embedding_dedup,
    fingerprints,
    html_extraction,
    jaccard_join,
    line_dedup,
    mixing,
    secret_scan,
    toxicity,
    url_filter,
)
from candlewright.llm.corpus import Corpus
from candlewright.llm.execution import materialize
from candlewright.llm.expressions import word_count

# Weights at the start and end of training, averaging 3, 1 and 2. The highest-weighted sources
# dominate early, then the mix shifts toward the others.
SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (1.5, 2.5))
TOKEN_BUDGET = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sketch as a hex string for storage and later comparison."""
    sketched = fingerprints.with_sketch(Corpus(spark, folder).documents)
    return sketched.select(
        "doc_id", fingerprints.sketch_to_hex("sketch").alias("fingerprint")
    )


def build_curriculum(documents: DataFrame, size: Column) -> DataFrame:
    """Assign training positions to documents using the production schedules and budget."""
    schedules = mixing.assign_schedules_round_robin(documents, SCHEDULES)
    return mixing.assign_positions(documents, size, schedules, TOKEN_BUDGET, MAX_EPOCHS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document, ordered by first training position."""
    documents = Corpus(spark, folder).documents
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    return (
        build_curriculum(sizes, col("size"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * F.size("positions")).alias("taken"),
            "source",
            array_min("positions").alias("first_position"),
            array_max("positions").alias("last_position"),
        )
        .orderBy(asc_nulls_last("first_position"), "doc_id")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate three-line passages and return each text with its removed line ranges."""
    documents = Corpus(spark, folder).documents.select("doc_id", "text")
    removed_ranges = transform(
        "removed", lambda span: concat_ws("-", span["first"], span["last"])
    )
    return line_dedup.remove_repeated_lines(documents).select(
        "doc_id",
        "text",
        col("n_removed").cast("long"),
        array_join(removed_ranges, ",").alias("removed"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed, based on the URL rules and the page's URL aliases."""
    pages = Corpus(spark, folder).pages
    rules = url_filter.create_rule_table(spark, URL_RULES)
    aliases = url_filter.extract_declared_aliases(pages).union(
        url_filter.infer_aliases(pages)
    )
    return url_filter.apply_url_rules(
        pages.select("page_id", "url"), rules, aliases
    ).drop("url")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of matches, and all spans."""
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    return secret_scan.find_secrets(Corpus(spark, folder).documents).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(secret_scan.format_spans(filter_by_kind(*kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans("secrets").alias("spans"),
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 20% holdout set."""
    corpus = Corpus(spark, folder)
    return toxicity.fit(corpus.documents, corpus.labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled example."""
    scored = toxicity.score(
        Corpus(spark, folder).documents, train_toxicity_model(spark, folder)
    )
    nearest = get("evidence", 0)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and links (Jaccard 0.8, five-word shingles)."""
    return jaccard_join.find_near_duplicate_groups(Corpus(spark, folder).documents)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate group, links and keep flag (cosine similarity 0.95)."""
    return embedding_dedup.find_near_duplicate_vectors(Corpus(spark, folder).embeddings)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = Corpus(spark, folder).pages
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.infer_wrappers(pages)
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count, and digests of the ids and decoded text.

    The vocabulary directory defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return bpe.round_trip(documents, bpe.Tokenizer.from_file(vocabulary_path)).select(
        *documents.drop("text").columns,
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests to verify the ids and their round trip."""
    documents = Corpus(spark, folder).documents.select("doc_id", "text")
    return tokenize_documents(documents, tokenizer_dir).drop("token_ids")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


REPORTS = (
    document_fingerprints,
    source_mix,
    toxicity_scores,
    near_duplicate_documents,
    deduplicated_lines,
    url_verdicts,
    token_digests,
    page_texts,
    secret_findings,
    near_duplicate_embeddings,
)
