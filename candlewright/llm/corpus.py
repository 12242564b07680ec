"""Schemas and readers for the datasets in a corpus folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from candlewright.schemas import Schema
from candlewright.sources.datasets import read_parquet_with_schema

DOCUMENT_SCHEMA: Schema = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABEL_SCHEMA: Schema = {"doc_id": "bigint", "toxic": "int"}
PAGE_SCHEMA: Schema = {"page_id": "bigint", "url": "string", "html": "string"}
EMBEDDING_SCHEMA: Schema = {"vec_id": "bigint", "embedding": "array<float>"}


class Corpus:
    """Typed access to a corpus folder. Only the columns declared in each schema are read."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def _read(self, name: str, schema: Schema) -> DataFrame:
        return read_parquet_with_schema(
            self._spark, f"{self._folder}/{name}.parquet", schema
        )

    @property
    def documents(self) -> DataFrame:
        """Plain-text documents with their language and source."""
        return self._read("documents", DOCUMENT_SCHEMA)

    @property
    def labels(self) -> DataFrame:
        """Toxicity labels (1 = toxic, 0 = non-toxic) for the annotated documents."""
        return self._read("labels", LABEL_SCHEMA)

    @property
    def pages(self) -> DataFrame:
        """Crawled web pages."""
        return self._read("pages", PAGE_SCHEMA)

    @property
    def embeddings(self) -> DataFrame:
        """Dense embedding vectors."""
        return self._read("embeddings", EMBEDDING_SCHEMA)
