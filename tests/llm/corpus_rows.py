"""Helpers for building small test corpora. All words, hosts and keys are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta vé wö xi zu".split()
VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES[:5]]


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_texts_df(spark: SparkSession, texts) -> DataFrame:
    return table(spark, TEXT_SCHEMA, enumerate(texts))


def not_utf8(spark: SparkSession, column: str = "text") -> DataFrame:
    """Create a single-row DataFrame whose string is "a" followed by an invalid UTF-8 byte."""
    return spark.range(1).selectExpr(
        f"cast(x'61ff' as string) as {column}", "'x://a.test' as url"
    )


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, replacements=VOCABULARY
) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), min(n_edits, len(words))):
        words[index] = rng.choice(replacements)
    return " ".join(words)


def index_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
