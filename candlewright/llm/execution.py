"""Execution helpers for corpus jobs: checkpointing and Arrow batch size limits."""

from pyspark.sql import DataFrame, SparkSession

from candlewright.session import apply_default_settings, using_defaults
from candlewright.sources.shipping import ship_library
from candlewright.sources.workspace import checkpoint_dataframe

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder and clean up its upstream shuffle files.

    Materializing an aggregate before joining to it also lets Spark split skewed join partitions,
    which it does only when both sides come directly from a shuffle.
    """
    with using_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint_dataframe(df.select("*"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepare_python_workers(spark: SparkSession) -> None:
    """Ship the library to executors and set an Arrow batch byte limit unless already configured.

    The default limit of 10,000 rows is a poor bound on memory when rows are entire documents.
    """
    ship_library(spark)
    apply_default_settings(spark, _ARROW_BATCH_CONF)
