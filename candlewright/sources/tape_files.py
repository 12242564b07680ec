"""Read and write the trade tape as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

from candlewright import schemas
from candlewright.functions import clock, csv_fields
from candlewright.operators import ordering
from candlewright.sources.files import Folder, resolve_stream_path
from candlewright.sources.workspace import checkpoint_dataframe

# Spark pads part file numbers to five digits, so names no longer sort correctly above this limit.
MAX_TAPE_FILES = 100_000

_EXPORTED_TRADE_SCHEMA = {**schemas.TRADE, "trade_time": "string"}


class TapeSource:
    """Reads delivered tape files as numbered lines, so that bad records can be traced.

    The path is a CSV file, a folder of CSV files, or a ``.parquet`` dataset that already has
    ``file_name``, ``line_no`` and ``line_text``. For a folder, ``file_name`` is the relative path.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_numbered = self.path.endswith(".parquet")
        source = Folder(spark, self.path)
        if not source.exists():
            raise FileNotFoundError(f"tape source not found: {path}")
        self._depth = source.absolute_path.count("/") - source.is_file()

    def read(self) -> DataFrame:
        """Read all lines as a batch DataFrame."""
        raw_df = self._load(self.spark.read, self.path)
        return raw_df if self._is_numbered else self.lines(checkpoint_dataframe(raw_df))

    def stream(self) -> DataFrame:
        """Stream new files as they arrive. Pass each micro-batch to :meth:`lines`.

        There is no per-trigger file limit: Spark would pick files by modification time, which
        may differ from tape order.
        """
        return self._load(
            self.spark.readStream, resolve_stream_path(self.spark, self.path)
        )

    def lines(self, batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch from :meth:`stream` to numbered lines."""
        if self._is_numbered:
            return batch_df
        splits = batch_df.withColumnRenamed("file_block_start", ordering.SLICE_COLUMN)
        return ordering.with_row_number(splits, "line_no", "file_name").select(
            *schemas.TAPE_LINE
        )

    def _load(self, reader, path: str) -> DataFrame:
        if self._is_numbered:
            return reader.schema(schemas.to_ddl(schemas.TAPE_LINE)).parquet(path)
        prefix_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{{self._depth}}}/"
        encoded_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
        return reader.text(path, recursiveFileLookup=True).select(
            url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("file_name"),
            "_metadata.file_block_start",
            col("value").alias("line_text"),
        )


def format_as_tape(trades: DataFrame) -> DataFrame:
    """Sort trades by time and contract number, and format their fields for a tape file."""
    sort_cols = [asc_nulls_last("trade_time"), "contract_no"]
    return ordering.sort_into_balanced_partitions(
        trades.select(*schemas.TRADE), *sort_cols
    ).withColumns(
        {
            "rate": csv_fields.format_money(col("rate")),
            "amount": csv_fields.format_money(col("amount")),
            "trade_time": clock.format_trade_time("trade_time"),
        }
    )


def write_tape(tape: DataFrame, path: str) -> None:
    """Write the output of :func:`format_as_tape` as CSV files with a header.

    Reading the files in name order preserves the row order.
    """
    if int(tape.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_TAPE_FILES:
        raise ValueError(f"export with at most {MAX_TAPE_FILES} shuffle partitions")
    tape.write.options(**csv_fields.CSV_OPTIONS).csv(path, header=True)


def read_tape(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files written by :func:`write_tape`.

    ``trade_time`` remains a string, and a field that does not match the schema raises an error.
    """
    return (
        spark.read.schema(schemas.to_ddl(_EXPORTED_TRADE_SCHEMA))
        .options(**csv_fields.CSV_OPTIONS)
        .csv(path, header=True, multiLine=True, mode="FAILFAST", enforceSchema=False)
    )
