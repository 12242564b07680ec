"""Readers for the datasets in a market data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from candlewright import schemas
from candlewright.sources.files import Folder
from candlewright.sources.tape_files import TapeSource
from candlewright.sources.topics import FolderTopic


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    """Read Parquet with an explicit schema, failing fast if the path does not exist."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"source not found: {path}")
    return spark.read.schema(schemas.to_ddl(schema)).parquet(str(path))


class MarketData:
    """Typed access to a market data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return read_parquet_with_schema(self.spark, self._path(name), schema)

    @property
    def trades(self) -> DataFrame:
        """The parsed trade tape, one row per reported trade."""
        return self._read("trades", schemas.TRADE)

    @property
    def minute_bars(self) -> DataFrame:
        """Historical one-minute bars."""
        return self._read("minute_bars", schemas.BAR_HISTORY)

    @property
    def audit_trades(self) -> DataFrame:
        """The official tape for the trading sessions covered by :attr:`audit_bars`."""
        return self._read("audit_trades", schemas.TRADE)

    @property
    def audit_bars(self) -> DataFrame:
        """One-minute bars stored by a live run and awaiting audit."""
        return self._read("audit_bars", schemas.BAR_HISTORY)

    @property
    def listings(self) -> DataFrame:
        """The listed symbols with base price, average volume and sector."""
        return self._read("listings", schemas.LISTING)

    @property
    def brokers(self) -> DataFrame:
        """The licensed brokers."""
        return self._read("brokers", schemas.BROKER)

    @property
    def sector_weights(self) -> DataFrame:
        """Each sector's expected share of trading."""
        return self._read("sector_weights", schemas.SECTOR_WEIGHT)

    @property
    def tape_files(self) -> TapeSource:
        """The raw lines of the delivered tape files."""
        return TapeSource(self.spark, self._path("tape_lines"))

    @property
    def tick_topic(self) -> FolderTopic:
        """The recorded topic of trade messages."""
        return FolderTopic(self.spark, self._path("tick_messages"))

    @property
    def bar_topic(self) -> FolderTopic:
        """The recorded topic of bar updates."""
        return FolderTopic(self.spark, self._path("bar_messages"))
