import os
from pathlib import Path

import pytest
from awkward_market import write_edge_case_market, write_market
from pyspark.sql import SparkSession

from candlewright.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a DST zone far from the exchange: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Tests run many tiny jobs, so favor fast compilation and small buffers over throughput.
        .config("spark.driver.memory", "2g")
        .config("spark.buffer.pageSize", "1m")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _get_data_root()


class _LazyMarkets(dict):
    """Resolves the sample data path lazily, so tests that do not need it can run without it."""

    def __missing__(self, name: str) -> str:
        return str(_get_data_root() / {"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def markets(tmp_path_factory) -> dict[str, str]:
    """Return market data directories by name: a realistic sample, edge cases and empty tables."""
    return _LazyMarkets(
        awkward=write_edge_case_market(tmp_path_factory.mktemp("awkward")),
        empty=write_market(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")
