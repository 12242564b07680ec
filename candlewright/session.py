"""SparkSession configuration and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings that only take effect when the session is created.
STARTUP_SETTINGS = {
    # Capturing the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The stages of a live pipeline use more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_settings_lock = RLock()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")


def get_recommended_settings(spark: SparkSession) -> dict[str, str]:
    """Return the recommended settings. Local mode uses one shuffle partition per core."""
    # Split skewed join partitions even if that adds a shuffle downstream.
    settings = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    if is_single_machine(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def build_session(app_name: str = "candlewright") -> SparkSession:
    """Get or create a session, applying recommended settings not set by ``spark-submit``.

    The master, memory and shared folder are deployment-specific and are not configured here.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    apply_default_settings(spark, get_recommended_settings(spark))
    return spark


@contextmanager
def using_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    with _settings_lock:
        applied_keys = apply_default_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    with using_defaults(spark, settings):
        previous_settings = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                spark.conf.set(key, value)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    A small job leaves most executors idle, so several of them take hardly longer than one. If
    one fails, the others still finish before the error is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
