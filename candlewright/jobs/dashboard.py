"""Dashboard panels and ad hoc SQL queries over a single snapshot of the bar table."""

import re
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from candlewright.operators import dashboard
from candlewright.session import run_concurrently, using_defaults
from candlewright.sources.files import VersionedOutput
from candlewright.sources.store import Store
from candlewright.sources.table import ConcurrentWriteError, Snapshot, Table
from candlewright.sources.workspace import checkpoint_dataframe

_QUOTED_OR_COMMENT = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/""", re.S
)
_BARE_DECIMAL = re.compile(
    r"::\s*(?:NUMERIC|DECIMAL|DEC)\b(?!\s*\()|\bAS\s+(?:NUMERIC|DECIMAL|DEC)\s*\)", re.I
)


class BareDecimalError(ValueError):
    """Raised when a statement casts to a decimal type without specifying precision and scale."""


@dataclass
class BarSnapshot:
    """A snapshot of the bars, with lazily computed DataFrames shared across panels.

    A DataFrame's file list is fixed at creation, so every panel sees the same bars even while
    the sink continues writing.
    """

    bars: DataFrame

    @cached_property
    def recent(self) -> DataFrame:
        """Bars from the last hour."""
        return dashboard.filter_recent_bars(self.bars)

    @cached_property
    def activity(self) -> DataFrame:
        """Bar count and latest bar per symbol."""
        return checkpoint_dataframe(dashboard.aggregate_symbol_activity(self.bars))


class StoredBarState:
    """A :class:`BarSnapshot` equivalent for a store's current bars that minimizes history scans."""

    def __init__(self, store: Store):
        self._store = store
        self._snapshot = store.minute_bars.snapshot()

    @cached_property
    def bars(self) -> DataFrame:
        """All bars."""
        return self._snapshot.read()

    @cached_property
    def recent(self) -> DataFrame:
        """Bars from the last hour, which can span only the two latest daily partitions."""
        return dashboard.filter_recent_bars(
            self._snapshot.read(self._snapshot.days[-2:])
        )

    @cached_property
    def activity(self) -> DataFrame:
        """Bar count and latest bar per symbol."""
        return checkpoint_dataframe(
            load_symbol_activity(self._snapshot, self._store.symbol_days)
        )


DashboardSnapshot = BarSnapshot | StoredBarState


def load_symbol_activity(snapshot: Snapshot, summary_table: Table) -> DataFrame:
    """Compute symbol activity from the latest day's bars and stored summaries of closed days.

    Each summary records its source directory, so a corrected day is aggregated again.
    """
    prior_day_dirs = {day: snapshot.folders[day] for day in snapshot.days[:-1]}
    closed_day_dirs = {
        day: dirs[0] for day, dirs in prior_day_dirs.items() if len(dirs) == 1
    }

    def get_summarized_days(summary_snapshot: Snapshot) -> set:
        rows = (
            summary_snapshot.read(closed_day_dirs)
            .select("day", "folder")
            .distinct()
            .collect()
        )
        return {day for day, source_dir in rows if closed_day_dirs[day] == source_dir}

    summary_snapshot = summary_table.snapshot()
    summarized_days = get_summarized_days(summary_snapshot)
    if missing_days := sorted(set(closed_day_dirs) - summarized_days):
        entries = (
            lit(text)
            for day in missing_days
            for text in (str(day), closed_day_dirs[day])
        )
        folder_col = create_map(*entries)[col("day").cast("string")]
        daily_activity_df = dashboard.aggregate_symbol_activity(
            snapshot.read(missing_days), "day"
        )
        # Another reader may be writing summaries for the same days concurrently.
        with suppress(ConcurrentWriteError):
            summary_table.replace_days(
                daily_activity_df.withColumn("folder", folder_col)
            )
        summarized_days = get_summarized_days(
            summary_snapshot := summary_table.snapshot()
        )
    remaining_df = dashboard.aggregate_symbol_activity(
        snapshot.read(set(snapshot.folders) - summarized_days)
    )
    return dashboard.merge_symbol_activity(
        remaining_df.union(
            summary_snapshot.read(summarized_days).select(*remaining_df.columns)
        )
    )


def _get_latest_bars(snapshot: DashboardSnapshot) -> DataFrame:
    """Build the live feed panel, scanning older bars only if the last hour has too few."""
    has_enough_bars = (
        snapshot.recent.limit(dashboard.LATEST_BARS_LIMIT).count()
        == dashboard.LATEST_BARS_LIMIT
    )
    return dashboard.get_latest_bars(
        snapshot.recent if has_enough_bars else snapshot.bars
    )


# Panel builders by name. The symbol is a literal in the query plan, never interpolated into SQL.
PANELS: dict[str, Callable[[DashboardSnapshot, str], DataFrame]] = {
    "candles": lambda snapshot, symbol: dashboard.candles(snapshot.recent, symbol),
    "volume": lambda snapshot, symbol: dashboard.volume_bars(snapshot.recent, symbol),
    "health": lambda snapshot, symbol: dashboard.compute_health_metrics(
        snapshot.activity
    ),
    "sector_vwap": lambda snapshot, symbol: dashboard.compute_sector_vwap(
        snapshot.recent
    ),
    "top_turnover": lambda snapshot, symbol: dashboard.rank_symbols_by_turnover(
        snapshot.recent
    ),
    "latest": lambda snapshot, symbol: _get_latest_bars(snapshot),
    "symbols": lambda snapshot, symbol: dashboard.list_symbols(snapshot.activity),
}


def refresh_dashboard(
    spark: SparkSession, snapshot: DashboardSnapshot, symbol: str, output_dir: str
) -> dict[str, DataFrame]:
    """Publish and return all panels as a new version in ``output_dir``, one directory each."""
    run_concurrently(spark, [lambda: snapshot.activity, lambda: snapshot.recent])
    schemas = {}

    def write_panel(staging_dir: str, name: str) -> None:
        panel_df = PANELS[name](snapshot, symbol)
        panel_df.write.parquet(f"{staging_dir}/{name}")
        schemas[name] = panel_df.schema

    def write_all_panels(staging_dir: str) -> None:
        run_concurrently(
            spark, [partial(write_panel, staging_dir, name) for name in PANELS]
        )

    version_dir = VersionedOutput(spark, output_dir).publish(write_all_panels)
    return {
        name: spark.read.schema(schemas[name]).parquet(f"{version_dir}/{name}")
        for name in PANELS
    }


def register_views(store: Store) -> None:
    """Register the current bar snapshots as temp views ``ohlcv_1min`` and ``ohlcv_5min``.

    The views expose the partition column ``day``; filtering on it enables partition pruning.
    """
    minute_bars_df = (
        store.minute_bars.snapshot().read().drop("chunk", "turn_no", "msg_offset")
    )
    minute_bars_df.createOrReplaceTempView("ohlcv_1min")
    store.five_minute_bars.snapshot().read().drop("chunk").createOrReplaceTempView(
        "ohlcv_5min"
    )


def run_sql(
    store: Store, statement: str, parameters: Mapping[str, object]
) -> DataFrame:
    """Run SQL over the bar views. ``:name`` binds a parameter and "name" is a quoted identifier.

    Casts to a bare ``NUMERIC`` are rejected: PostgreSQL preserves the scale, but Spark uses zero.
    """
    if _BARE_DECIMAL.search(_QUOTED_OR_COMMENT.sub(" ", statement)):
        raise BareDecimalError(
            "a bare NUMERIC has no decimals here; write NUMERIC(38, 6)"
        )
    with using_defaults(
        store.spark, {"spark.sql.ansi.doubleQuotedIdentifiers": "true"}
    ):
        register_views(store)
        return store.spark.sql(statement, args=dict(parameters))
