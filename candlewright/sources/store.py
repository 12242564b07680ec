"""The tables, topics and checkpoints of a deployment, stored under one root folder."""

from pyspark.sql import SparkSession

from candlewright.sources import layouts
from candlewright.sources.table import TableLayout, Table
from candlewright.sources.topics import FolderTopic
from candlewright.sources.workspace import new_workspace_path


class Store:
    """Resolves storage locations under a root. Missing tables are created on first access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create an empty scratch store in the cluster's shared folder."""
        return cls(spark, new_workspace_path(spark, purpose))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named streaming query."""
        return self.path(f"checkpoints/{name}")

    def topic(self, name: str) -> FolderTopic:
        """Return the named folder-backed topic."""
        return FolderTopic(self.spark, self.path(f"topics/{name}"))

    def table(self, name: str, layout: TableLayout) -> Table:
        """Open the named table, creating it if it does not exist."""
        return Table.create(self.spark, self.path(name), layout)

    @property
    def minute_bars(self) -> Table:
        """The one-minute bars that dashboards read."""
        return self.table("minute_bars", layouts.MINUTE_BARS)

    @property
    def five_minute_bars(self) -> Table:
        """The five-minute rollup of :attr:`minute_bars`."""
        return self.table("five_minute_bars", layouts.FIVE_MINUTE_BARS)

    @property
    def symbol_days(self) -> Table:
        """Aggregates of the closed days in :attr:`minute_bars` for the health and symbol panels."""
        return self.table("symbol_days", layouts.SYMBOL_DAYS)

    @property
    def dashboard_polls(self) -> Table:
        """The results of each dashboard poll."""
        return self.table("dashboard_polls", layouts.DASHBOARD_POLLS)

    @property
    def publish_progress(self) -> Table:
        """Publishing progress and throughput per tape file."""
        return self.table("publish_progress", layouts.PUBLISH_PROGRESS)

    @property
    def tape(self) -> Table:
        """The stored tape that deliveries are merged into."""
        return self.table("tape", layouts.MERGED_TAPE)

    @property
    def clean_tape(self) -> Table:
        """The validated, deduplicated tape, with one row per contract."""
        return self.table("clean_tape", layouts.TAPE)

    @property
    def rejected_lines(self) -> Table:
        """Quarantine for tape lines that could not be parsed."""
        return self.table("quarantine/tape_lines", layouts.REJECTED_LINES)

    @property
    def violating_trades(self) -> Table:
        """Quarantine for trades that violate an exchange rule."""
        return self.table("quarantine/violating_trades", layouts.REJECTED_TRADES)

    @property
    def unusable_trades(self) -> Table:
        """Quarantine for trades excluded from the clean tape."""
        return self.table("quarantine/unusable_trades", layouts.REJECTED_TRADES)

    @property
    def faulty_ticks(self) -> Table:
        """Quarantine for trade messages that were dropped or only partially parsed."""
        return self.table("quarantine/tick_messages", layouts.INVALID_TICK_MESSAGES)

    @property
    def refused_bar_messages(self) -> Table:
        """Quarantine for bar messages rejected by the sink."""
        return self.table("quarantine/bar_messages", layouts.REJECTED_BAR_MESSAGES)

    @property
    def unstorable_bars(self) -> Table:
        """Quarantine for backfilled bars that contain nulls."""
        return self.table("quarantine/bars", layouts.UNVALIDATED_BARS)
