"""Parquet tables with atomic upserts and day partition overwrites.

Plain Parquet has no ``MERGE``, and overwriting a partition in place loses data if the job fails
midway. Every write therefore goes to new folders, and becomes visible once a small commit file
lists them::

    data/write=0000000003-new-1f0c.../chunk=2021-04-01/day=2021-04-06/part-....parquet
    commits/0000000003.json

The latest day is merge-on-read: an upsert appends a folder, at a cost proportional to the batch
size, and reads keep the latest row per key. Every earlier day is a single folder and is read
without deduplication.
"""

import json
from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
)

from candlewright.functions import clock
from candlewright.functions.columns import get_latest_per_key
from candlewright.schemas import Schema, to_ddl
from candlewright.sources.files import Folder

CHUNK_DAYS = 7
MAX_FILES_PER_TASK = 8

# The latest day's folders are merged above this limit: about every five minutes in live ingestion.
MAX_FOLDERS_PER_DAY = 32

_PARTITION_COLUMNS = {"write": "string", "chunk": "date", "day": "date"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Day = date | None


class ConcurrentWriteError(RuntimeError):
    """Another job modified the same day partitions first. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning, upsert key and sort order.

    Rows are partitioned by the date of the ``time`` column; a key must never move between days.
    Among rows with the same ``key``, the highest ``version`` is kept, with ties broken by the
    latest write. Each file is sorted by the SQL expressions in ``sort_by``.
    """

    schema: Schema
    time: str | None = None
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of a table as of one commit, unaffected by later writes."""

    table: "Table"
    number: int
    folders: Mapping[Day, list[str]]

    @property
    def days(self) -> list[date]:
        """The dates that have rows, in ascending order."""
        return sorted(day for day in self.folders if day)

    def days_changed_since(self, earlier: "Snapshot") -> set[Day]:
        """Return the days modified since an earlier snapshot."""
        days = {*self.folders, *earlier.folders}
        return {
            day for day in days if self.folders.get(day) != earlier.folders.get(day)
        }

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the given days (default: all), with the ``chunk`` and ``day`` partition columns."""
        requested_days = self.folders if days is None else set(days)
        partitions = [
            folders for day, folders in self.folders.items() if day in requested_days
        ]
        rows = self._scan([folders[0] for folders in partitions if len(folders) == 1])
        unmerged = [
            folder for folders in partitions if len(folders) > 1 for folder in folders
        ]
        if unmerged:
            layout = self.table.layout
            # Include the partition columns in the key so that partition pruning still applies.
            key_cols = [*layout.key, "chunk", "day"]
            order_cols = [*layout.version, "write"]
            rows = rows.unionByName(
                get_latest_per_key(self._scan(unmerged), key_cols, order_cols)
            )
        return rows.drop("write")

    def _scan(self, folders: list[str]) -> DataFrame:
        spark, root = self.table.spark, self.table.folder
        schema = {**self.table.layout.schema, **_PARTITION_COLUMNS}
        if not folders:
            null_cols = [
                lit(None).cast(dtype).alias(name) for name, dtype in schema.items()
            ]
            return spark.range(0).select(*null_cols).filter(lit(False))
        reader = spark.read.schema(to_ddl(schema)).option("basePath", root / "data")
        return reader.parquet(*(root / folder for folder in folders))


class Table:
    """A Parquet table. Upserts may run concurrently; a conflicting partition rewrite fails."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout
        self._last_seen: int | None = None

    @classmethod
    def create(cls, spark: SparkSession, path: str, layout: TableLayout) -> "Table":
        """Open the table at ``path``, creating an empty one if it does not exist."""
        table = cls(spark, path, layout)
        if table._newest_commit() is None:
            # Another job may be creating the table concurrently.
            with suppress(FileExistsError):
                table._write_commit(0, {})
        return table

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the table at its latest commit."""
        number = self._newest_commit()
        if number is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        commit = json.loads(self.folder.read_text(_commit_path(number)))
        if commit["schema"] != dict(self.layout.schema):
            raise ValueError(
                f"{self.folder.path} has other columns: {commit['schema']}"
            )
        return Snapshot(self, number, _group_folders_by_day(commit["folders"]))

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the schema columns for the given days (default: all) from the latest snapshot."""
        return self.snapshot().read(days).select(*self.layout.schema)

    def overwrite(self, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite the entire table with ``rows``. See :meth:`replace_days` for ``gather``."""
        base = self.snapshot()
        self.replace_days(rows, base.folders, base, gather)

    def replace_days(
        self,
        rows: DataFrame,
        days: Iterable[Day] = (),
        base: Snapshot | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the day partitions present in ``rows``, and truncate any others in ``days``.

        If the rows were derived from the table, pass the snapshot they came from as ``base``.
        ``gather`` rebalances the rows by day, which is only needed if :func:`is_scattered` is true.
        """
        base = base or self.snapshot()
        self._commit(self._write(rows, gather), replacing=base, emptied=days)

    def upsert(self, rows: DataFrame, gather: bool = True) -> None:
        """Insert or replace rows by key. Keys must be unique unless the layout has a version.

        See :meth:`replace_days` for ``gather``.
        """
        if self.layout.version:
            rows = get_latest_per_key(rows, self.layout.key, self.layout.version)
        self._commit(self._write(rows, gather))
        current = self.snapshot()
        limits = dict.fromkeys([None, *current.days[-1:]], MAX_FOLDERS_PER_DAY)
        to_merge = [
            day
            for day, folders in current.folders.items()
            if len(folders) > limits.get(day, 1)
        ]
        if to_merge:
            # On a conflict, the concurrent writer merges these days instead.
            with suppress(ConcurrentWriteError):
                self._commit(self._write(current.read(to_merge)), replacing=current)

    def compact(self, days: Iterable[Day]) -> list[Day]:
        """Compact days into fewer, highly compressed files, and return the days rewritten."""
        base = self.snapshot()
        to_compact = [
            day
            for day in days
            if not all("-compact-" in f for f in base.folders.get(day, []))
        ]
        if to_compact:
            self._commit(
                self._write(base.read(to_compact), label="compact"), replacing=base
            )
        return to_compact

    def superseded_folders(self) -> list[str]:
        """List the data folders replaced by newer commits, for cleanup by a retention policy.

        The library never deletes them itself: a reader of an older snapshot may still need them.
        """
        current = self.snapshot()
        in_use = {folder for folders in current.folders.values() for folder in folders}
        return [
            self.folder / folder
            for day, folders in _group_folders_by_day(
                self.folder.glob("data/write=*/chunk=*/day=*")
            ).items()
            for folder in folders
            if folder not in in_use and folder < max(current.folders.get(day, [""]))
        ]

    def _write(self, rows: DataFrame, gather: bool = True, label: str = "new") -> str:
        """Write rows to a staging folder, and return its name."""
        layout = self.layout
        day = clock.to_date(layout.time or lit(None))
        output_df = rows.select(
            *(
                col(name).cast(dtype).alias(name)
                for name, dtype in layout.schema.items()
            ),
            date_sub(day, pmod(unix_date(day), lit(CHUNK_DAYS))).alias("chunk"),
            day.alias("day"),
        )
        if gather:
            # Rebalancing coalesces a small day into one file and splits a large one across tasks.
            output_df = output_df.hint("rebalance", "day")
        codec = "zstd" if label == "compact" else "snappy"
        name = f"{label}-{uuid4().hex}"
        output_df.sortWithinPartitions(
            "chunk", "day", *map(expr, layout.sort_by)
        ).write.parquet(
            self.folder / f"data/_{name}",
            partitionBy=["chunk", "day"],
            compression=codec,
        )
        return name

    def _commit(
        self, name: str, replacing: Snapshot | None = None, emptied: Iterable[Day] = ()
    ) -> None:
        """Append a staged write to its day partitions, or overwrite them if given ``replacing``."""
        write_path = f"data/_{name}"
        truncated = {day: [] for day in emptied}
        while True:
            current = self.snapshot()
            # Folder names include the commit number, so they sort in commit order.
            staging_path = write_path
            write_path = f"data/write={current.number + 1:010d}-{name}"
            self.folder.reveal(staging_path, write_path)
            days = truncated | _group_folders_by_day(
                self.folder.glob(f"{write_path}/chunk=*/day=*")
            )
            if replacing is None:
                days = {
                    day: current.folders.get(day, []) + added
                    for day, added in days.items()
                }
            elif current.days_changed_since(replacing) & set(days):
                raise ConcurrentWriteError(f"{self.folder.path} changed meanwhile")
            with suppress(FileExistsError):
                self._write_commit(current.number + 1, {**current.folders, **days})
                return

    def _newest_commit(self) -> int | None:
        """Return the latest commit number, or ``None`` if there are no commits.

        The commit log is listed once; after that, a long-running writer only probes for new commits.
        """
        if self._last_seen is None:
            name = self.folder.last_name("commits/*.json")
            if name is None:
                return None
            self._last_seen = int(name.removesuffix(".json"))
        number = self._last_seen
        while self.folder.exists(_commit_path(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _write_commit(self, number: int, folders: Mapping[Day, list[str]]) -> None:
        all_folders = sorted(
            folder for day_folders in folders.values() for folder in day_folders
        )
        commit = {"schema": dict(self.layout.schema), "folders": all_folders}
        self.folder.write_text(_commit_path(number), json.dumps(commit, indent=1))


def collect_distinct_days(rows: DataFrame, time: str) -> list[Day]:
    """Collect a timestamp column's distinct dates. Their low cardinality keeps the result small."""
    return [day for (day,) in rows.select(clock.to_date(time)).distinct().collect()]


def is_scattered(rows: DataFrame, time: str) -> bool:
    """Return whether writing stored rows without a shuffle would produce too many small files.

    Tapes and histories are mostly in time order, so scanning just the timestamp column often
    avoids a full shuffle.
    """
    task_days = rows.select(
        spark_partition_id().alias("task"), clock.to_date(time).alias("day")
    )
    max_files = MAX_FILES_PER_TASK * count_distinct("task")
    return task_days.distinct().agg(count("*") > max_files).first()[0]


def _select_folders_to_merge(folders: list[str]) -> list[str]:
    if len(folders) > MAX_FOLDERS_PER_DAY:
        return folders
    upsert_folders = [folder for folder in folders[1:] if "-new-" in folder]
    return upsert_folders if len(upsert_folders) >= UPSERTS_PER_MERGE else []


def _commit_path(number: int) -> str:
    return f"commits/{number:010d}.json"


def _group_folders_by_day(folders: Iterable[str]) -> dict[Day, list[str]]:
    grouped: dict[Day, list[str]] = {}
    for folder in folders:
        day_str = folder.rpartition("day=")[2]
        grouped.setdefault(
            None if day_str == _NULL_PARTITION else date.fromisoformat(day_str), []
        ).append(folder)
    return grouped
