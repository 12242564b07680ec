from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from building import at, make_df
from comparing import get_physical_plan, collect_rows
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from candlewright.session import run_concurrently
from candlewright.sources import table as tables
from candlewright.sources.table import ConcurrentWriteError, TableLayout, Table

LAYOUT = TableLayout(
    {"name": "string", "time": "timestamp_ntz", "value": "bigint"},
    time="time",
    key=("name", "time"),
)
MONDAY = date(2021, 1, 4)
TUESDAY = date(2021, 1, 5)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table.create(spark, tmp_path / "table", LAYOUT)


@pytest.fixture
def rows(spark):
    def build_df(*entries):
        records = [
            {"name": n, "time": day and at(str(day)), "value": v}
            for n, day, v in entries
        ]
        return make_df(spark, records, LAYOUT.schema)

    return build_df


def _read_sorted_values(source) -> list[int]:
    return sorted(value for (value,) in collect_rows(source.read().select("value")))


def test_upsert_replaces_rows_by_null_safe_key(table, rows):
    table.upsert(
        rows(("a", MONDAY, 1), (None, MONDAY, 2), ("a", None, 3), ("b", TUESDAY, 4))
    )
    table.upsert(rows((None, MONDAY, 20), ("a", None, 30), ("c", MONDAY, 5)))
    assert _read_sorted_values(table) == [1, 4, 5, 20, 30]


def test_highest_version_wins_regardless_of_write_order(spark, tmp_path, rows):
    table = Table.create(spark, tmp_path, replace(LAYOUT, version=("value",)))
    table.upsert(rows(("a", MONDAY, 5), ("a", MONDAY, 9)))
    table.upsert(rows(("a", MONDAY, 7)))
    assert _read_sorted_values(table) == [9]


def test_replace_days_preserves_other_partitions_and_older_snapshots(table, rows):
    table.overwrite(
        rows(("a", MONDAY, 1), ("b", MONDAY, 2), ("a", TUESDAY, 3), ("a", None, 4))
    )
    old_snapshot = table.snapshot()
    table.replace_days(rows(("c", MONDAY, 9)), days=[None])
    assert _read_sorted_values(table) == [3, 9]
    assert _read_sorted_values(old_snapshot) == [1, 2, 3, 4]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.overwrite(rows(("a", MONDAY, 1)))
    failing_df = rows(("a", MONDAY, 2), ("a", TUESDAY, 0)).withColumn(
        "value", 8 / col("value")
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert _read_sorted_values(table) == [1]


def test_concurrent_writes_conflict_only_on_same_partition(table, rows):
    base_snapshot = table.snapshot()
    table.upsert(rows(("a", MONDAY, 1)))
    table.replace_days(rows(("a", TUESDAY, 2)), base=base_snapshot)
    with pytest.raises(ConcurrentWriteError):
        table.replace_days(rows(("a", MONDAY, 3)), base=base_snapshot)
    assert _read_sorted_values(table) == [1, 2]


def test_partition_is_merged_when_upserts_exceed_folder_limit(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_DAY", 3)
    for value, expected_folder_count in enumerate([1, 2, 3, 1, 2]):
        table.upsert(rows(("a", MONDAY, value), (str(value), MONDAY, 10)))
        assert len(table.snapshot().folders[MONDAY]) == expected_folder_count
        assert _read_sorted_values(table) == [value] + [10] * (value + 1)


def test_closed_day_partition_is_read_without_shuffle(table, rows):
    for day, value in [
        (MONDAY, 1),
        (MONDAY, 2),
        (TUESDAY, 3),
        (TUESDAY, 4),
        (MONDAY, 5),
    ]:
        table.upsert(rows(("a", day, value)))
        assert ("Window" in get_physical_plan(table.read([MONDAY]))) == (value == 2)
    assert _read_sorted_values(table) == [4, 5]


def test_concurrent_upserts_to_same_partition_all_commit(spark, table, rows):
    table.upsert(rows(("later", TUESDAY, 9)))
    writers = [Table(spark, table.folder.path, LAYOUT) for _ in range(6)]
    run_concurrently(
        spark,
        [partial(w.upsert, rows((str(n), MONDAY, n))) for n, w in enumerate(writers)],
    )
    assert _read_sorted_values(table) == [0, 1, 2, 3, 4, 5, 9]


def test_upsert_retried_after_commit_conflict_is_applied_last(spark, table, rows):
    other_writer = Table(spark, table.folder.path, LAYOUT)
    write_commit = table._write_commit

    def write_commit_with_conflict(commit_number, folders):
        for value in (1, 2, 3) if commit_number == 1 else ():
            other_writer.overwrite(rows(("a", MONDAY, value), ("b", MONDAY, value)))
        write_commit(commit_number, folders)

    table._write_commit = write_commit_with_conflict
    table.upsert(rows(("a", MONDAY, 9)))
    assert _read_sorted_values(table) == [3, 9]


def test_compaction_is_idempotent_and_retains_superseded_folders(table, rows):
    table.upsert(rows(("a", MONDAY, 1), ("a", TUESDAY, 2)))
    table.upsert(rows(("a", MONDAY, 3)))
    hot_files = table.read([TUESDAY]).inputFiles()
    assert table.compact([MONDAY]) == [MONDAY]
    assert table.compact([MONDAY]) == []
    assert _read_sorted_values(table) == [2, 3]
    assert table.read([TUESDAY]).inputFiles() == hot_files
    assert [".zstd." in path for path in table.read([MONDAY]).inputFiles()] == [True]
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [
        True
    ] * 3


def test_chunks_start_on_thursday_and_day_filter_prunes_partitions(table, rows):
    table.overwrite(rows(("a", date(2021, 1, 6), 1), ("a", date(2021, 1, 7), 2)))
    stored_df = table.snapshot().read()
    assert sorted(collect_rows(stored_df.select("chunk"))) == [
        (date(2020, 12, 31),),
        (date(2021, 1, 7),),
    ]
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        stored_df.filter("day = date'2021-01-07'")
    )


def test_supports_min_and_max_dates(table, rows):
    table.upsert(rows(("a", date.min, 1), ("a", date.max, 2)))
    assert table.snapshot().days == [date.min, date.max]
    assert _read_sorted_values(table) == [1, 2]


def test_is_scattered_only_when_rows_are_not_clustered_by_time(spark):
    range_df = spark.range(4000, numPartitions=10)
    for day_expr, expected in {"id div 100": False, "id % 40": True}.items():
        dates_df = range_df.selectExpr(f"date_from_unix_date({day_expr}) as time")
        assert tables.is_scattered(dates_df, "time") == expected


def test_schema_mismatch_and_missing_table_raise_descriptive_errors(
    spark, table, tmp_path
):
    with pytest.raises(ValueError, match="other columns"):
        Table.create(spark, table.folder.path, TableLayout({"name": "int"})).read()
    with pytest.raises(FileNotFoundError, match="nowhere"):
        Table(spark, tmp_path / "nowhere", LAYOUT).read()
