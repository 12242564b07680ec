"""Tests for dashboard panels, polling, rollups and scan pruning on a table receiving upserts."""

from datetime import timedelta
from decimal import Decimal
from threading import Event

import pytest
from building import at, bar, bar_json, make_bars_df, make_df, make_messages
from comparing import get_physical_plan, collect_rows, collect_values

from candlewright import schemas
from candlewright.jobs import bars, dashboard, rollup
from candlewright.streaming import polling

DAYS = ["2021-01-04", "2021-01-05", "2021-01-06"]


@pytest.fixture
def table(spark, store):
    history = [
        bar(f"{day} {time}") for day in DAYS for time in ("11:00", "12:00", "14:00")
    ]
    bars.load_bars(make_bars_df(spark, history), store.minute_bars)
    return store.minute_bars


def test_symbol_activity_prunes_old_partitions_and_reflects_corrections(
    spark, store, table
):
    def collect_activity() -> list[tuple]:
        activity_df = dashboard.load_symbol_activity(
            table.snapshot(), store.symbol_days
        )
        assert all(
            DAYS[-1] in path
            for path in activity_df.inputFiles()
            if "minute_bars" in path
        )
        return sorted(collect_rows(activity_df))

    assert collect_activity() == [("AAA", 9, at("2021-01-06 14:00"))]
    updates = [bar("11:00"), bar("11:01", symbol="OLD"), bar("2021-01-06 14:01")]
    table.upsert(make_df(spark, updates, table.layout.schema))
    assert (
        collect_activity()
        == collect_activity()
        == [("AAA", 10, at("2021-01-06 14:01")), ("OLD", 1, at("11:01"))]
    )
    assert store.symbol_days.snapshot().number == 2


def test_each_panel_can_be_queried_independently(store, table):
    row_counts = {
        name: panel(dashboard.StoredBarState(store), "AAA").count()
        for name, panel in dashboard.PANELS.items()
    }
    assert row_counts == dict.fromkeys(dashboard.PANELS, 1) | {"latest": 9}


@pytest.mark.parametrize("ranges", [1, 2])
def test_affected_buckets_are_pushed_down_as_time_range_filters(
    spark, store, table, monkeypatch, ranges
):
    monkeypatch.setattr(rollup, "MAX_SCAN_RANGES", ranges)
    rollup_table = store.five_minute_bars
    upserted_dfs = []
    rollup_table.upsert = upserted_dfs.append
    rollup.refresh_buckets(
        table, rollup_table, make_bars_df(spark, [bar("11:03"), bar("14:00")])
    )
    assert sorted(collect_values(upserted_dfs[0].select("window_start"))) == [
        at("11:00"),
        at("14:00"),
    ]
    (pushed_filters,) = (
        line
        for line in get_physical_plan(upserted_dfs[0]).splitlines()
        if "PushedFilters" in line
    )
    assert pushed_filters.count("GreaterThanOrEqual(window_start") == ranges
    assert "LessThan(window_start,2021-01-04T14:05)" in pushed_filters


def test_scheduled_refresh_retries_after_concurrent_sink_write(spark, store, table):
    rollup_table = store.five_minute_bars
    concurrent_updates = [make_bars_df(spark, [bar("2021-01-06 11:00")])]
    original_replace_days = rollup_table.replace_days

    def replace_days_with_conflict(*args):
        if concurrent_updates:
            rollup.refresh_buckets(
                table, store.five_minute_bars, concurrent_updates.pop()
            )
        original_replace_days(*args)

    rollup_table.replace_days = replace_days_with_conflict
    rollup.refresh_rollup_from_table(table, rollup_table, now=at("2021-01-06 12:30"))
    assert rollup_table.read().count() == 2


def test_run_sql_rejects_decimal_cast_without_precision_and_scale(store, table):
    for cast in (
        "vwap::NUMERIC",
        "vwap :: decimal",
        "CAST(vwap AS /* exact */ Numeric )",
    ):
        with pytest.raises(dashboard.BareDecimalError):
            dashboard.run_sql(store, f"SELECT {cast} FROM ohlcv_1min", {})
    statement = "SELECT round((avg(vwap) / 3)::NUMERIC (38, 6), 2), 'x::NUMERIC' FROM ohlcv_1min"
    assert collect_rows(dashboard.run_sql(store, statement, {})) == [
        (Decimal("3.33"), "x::NUMERIC")
    ]


def test_replay_resumes_without_lost_updates_or_duplicate_polls(
    spark, store, monkeypatch
):
    payloads_by_time = {
        "11:05": bar_json(bar(close=1.0)),
        "12:05": bar_json(bar(close=2.0)),
        "13:05": b"{",
    }
    rows = [
        make_messages([payload], offset, time)[0]
        for offset, (time, payload) in enumerate(payloads_by_time.items())
    ]
    messages_df = make_df(spark, rows, schemas.MESSAGE)
    original_poll = polling.poll
    poll_attempts = []

    def fail_second_poll(*args):
        poll_attempts.append(args[-1])
        if poll_attempts == [0, 1]:
            raise InterruptedError
        original_poll(*args)

    monkeypatch.setattr(polling, "poll", fail_second_poll)
    with pytest.raises(InterruptedError):
        polling.replay_with_polls(messages_df, store, "AAA")
    polling.replay_with_polls(messages_df, store, "AAA")
    poll_log_df = store.dashboard_polls.read().select(
        "polled_at", "last_offset", "last_close"
    )
    assert sorted(collect_rows(poll_log_df)) == [
        (at("11:00"), 0, 1.0),
        (at("12:00"), 1, 2.0),
        (at("13:00"), 2, 2.0),
    ]
    assert poll_attempts == [0, 1, 1, 2]


def test_live_polling_runs_until_stop_event_is_set(store, monkeypatch):
    stop_event, polled_symbols = Event(), []

    def fake_poll(store, symbol):
        polled_symbols.append(symbol)
        if len(polled_symbols) == 3:
            stop_event.set()

    monkeypatch.setattr(polling, "poll", fake_poll)
    polling.poll_until(stop_event, store, "AAA", timedelta(milliseconds=10))
    assert polled_symbols == ["AAA"] * 3
