"""Test what the bar jobs shuffle, and that results are independent of the shuffle strategy."""

from datetime import timedelta

import pytest
from building import at, bar, make_df, make_messages_df, tick_json, make_trade
from comparing import assert_same_rows, collect_values

from candlewright import schemas
from candlewright.operators import feed_audit, ordering, ticks
from candlewright.sources import layouts
from candlewright.streaming import bar_stream, runner

EDGE_CASE_TRADES = [
    *[make_trade("11:00:10")] * 2,
    make_trade("11:00:10", 12.0, contract_no=None, sector=None),
    make_trade("11:00:20", None),
    *[make_trade("11:00:30", symbol=None)] * 2,
    make_trade("11:00:40", quantity=None, symbol=""),
    make_trade(None),
]
# The last three payloads are intentionally malformed.
EDGE_CASE_PAYLOADS = [*map(tick_json, EDGE_CASE_TRADES), None, b"", b'{"symbol": "AAA"']


def _aggregates_before_shuffle(plan: str) -> bool:
    """Return whether partial aggregation runs before the shuffle.

    Spark prints plans in reverse execution order.
    """
    return plan.index("Exchange") < plan.index("partial_min")


@pytest.mark.parametrize(
    ("symbols", "small"),
    [
        ([], True),
        ([str(n) for n in range(3000)], True),
        ([str(n % 30) for n in range(3000)], False),
        ([str(n) if n % 5 else "HOT" for n in range(3000)], False),
        ([str(n) if n % 5 else None for n in range(3000)], False),
    ],
    ids=["none", "small", "all busy", "one too long", "one too long without a symbol"],
)
def test_has_small_bars_unless_most_are_dense_or_one_is_oversized(
    spark, monkeypatch, symbols, small
):
    monkeypatch.setattr(ordering, "MAX_ROWS_IN_TASK", 300)
    messages_df = make_messages_df(
        spark, [tick_json(make_trade(symbol=symbol)) for symbol in symbols]
    )
    assert ticks.has_small_bars(messages_df.coalesce(1)) == small


@pytest.mark.parametrize(
    ("pace", "symbols", "merges_at_first"),
    [
        (runner.BACKLOG_TRIGGER, 300, False),
        (runner.BACKLOG_TRIGGER, 1, True),
        (runner.Pace(interval=timedelta()), 300, True),
    ],
)
def test_map_side_aggregation_is_skipped_only_for_initial_backlog_of_small_bars(
    spark, store, capsys, pace, symbols, merges_at_first
):
    topic = store.topic("ticks")
    checkpoint = store.checkpoint("bars")
    pre_aggregated = []
    payloads = [
        tick_json(make_trade(symbol=str(n % symbols), buyer=n)) for n in range(300)
    ]
    for first_offset in (0, 300):
        topic.deliver(
            make_messages_df(spark, payloads, first_offset=first_offset).coalesce(1)
        )
        query = bar_stream.start_minute_bars(
            topic, [], checkpoint, pace, drop_repeats=True
        )
        try:
            query.processAllAvailable()
            query.explain()
        finally:
            query.stop()
        pre_aggregated.append(_aggregates_before_shuffle(capsys.readouterr().out))
    assert pre_aggregated == [merges_at_first, True]


@pytest.mark.parametrize("restart", [False, True])
def test_bar_stream_keeps_edge_case_ticks_and_drops_duplicate_and_late_ticks(
    spark, store, restart
):
    topic = store.topic("ticks")
    table = store.table("bars", layouts.UNVALIDATED_BARS)
    new_trades = [make_trade("11:00:50", 7.0, symbol=None), make_trade("11:20")]
    deliveries = [
        EDGE_CASE_PAYLOADS,
        [*EDGE_CASE_PAYLOADS, *map(tick_json, new_trades)],
        [tick_json(make_trade("11:00:01"))],
    ]
    checkpoint = store.checkpoint("bars")
    trigger = runner.Pace(batch_size=1)
    for delivery_no, payloads in enumerate(deliveries, 1):
        topic.deliver(make_messages_df(spark, payloads, first_offset=100 * delivery_no))
        if restart or delivery_no == len(deliveries):
            sinks = [table.upsert]
            runner.wait(
                bar_stream.start_minute_bars(
                    topic, sinks, checkpoint, trigger, drop_repeats=True
                )
            )
    columns = [
        "symbol",
        "window_start",
        "open",
        "close",
        "volume",
        "trade_count",
        "sector",
    ]
    expected = [
        ("AAA", at("11:00"), 12.0, None, 300, 3, None),
        (None, at("11:00"), 10.0, 7.0, 200, 2, "Banks"),
        ("", at("11:00"), 10.0, 10.0, None, 1, "Banks"),
        ("AAA", at("11:20"), 10.0, 10.0, 100, 1, "Banks"),
    ]
    assert_same_rows(table.read().select(*columns), expected)


@pytest.mark.parametrize(("days", "files_per_day"), [(2, 3), (20, 1)])
def test_bars_are_written_without_shuffle_unless_they_span_many_days(
    spark, store, days, files_per_day
):
    times = [at("11:00") + timedelta(days=day) for day in range(days)]
    rows = [
        bar(time, symbol=symbol)
        for time in times
        for symbol in [None, *map(str, range(30))]
    ]
    updates_df = make_df(spark, rows, schemas.BAR).repartition(3, "symbol")
    table = store.table("bars", layouts.UNVALIDATED_BARS)
    sink = bar_stream.make_table_output(table)
    sink(updates_df)
    assert len(table.read().inputFiles()) == days * files_per_day
    sink(updates_df)
    assert_same_rows(table.read(), updates_df)


@pytest.mark.parametrize(("symbols", "shuffles"), [(300, 1), (1, 2)])
def test_bar_versions_use_one_shuffle_unless_bars_are_dense(
    spark, capsys, symbols, shuffles
):
    payloads = [tick_json(make_trade(symbol=str(n % symbols))) for n in range(300)]
    feed_audit.build_bar_versions(make_messages_df(spark, payloads)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == shuffles
    assert _aggregates_before_shuffle(plan) == (shuffles == 2)


@pytest.mark.parametrize("small", [False, True])
def test_bar_versions_count_edge_case_and_duplicate_ticks_with_either_shuffle_strategy(
    spark, monkeypatch, small
):
    monkeypatch.setattr(feed_audit, "has_small_bars", lambda messages: small)
    late_payloads = [
        tick_json(make_trade("11:00:01", 7.0, symbol=symbol))
        for symbol in ("AAA", None)
    ]
    messages_df = make_messages_df(spark, EDGE_CASE_PAYLOADS, sent_at="11:01:09").union(
        make_messages_df(spark, late_payloads, first_offset=100, sent_at="12:00")
    )
    columns = [
        "symbol",
        "slot_start",
        "version",
        "open",
        "close",
        "volume",
        "trade_count",
        "sector",
    ]
    expected = [
        ("AAA", at("11:01"), 1, 12.0, None, 400, 4, None),
        ("AAA", at("12:00"), 2, 7.0, None, 500, 5, "Banks"),
        (None, at("11:01"), 1, 10.0, 10.0, 200, 2, "Banks"),
        (None, at("12:00"), 2, 7.0, 10.0, 300, 3, "Banks"),
        ("", at("11:01"), 1, 10.0, 10.0, None, 1, "Banks"),
    ]
    assert_same_rows(
        feed_audit.build_bar_versions(messages_df).select(*columns), expected
    )


def _make_topic_with_late_ticks(spark):
    """Build topic messages in which two bars have late ticks and 102 others do not."""
    other_trades = [make_trade("11:20", symbol=str(n)) for n in range(100)]
    late_trades = [
        make_trade("11:00:01", 7.0),
        *[make_trade("11:00:30", symbol=None)] * 2,
    ]
    messages_df = make_messages_df(spark, EDGE_CASE_PAYLOADS, sent_at="11:01")
    later_slots = [
        [make_trade("11:00:50", 8.0), *other_trades],
        [*late_trades, make_trade("11:21")],
    ]
    for slot_no, trades in enumerate(later_slots, 1):
        metadata = {"first_offset": 1000 * slot_no, "sent_at": f"11:2{slot_no}"}
        messages_df = messages_df.union(
            make_messages_df(spark, map(tick_json, trades), **metadata)
        )
    return messages_df


def test_recompute_skips_bars_without_late_ticks(spark, monkeypatch):
    recomputed_symbols = set()
    original_bars_per_slot = feed_audit._bars_per_slot

    def spy_bars_per_slot(df):
        recomputed_symbols.update(collect_values(df.select("symbol")))
        return original_bars_per_slot(df)

    monkeypatch.setattr(feed_audit, "_bars_per_slot", spy_bars_per_slot)
    feed_audit.recompute_late_bars(_make_topic_with_late_ticks(spark))
    assert recomputed_symbols == {"AAA", None}


@pytest.mark.parametrize("buckets", [1, 4, 2**20])
def test_recompute_counts_edge_case_and_duplicate_ticks_despite_bucket_collisions(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(feed_audit, "BAR_BUCKETS", buckets)
    recomputed_df = feed_audit.recompute_late_bars(_make_topic_with_late_ticks(spark))
    columns = [
        "symbol",
        "window_start",
        "open",
        "close",
        "volume",
        "trade_count",
        "late_ticks",
    ]
    expected = [
        ("AAA", at("11:00"), 7.0, 8.0, 600, 6, 1),
        (None, at("11:00"), 10.0, 10.0, 400, 4, 2),
    ]
    assert_same_rows(recomputed_df.select(*columns), expected)


@pytest.mark.parametrize(
    "values", [[], EDGE_CASE_PAYLOADS], ids=["no messages", "one slot"]
)
def test_recompute_returns_no_rows_without_late_ticks(spark, values):
    assert feed_audit.recompute_late_bars(make_messages_df(spark, values)).isEmpty()
