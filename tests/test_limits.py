"""Test that long ranges, huge amounts and crafted messages aren't silently truncated or accepted."""

import pytest
from building import (
    at,
    bar,
    make_bars_df,
    make_messages_df,
    tick_json,
    make_trade,
    make_trades_df,
)
from comparing import collect_rows, collect_values

from candlewright.jobs.bars import backfill_bars
from candlewright.operators import (
    dashboard,
    feed_audit,
    market_stats,
    rollups,
    series,
    ticks,
)


@pytest.mark.parametrize("chart", [dashboard.candles, dashboard.volume_bars])
def test_chart_includes_all_bars_in_lookback_window(spark, chart):
    times = [f"{hour}:{minute:02d}" for hour in (11, 12, 13) for minute in range(60)]
    recent_df = dashboard.filter_recent_bars(
        make_bars_df(spark, map(bar, times)), 2 * dashboard.PANEL_LOOKBACK
    )
    chart_rows = collect_rows(chart(recent_df, "AAA").select("row_no", "bar_time"))
    assert chart_rows == list(enumerate(map(at, times[-121:]), 1))


def test_backfill_sums_large_amounts_and_quarantines_bars_on_overflow(spark, store):
    amounts = {"11:00": 1e17, "11:01": -4e21, "11:02": 1e22, "11:03": 1e308}
    trades = [
        make_trade(t, quantity=10, amount=a)
        for t, large_amount in amounts.items()
        for a in (10.0, large_amount)
    ]
    backfill_bars(
        make_trades_df(spark, trades), store.minute_bars, store.unstorable_bars
    )
    stored_rows = collect_rows(
        store.minute_bars.read().orderBy("window_start").select("turnover", "vwap")
    )
    assert stored_rows == [pytest.approx((1e17, 5e15)), pytest.approx((-4e21, -2e20))]
    assert collect_values(store.unstorable_bars.read().select("turnover")) == [
        None,
        None,
    ]


def test_bar_aggregations_propagate_amount_overflow_as_null(spark):
    overflow_df = make_messages_df(spark, [tick_json(make_trade(amount=1e30))])
    valid_df = make_messages_df(spark, [tick_json(make_trade())], sent_at="11:01")
    assert (
        collect_values(
            feed_audit.build_bar_versions(overflow_df.union(valid_df)).select(
                "turnover"
            )
        )
        == [None] * 2
    )
    bars_df = make_bars_df(spark, [bar("11:00"), bar("11:01", turnover=1e30)])
    assert collect_values(rollups.roll_up(bars_df).select("turnover")) == [None]
    assert collect_values(
        series.compute_running_session_stats(bars_df).select("session_turnover")
    ) == [1000.0, None]
    assert (
        collect_values(market_stats.compute_sector_totals(bars_df).select("turnover"))
        == [None] * 4
    )


def test_messages_with_forged_end_marker_are_rejected(spark):
    # The suffixes are intentionally malformed.
    suffixes = [b',{"_end":true}] junk', b',{"_end":1}] junk', b"] junk"]
    messages_df = make_messages_df(
        spark, [tick_json(make_trade()) + suffix for suffix in suffixes]
    )
    assert (
        collect_values(ticks.find_invalid_messages(messages_df).select("reason"))
        == ["not_json_object"] * 3
    )
