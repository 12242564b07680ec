from random import Random

import pytest
from building import at, bar, make_bars_df, make_trade, make_trades_df
from comparing import assert_same_rows, collect_rows

from candlewright.operators import bars, market_stats, rollups

TAPE = [
    make_trade("11:00:30", 10.0, 100, contract_no="20210104-000002"),
    make_trade("11:00:10", 9.5, 50, contract_no="20210104-000001"),
    make_trade("11:00:30", 11.0, 10, contract_no="20210104-000003"),
    make_trade("11:04:59.999", 12.0, 20),
    make_trade("11:05", 8.0, 30),
    make_trade("11:00", 5.0, 0, symbol="BBB"),
    make_trade(None, 99.0),
]


@pytest.mark.parametrize("seed", range(3))
def test_minute_bars_are_independent_of_input_order(spark, seed):
    shuffled_df = make_trades_df(
        spark, Random(seed).sample(TAPE, len(TAPE))
    ).repartition(seed + 1)
    assert_same_rows(
        bars.build_time_bars(shuffled_df).drop("sector"),
        [
            (
                "AAA",
                at("11:00"),
                at("11:01"),
                9.5,
                11.0,
                9.5,
                11.0,
                160,
                1585.0,
                3,
                9.91,
            ),
            (
                "AAA",
                at("11:04"),
                at("11:05"),
                12.0,
                12.0,
                12.0,
                12.0,
                20,
                240.0,
                1,
                12.0,
            ),
            ("AAA", at("11:05"), at("11:06"), 8.0, 8.0, 8.0, 8.0, 30, 240.0, 1, 8.0),
            ("BBB", at("11:00"), at("11:01"), 5.0, 5.0, 5.0, 5.0, 0, 0.0, 1, None),
        ],
    )


def test_five_minute_rollup_recomputes_vwap(spark):
    assert_same_rows(
        rollups.roll_up(bars.build_time_bars(make_trades_df(spark, TAPE))).drop(
            "sector"
        ),
        [
            ("AAA", at("11:00"), 9.5, 12.0, 9.5, 12.0, 180, 1825.0, 4, 1825 / 180),
            ("AAA", at("11:05"), 8.0, 8.0, 8.0, 8.0, 30, 240.0, 1, 8.0),
            ("BBB", at("11:00"), 5.0, 5.0, 5.0, 5.0, 0, 0.0, 1, None),
        ],
    )


def test_open_and_sector_come_from_first_trade_even_if_null(spark):
    trades = [make_trade("11:00:02", 7.0), make_trade("11:00:01", None, sector=None)]
    bars_df = bars.build_time_bars(make_trades_df(spark, trades))
    result_df = bars_df.select(
        "open", "close", "sector", "turnover", "vwap", bars.is_valid_bar()
    )
    assert collect_rows(result_df) == [(None, 7.0, None, 700.0, 3.5, False)]


@pytest.mark.parametrize(
    ("now", "start", "end"), [("13:37", "12:40", "13:30"), ("13:35", "12:35", "13:30")]
)
def test_refresh_range_covers_only_complete_buckets(now, start, end):
    assert rollups.get_refresh_range(at(now)) == (at(start), at(end))


def test_rollup_drift_detects_different_missing_and_extra_buckets(spark):
    previous_df = make_bars_df(spark, [bar("11:00"), bar("11:05"), bar("11:15")])
    current_df = make_bars_df(
        spark, [bar("11:00"), bar("11:05", high=11.0), bar("11:10", volume=7)]
    )
    assert_same_rows(
        rollups.find_rollup_drift(current_df, rollups.roll_up(previous_df)).drop(
            "symbol"
        ),
        [
            (at("11:05"), "different", 100, 100),
            (at("11:10"), "missing", None, 7),
            (at("11:15"), "extra", 100, None),
        ],
    )


def test_market_breadth_forward_fills_inactive_symbols_within_day(spark):
    history = [
        bar("11:00", 11.0, open=10.0),
        bar("11:01", 5.0, symbol="BBB"),
        bar("11:07", 9.0),
        bar("2021-01-05 11:00", 9.0),
    ]
    assert_same_rows(
        market_stats.compute_market_breadth(make_bars_df(spark, history)),
        [
            (at("11:00"), 1, 0, 0),
            (at("11:01"), 1, 0, 1),
            (at("11:07"), 0, 1, 1),
            (at("2021-01-05 11:00"), 0, 0, 1),
        ],
    )
