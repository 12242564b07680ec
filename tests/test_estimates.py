"""Accuracy tests for sketches and models, which have no single exact expected result."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from building import at, bar, make_bars_df, make_trade, make_trades_df
from comparing import collect_rows, run_sql, collect_values
from candlewright.operators import fits, forecast
from candlewright.plans import trading

both_markets = pytest.mark.parametrize("market", ["sample", "awkward"])


def _is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@both_markets
def test_size_quantile_rank_error_is_within_half_a_percent(spark, markets, market):
    statement = (
        "SELECT symbol, list(quantity) FROM trades WHERE quantity > 0 GROUP BY 1"
    )
    sizes_by_symbol = dict(collect_rows(run_sql(statement, markets[market])))
    estimates = collect_rows(
        trading.approx_trade_size_quantiles(spark, markets[market])
    )
    assert {row[0] for row in estimates} == set(sizes_by_symbol) - {None}
    for symbol, count, max_size, *quantiles in estimates:
        sizes = np.array(sizes_by_symbol[symbol])
        assert (count, max_size) == (len(sizes), sizes.max())
        for prob, size in zip([0.5, 0.9, 0.99], quantiles):
            assert size in sizes
            assert (
                np.mean(sizes < size) <= prob + 0.005
                and np.mean(sizes <= size) >= prob - 0.005
            )


@both_markets
def test_broker_breadth_is_within_five_percent(spark, markets, market):
    statement = """
        SELECT broker, kind, CAST(start AS DATE), count(*), count(DISTINCT symbol)
        FROM trades, unnest(list_distinct([buyer, seller])) sides(broker), LATERAL (
            VALUES ('day', trade_time), ('week', date_trunc('week', trade_time)), ('all', NULL)
        ) periods(kind, start)
        WHERE symbol IS NOT NULL AND trade_time IS NOT NULL GROUP BY ALL
    """
    exact_counts = {
        row[:4]: row[4] for row in collect_rows(run_sql(statement, markets[market]))
    }
    estimates = collect_rows(trading.approx_broker_breadth(spark, markets[market]))
    assert len(estimates) == len(exact_counts)
    assert all(_is_within_tolerance(row[4], exact_counts[row[:4]]) for row in estimates)


def _log_likelihood(samples: np.ndarray, a: float, b: float) -> float:
    log_normalizer = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return (
        log_normalizer
        + (a - 1) * np.log(samples).mean()
        + (b - 1) * np.log1p(-samples).mean()
    )


def test_fitted_beta_parameters_maximize_likelihood(spark):
    rng, session_ms = Random(4), 14_400_000
    shapes = {
        "U": (0.7, 0.7),
        "EDGES": (0.1, 0.15),
        "EARLY": (0.6, 40),
        "NOON": (90, 60),
    }
    offsets_by_symbol = {
        symbol: [
            1 + int(rng.betavariate(*shape) * (session_ms - 2)) for _ in range(300)
        ]
        for symbol, shape in shapes.items()
    }
    offsets_by_symbol |= {
        "JUST": list(range(1000, 3_001_000, 100_000)),
        "THIN": list(range(1, 30)) * 9,
    }
    trades = [
        make_trade(at("11:00") + timedelta(milliseconds=offset_ms), symbol=symbol)
        for symbol, offsets in offsets_by_symbol.items()
        for offset_ms in [0, session_ms, *offsets]
    ]
    fitted_rows = collect_rows(fits.fit_intraday_beta(make_trades_df(spark, trades)))
    assert {row[0] for row in fitted_rows} == {*shapes, "JUST"}
    for symbol, count, a, b in fitted_rows:
        samples, scale_factors = np.array(offsets_by_symbol[symbol]) / session_ms, (
            0.9995,
            1,
            1.0005,
        )
        assert count == len(samples)
        log_likelihoods = [
            _log_likelihood(samples, a * i, b * j)
            for i in scale_factors
            for j in scale_factors
        ]
        assert _log_likelihood(samples, a, b) == max(log_likelihoods)


@pytest.mark.parametrize(
    "times", [["11:00"], ["11:00"] * 5, ["11:00", "11:00", "14:00"]]
)
def test_small_input_yields_one_cluster_per_distinct_profile(spark, times):
    trades = [
        make_trade(time, symbol=str(index)) for index, time in enumerate(times)
    ] * 30
    labels = collect_values(
        fits.cluster_intraday_profiles(make_trades_df(spark, trades)).select(
            "cluster_no"
        )
    )
    assert (len(labels), len(set(labels))) == (len(times), len(set(times)))


def test_forecast_has_no_leakage_from_current_or_future_bars(spark):
    rng = Random(5)
    history = [
        bar(
            at("11:00") + timedelta(days=day, minutes=minute),
            volume=rng.randint(-5, 900),
        )
        for day in range(3)
        for minute in range(0, 200, 7)
    ]
    perturbed_history = history[:-5] + [
        row | {"volume": 10**12} for row in history[-5:]
    ]
    before, after = (
        collect_values(
            forecast.forecast_last_session(make_bars_df(spark, rows))
            .orderBy("window_start")
            .select("predicted_volume")
        )
        for rows in (history, perturbed_history)
    )
    assert after[:-4] == pytest.approx(before[:-4])
    assert after[-4:] != pytest.approx(before[-4:])
