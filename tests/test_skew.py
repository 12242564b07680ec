"""Test operators that split a skewed key across tasks against sequential reference results."""

from collections import Counter, defaultdict, deque
from datetime import timedelta
from itertools import pairwise
from random import Random
from statistics import fmean, pstdev

import pytest
from building import (
    at,
    bar,
    make_bars_df,
    make_df,
    make_tape_lines_df,
    tape_line,
    make_trade,
    make_trades_df,
)
from comparing import assert_same_rows, get_physical_plan, collect_rows, collect_values
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from candlewright.operators import (
    contracts,
    gaps,
    joins,
    networks,
    ordering,
    series,
    tape_lines,
    volume_clock,
)
from candlewright.session import using_defaults


@pytest.fixture(autouse=True)
def behave_as_on_large_data(spark):
    """Simulate large inputs, since Spark would otherwise use one task and one Arrow batch."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with using_defaults(spark, settings):
        yield


def _get_partition_sizes(df) -> list[int]:
    return collect_values(df.groupBy(spark_partition_id()).count().select("count"))


def _make_skewed_tape(num_trades: int) -> list[dict]:
    rng = Random(num_trades)
    return [
        make_trade(
            at("11:00") + timedelta(days=rng.choice([0, 0, 0, 1]), seconds=i // 3),
            rng.randint(900, 1100) / 100,
            rng.choice([1, 5, 10, 40, 150]),
            contract_no=f"20210104-{i:06d}",
            symbol=rng.choice(["HOT"] * 8 + ["AAA", "ZZZ"]),
            buyer=rng.choice([1, 1, 2, 3]),
            seller=rng.choice([1, 2, 2, 3]),
        )
        for i in range(num_trades)
    ]


def _sort_trades(trades: list[dict]) -> list[dict]:
    return sorted(trades, key=lambda row: (row["trade_time"], row["contract_no"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = when(col("id") % 10 < 7, 1).when(col("id") % 10 < 9, col("id"))
    fact_df = spark.range(4000, numPartitions=16).withColumn("key", join_key)
    dim_df = spark.range(0, 2000).selectExpr("id as key", "-id as value")
    salted_df = joins.salted_join(fact_df, dim_df, ["key"], how, rows_per_salt=100)
    assert_same_rows(salted_df, fact_df.join(dim_df, "key", how))
    assert max(_get_partition_sizes(salted_df)) < 1400


def test_only_small_dimensions_are_broadcast(spark, monkeypatch):
    fact_df = spark.range(10)
    dim_df = spark.range(100).withColumn("value", col("id"))
    assert "SortMergeJoin" not in get_physical_plan(
        joins.join_dimension(fact_df, dim_df, ["id"])
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert "SortMergeJoin" in get_physical_plan(
        joins.join_dimension(fact_df, dim_df, ["id"])
    )


def test_duplicate_sort_keys_are_balanced_across_slices(spark):
    duplicates_df = spark.range(8000, numPartitions=1).select(
        lit("same").alias("value")
    )
    slice_sizes = Counter(
        collect_values(
            ordering.sort_with_slice_id(duplicates_df, "value").select(
                ordering.SLICE_COLUMN
            )
        )
    )
    assert max(slice_sizes.values()) <= 2000


def test_sort_preserves_rows_when_shuffle_output_is_lost_midway(spark):
    duplicates_df = spark.range(6000, numPartitions=8).selectExpr(
        "id % 3 as value", "id % 7 as other"
    )
    sorted_rdd = ordering.sort_into_balanced_partitions(
        duplicates_df.repartition("other"), "value"
    ).rdd
    first_half = spark.sparkContext.runJob(sorted_rdd, list, list(range(4)))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    second_half = spark.sparkContext.runJob(sorted_rdd, list, list(range(4, 8)))
    assert Counter(map(tuple, first_half + second_half)) == Counter(
        collect_rows(duplicates_df)
    )


@pytest.mark.parametrize("max_rows", [499, 500])
def test_global_row_numbers_match_for_single_task_and_sliced_execution(
    spark, monkeypatch, max_rows
):
    monkeypatch.setattr(ordering, "MAX_ROWS_IN_TASK", max_rows)
    ranked_df = ordering.with_global_row_number(spark.range(500), desc("id"))
    assert ranked_df.dtypes == [("id", "bigint"), ("row_no", "int")]
    assert_same_rows(ranked_df, [(i, 500 - i) for i in range(500)])


def test_contract_numbers_are_consecutive_across_slices(spark):
    trades = _make_skewed_tape(600) + [make_trade()] * 300
    daily_counts, expected = Counter(), []
    for row in _sort_trades(trades):
        day = f"{row['trade_time']:%Y%m%d}"
        daily_counts[day] += 1
        expected.append(
            (f"{day}-{daily_counts[day]:06d}", row["contract_no"], row["trade_time"])
        )
    renumbered_df = contracts.renumber_contracts(
        make_trades_df(spark, [*trades, make_trade(None)])
    )
    assert_same_rows(renumbered_df.drop("sequence_no"), expected)


def test_missing_ranges_span_bitmap_words_and_slices(spark):
    rng = Random(2)
    numbers = [*rng.choices(range(-200, 900), k=1500), *range(1024, 1300), 10**17]
    rows = [{"key": "a", "number": number} for number in numbers] + [
        {"key": "b", "number": 5}
    ]
    observed_df = make_df(spark, rows, {"key": "string", "number": "bigint"})
    adjacent_pairs = pairwise(sorted(set(numbers)))
    assert_same_rows(
        gaps.find_missing_ranges(observed_df, "key", "number"),
        [
            ("a", low + 1, high - 1, high - low - 1)
            for low, high in adjacent_pairs
            if high > low + 1
        ],
    )


@pytest.mark.parametrize(
    ("size", "max_rows"), [(1, 0), (100, 0), (100, 200), (9000, 0)]
)
def test_volume_bars_continue_across_slices(spark, size, max_rows):
    trades = _make_skewed_tape(900)
    bars_by_symbol_day = defaultdict(list)
    for row in _sort_trades(trades):
        day_bars = bars_by_symbol_day[row["symbol"], row["trade_time"].date()]
        if not day_bars or sum(trade["quantity"] for trade in day_bars[-1]) >= size:
            day_bars.append([])
        day_bars[-1].append(row)
    bars_df = volume_clock.build_volume_bars(
        make_trades_df(spark, trades), size, max_rows
    )
    assert_same_rows(
        bars_df.select(
            "symbol", "trade_date", "bar_no", "open", "close", "trade_count"
        ),
        [
            (*key, bar_no, rows[0]["rate"], rows[-1]["rate"], len(rows))
            for key, day_bars in bars_by_symbol_day.items()
            for bar_no, rows in enumerate(day_bars, 1)
        ],
    )


def _make_long_bar_history() -> list[dict]:
    """Build two days of consecutive minute bars, followed by sparse bars weeks apart."""
    rng = Random(3)
    minute_offsets = [*range(2 * 1440), *range(5000, 2_000_000, 30_000)]
    start = at("00:00")
    return [
        bar(start + timedelta(minutes=n), rng.randint(0, 2000) / 100)
        for n in minute_offsets
    ]


def test_ema_and_rsi_carry_state_across_days(spark):
    history = _make_long_bar_history()
    fast_ema = slow_ema = prev_close = history[0]["close"]
    avg_gain = avg_loss = 0.0
    expected = []
    for bar_no, row in enumerate(history, 1):
        close = row["close"]
        fast_ema += (close - fast_ema) * 2 / 13
        slow_ema += (close - slow_ema) * 2 / 27
        avg_gain += (max(close - prev_close, 0) - avg_gain) / 14
        avg_loss += (max(prev_close - close, 0) - avg_loss) / 14
        prev_close = close
        rsi = 100 * avg_gain / (avg_gain + avg_loss) if bar_no > 14 else None
        expected.append(("AAA", row["window_start"], fast_ema, slow_ema, rsi))
    assert_same_rows(series.compute_ema_and_rsi(make_bars_df(spark, history)), expected)


def test_moving_average_lookback_spans_multiple_months(spark):
    history = _make_long_bar_history()
    window = deque(maxlen=20)
    expected = []
    for row in history:
        window.append(row["close"])
        upper_band = fmean(window) + 2 * pstdev(window) if len(window) == 20 else None
        expected.append((row["window_start"], upper_band))
    bands_df = series.compute_moving_average_bands(make_bars_df(spark, history))
    assert_same_rows(bands_df.select("window_start", "upper_band"), expected)


def test_replay_schedule_continues_across_file_slices(spark):
    times = [
        "11:00:00",
        "11:00:10",
        "11:00:05",
        None,
        "11:01:00",
        "11:01:01.500",
        "11:01:02",
    ]
    lines = [tape_line(make_trade(time)) for time in times]
    lines[5:5] = ["", "Page 1 of 2", "", ""]
    schedule_df = tape_lines.build_replay_schedule(
        make_tape_lines_df(spark, lines), speed=10, lines_per_slice=2
    )
    due_seconds = collect_values(schedule_df.orderBy("line_no").select("due_seconds"))
    assert due_seconds == pytest.approx([0, 1, 1, 1, 1, 1.15, 1.2])


def test_replay_backlog_matches_queue_simulation(spark):
    arrivals = {0: 9, 1: 5, 2: 1, 3: 7, 5: 2, 9: 6, 11: 3}
    rows = [
        {"file_name": "a", "due_seconds": 10.0 * n}
        for n in Counter(arrivals).elements()
    ]
    backlog, expected = 0, []
    for batch_no in range(12):
        backlog = max(backlog + arrivals.get(batch_no, 0) - 3, 0)
        expected.append((batch_no, backlog))
    schedule_df = make_df(spark, rows, {"file_name": "string", "due_seconds": "double"})
    load_df = tape_lines.simulate_replay_load(schedule_df, capacity=3).orderBy(
        "batch_no"
    )
    assert collect_rows(load_df.select("batch_no", "backlog")) == expected
    assert collect_values(load_df.select("percent_done"))[-1] == 100


@pytest.mark.parametrize("solve", [networks.flow_rank, networks.circular_groups])
def test_distributed_graph_algorithm_matches_single_task_result(spark, solve):
    edges_with_two_cycles = [
        (5, 2),
        (2, 7),
        (7, 5),
        (7, 1),
        (1, 4),
        (4, 1),
        (4, 3),
        (6, 5),
    ]
    trades = [
        make_trade(seller=seller, buyer=buyer)
        for seller, buyer in edges_with_two_cycles
    ]
    trades += [
        trades[3],
        make_trade(symbol="BBB"),
        make_trade(symbol="BBB", buyer=2, seller=1),
    ]
    trades_df = make_trades_df(spark, trades)
    assert_same_rows(solve(trades_df, max_brokers=3), solve(trades_df))
