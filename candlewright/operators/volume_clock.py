"""Build bars of roughly equal volume instead of equal duration.

Each bar boundary depends on the previous one, so the computation looks sequential, and the data is
skewed: one series (a symbol on one day) can be a third of the tape. However, a range of trades
depends on earlier trades only through the volume already in the open bar (its *fill*), which has
just ``size`` possible values. Series too large for one task are therefore processed as follows:

1. Split the sorted trades into equal-sized slices.
2. For each slice, build a transition table from *every* possible starting fill to its end state.
3. Chain the tables, with one lookup per slice, to resolve each slice's actual starting state.
4. Assign bar numbers in each slice independently, then aggregate the bars in Spark.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
)

from candlewright.operators import ordering
from candlewright.operators.bars import filter_priced_trades
from candlewright.operators.joins import process_by_key_size
from candlewright.operators.ordering import SLICE_COLUMN

SHARES_PER_BAR = 2000

_SERIES_KEY = ["symbol", "trade_date"]
_SORT_COLUMNS = [*_SERIES_KEY, "trade_time", "contract_no", "rate", "quantity"]
_SLICE_SERIES_KEY = [SLICE_COLUMN, *_SERIES_KEY]
_SERIES_DDL = "symbol string, trade_date date"
_SLICE_SERIES_DDL = f"{SLICE_COLUMN} int, {_SERIES_DDL}"


def build_volume_bars(
    trades: DataFrame,
    size: int = SHARES_PER_BAR,
    max_rows: int = ordering.MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Build bars per symbol and day, closing each once its volume reaches at least ``size``."""
    valid_trades = (
        filter_priced_trades(trades).filter(col("quantity") > 0).select(*_SORT_COLUMNS)
    )
    skewed_keys = (
        valid_trades.groupBy(*_SERIES_KEY)
        .count()
        .filter(col("count") > max_rows)
        .select(*_SERIES_KEY)
    )
    trades_with_state = process_by_key_size(
        valid_trades,
        skewed_keys,
        _init_day_partitions,
        partial(_init_slice_partitions, size=size),
    )
    numbered_trades = trades_with_state.mapInArrow(
        partial(_assign_bar_numbers, size=size),
        f"{_SERIES_DDL}, trade_time timestamp_ntz, rate double, quantity int, bar_no int",
    )
    return (
        numbered_trades.withColumn("place", monotonically_increasing_id())
        .groupBy(*_SERIES_KEY, "bar_no")
        .agg(
            F.min("trade_time").alias("first_time"),
            F.max("trade_time").alias("last_time"),
            min_by("rate", "place").alias("open"),
            F.max("rate").alias("high"),
            F.min("rate").alias("low"),
            max_by("rate", "place").alias("close"),
            F.sum("quantity").alias("volume"),
            count("*").alias("trade_count"),
        )
        .withColumn("complete", col("volume") >= size)
    )


def _init_day_partitions(trades: DataFrame) -> DataFrame:
    """Partition trades by symbol and day, sort them, and start each series with an empty bar."""
    sorted_trades = (
        trades.repartition(*_SERIES_KEY)
        .sortWithinPartitions(*_SORT_COLUMNS)
        .drop("contract_no")
    )
    return sorted_trades.withColumns({"fill": lit(0), "closed": lit(0)})


def _init_slice_partitions(trades: DataFrame, size: int) -> DataFrame:
    """Sort trades into slices and add each slice's starting fill and closed bar count."""
    sorted_trades = ordering.sort_with_slice_id(trades, *_SORT_COLUMNS).drop(
        "contract_no"
    )
    transitions = sorted_trades.select(*_SLICE_SERIES_KEY, "quantity").mapInArrow(
        partial(_compute_slice_transitions, size=size),
        f"{_SLICE_SERIES_DDL}, fill array<int>, closed array<int>",
    )
    # There is only one row per slice, so the unpartitioned window and the broadcast are cheap.
    start_states = (
        transitions.groupBy(*_SERIES_KEY)
        .applyInArrow(
            _resolve_slice_end_states, f"{_SLICE_SERIES_DDL}, fill int, closed int"
        )
        .withColumn(SLICE_COLUMN, lead(SLICE_COLUMN).over(Window.orderBy(SLICE_COLUMN)))
    )
    trades_with_state = sorted_trades.join(
        broadcast(start_states), _SLICE_SERIES_KEY, "left"
    )
    return trades_with_state.fillna(0, ["fill", "closed"]).drop(SLICE_COLUMN)


def _with_series_starts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a mask of the rows that start a series in the partition."""
    previous_key = None
    for batch in filter(len, batches):
        keys = batch.select(_SERIES_KEY)
        key_changes = pc.or_(*(pc.not_equal(key[1:], key[:-1]) for key in keys.columns))
        is_new_series = keys.slice(0, 1).to_pylist() != previous_key
        previous_key = keys.slice(len(batch) - 1).to_pylist()
        yield batch, np.append(
            is_new_series, key_changes.to_numpy(zero_copy_only=False)
        )


def _advance_bar_state(
    quantities: np.ndarray, fill: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ending fill and number of bars closed by these trades for each starting fill."""
    num_trades = len(quantities)
    cum_volume = np.append(0, np.cumsum(quantities, dtype=np.int64))
    # Link each possible bar start to the next bar's start, then use pointer jumping to converge.
    next_bar_start = np.searchsorted(cum_volume, cum_volume + size)
    closed_counts = (next_bar_start <= num_trades).astype(np.int64)
    jump = np.where(closed_counts, next_bar_start, np.arange(num_trades + 1))
    while not np.array_equal(jump[jump], jump):
        closed_counts = closed_counts + closed_counts[jump]
        jump = jump[jump]
    second_bar_start = np.searchsorted(cum_volume, size - fill)
    first_bar_closes = second_bar_start <= num_trades
    second_bar_start = np.minimum(second_bar_start, num_trades)
    return (
        np.where(
            first_bar_closes,
            cum_volume[num_trades] - cum_volume[jump[second_bar_start]],
            fill + cum_volume[num_trades],
        ),
        np.where(first_bar_closes, 1 + closed_counts[second_bar_start], 0),
    )


def _compute_slice_transitions(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the transition tables for a slice's last series.

    Only that series can continue into the next slice.
    """
    last_row = None
    for batch, is_series_start in _with_series_starts(batches):
        quantities = batch["quantity"].to_numpy()
        if is_series_start.any():
            quantities = quantities[np.flatnonzero(is_series_start)[-1] :]
            fill = np.arange(size)
            closed_counts = np.zeros(size, np.int64)
        fill, newly_closed = _advance_bar_state(quantities, fill, size)
        closed_counts += newly_closed
        last_row = batch.select(_SLICE_SERIES_KEY).slice(len(batch) - 1)
    if last_row is not None:
        list_type = pa.list_(pa.int32())
        last_row = last_row.append_column("fill", pa.array([fill], list_type))
        yield last_row.append_column("closed", pa.array([closed_counts], list_type))


def _resolve_slice_end_states(outcomes: pa.Table) -> pa.Table:
    """Chain one series' transition tables to get its end state in each slice where it is last."""
    outcomes = outcomes.sort_by(SLICE_COLUMN)
    fills, closed_counts = [0], [0]
    for fill_table, closed_table in zip(outcomes["fill"], outcomes["closed"]):
        closed_counts.append(closed_counts[-1] + closed_table[fills[-1]].as_py())
        fills.append(fill_table[fills[-1]].as_py())
    states = outcomes.select(_SLICE_SERIES_KEY).append_column(
        "fill", pa.array(fills[1:], pa.int32())
    )
    return states.append_column("closed", pa.array(closed_counts[1:], pa.int32()))


def _assign_bar_numbers(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    previous_state = 0, 0
    for batch, is_series_start in _with_series_starts(batches):
        fill, closed_counts = (
            np.where(is_series_start, batch[name].to_numpy(), 0)
            for name in ("fill", "closed")
        )
        if not is_series_start[0]:
            is_series_start[0], (fill[0], closed_counts[0]) = True, previous_state
        cum_volume = np.append(
            0, np.cumsum(batch["quantity"].to_numpy(), dtype=np.int64)
        )
        series_offsets = np.flatnonzero(is_series_start)
        series_ids = np.cumsum(is_series_start) - 1
        series_end = np.append(series_offsets[1:], len(batch))[series_ids]
        is_bar_start = _compute_reachable_mask(
            np.minimum(
                np.searchsorted(cum_volume, cum_volume[:-1] + size - fill), series_end
            )
        )
        opened_counts = np.cumsum(is_bar_start)
        bar_numbers = (
            opened_counts
            + (closed_counts + 1 - opened_counts)[series_offsets][series_ids]
        )

        last_bar_start = np.flatnonzero(is_bar_start)[-1]
        last_fill = fill[last_bar_start] + cum_volume[-1] - cum_volume[last_bar_start]
        previous_state = (
            (0, bar_numbers[-1])
            if last_fill >= size
            else (last_fill, bar_numbers[-1] - 1)
        )
        trades = batch.select([*_SERIES_KEY, "trade_time", "rate", "quantity"])
        yield trades.append_column("bar_no", pa.array(bar_numbers, pa.int32()))


def _compute_reachable_mask(next_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the rows reachable from the first row, using pointer jumping."""
    num_rows = len(next_indices)
    jump = np.append(next_indices, num_rows)
    reachable = np.arange(num_rows + 1) == 0
    while jump[0] < num_rows:
        reachable[jump[reachable]] = True
        jump = jump[jump]
    return reachable[:num_rows]
