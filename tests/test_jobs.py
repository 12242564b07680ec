import csv
from pathlib import Path

import pytest
from building import (
    at,
    bar,
    make_bars_df,
    make_df,
    make_tape_lines_df,
    on_the_wire,
    tape_line,
    make_trade,
    make_trades_df,
)
from comparing import assert_same_rows, get_physical_plan, collect_rows, collect_values

from candlewright import schemas
from candlewright.jobs import bars, dashboard, rollup, tape
from candlewright.operators import tape_lines
from candlewright.plans import bar_table, panels
from candlewright.session import using_defaults
from candlewright.sources.datasets import MarketData
from candlewright.sources.files import VersionedOutput
from candlewright.sources.tape_files import read_tape


def test_export_is_sorted_by_time_across_files(spark, tmp_path):
    monday_trades = [make_trade(f"11:{59 - n:02d}") for n in range(60)] + [
        make_trade(None)
    ]
    tuesday_trades = [
        make_trade("2021-01-05 09:00", contract_no=contract_no) for contract_no in "ba"
    ]
    with using_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report = tape.export_tape(
            [
                make_trades_df(spark, trades)
                for trades in (tuesday_trades, monday_trades)
            ],
            tmp_path,
        )
    files = sorted(Path(report.path).glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    sort_keys = [(row["trade_time"] or "last", row["contract_no"]) for row in rows]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)
    assert (report.rows, report.columns) == (len(rows), list(schemas.TRADE))
    assert (report.first_time, report.last_time) == (sort_keys[0][0], sort_keys[-2][0])


def test_export_round_trips_special_characters_and_replaces_previous_output(
    spark, tmp_path
):
    texts = [
        " a ",
        "a,b",
        '"',
        'say "hi"',
        "a\\",
        '\\"',
        "two\nlines",
        "a\r\nb",
        "#1",
        "é",
        "null",
    ]
    rows = [make_trade(contract_no=text, symbol=text, sector=text) for text in texts]
    rows.append(
        make_trade(None, None, None, symbol=None, buyer=2**40, amount=12345678901.23)
    )
    tape.export_tape([make_trades_df(spark, [make_trade()])], tmp_path)
    tape.export_tape([make_trades_df(spark, rows)], tmp_path)
    assert_same_rows(
        read_tape(spark, VersionedOutput(spark, tmp_path).current()),
        [tuple(on_the_wire(row).values()) for row in rows],
    )


def test_invalid_lines_report_first_failure_reason(spark):
    # The malformed lines are synthetic test data.
    cases = {
        tape_line(make_trade(sector='a, "b"', trade_time="soon", amount=None)): None,
        tape_line(make_trade(buyer=-(2**31))): None,
        tape_line(make_trade()) + ",": "field_count",
        tape_line(make_trade()).replace("Banks", '"Banks'): "field_count",
        tape_line(make_trade(symbol=None, buyer="x")): "no_symbol",
        tape_line(make_trade(buyer=None, amount="x")): "bad_integer",
        tape_line(make_trade(seller=2**31)): "bad_integer",
        tape_line(make_trade(seller=" 2")): "bad_integer",
        tape_line(make_trade(amount="1,000.00")): "bad_decimal",
        tape_line(make_trade(amount="Infinity")): "bad_decimal",
    }
    validated_df = tape_lines.validate_lines(
        make_tape_lines_df(spark, [",".join(schemas.TRADE), "", *cases])
    )
    assert dict(collect_rows(validated_df.select("line_text", "reason"))) == cases


def test_merge_moves_restated_contract_to_new_day_and_is_idempotent(spark, store):
    unchanged_trades = [make_trade("2021-01-06 11:00", contract_no="kept")] * 2
    restated_trade = make_trade("2021-01-05 11:00", 12.0)
    new_trade = make_trade(contract_no="added")
    tape.load_tape(
        make_trades_df(spark, [make_trade(), make_trade(None), *unchanged_trades]),
        store.tape,
    )
    lines_df = make_tape_lines_df(
        spark,
        [*map(tape_line, [make_trade(rate=11.0), restated_trade, new_trade]), "Page 1"],
    )
    for _ in range(2):
        tape.merge_tape_files(lines_df, store.tape, store.rejected_lines)
        merged_df = store.tape.read().drop("origin")
        assert_same_rows(
            merged_df,
            make_trades_df(spark, [*unchanged_trades, restated_trade, new_trade]),
        )
        assert collect_values(store.rejected_lines.read().select("line_text")) == [
            "Page 1"
        ]


def test_validation_and_cleaning_quarantine_invalid_trades(spark, store):
    trades_df = make_trades_df(
        spark,
        [make_trade(symbol=" aaa "), make_trade(None, quantity=5, contract_no="x")],
    )
    listings_df = make_df(
        spark, [{"symbol": "AAA", "sector": "Banks"}], schemas.LISTING
    )
    brokers_df = make_df(spark, [{"broker": 1}, {"broker": 2}], schemas.BROKER)
    violation_counts = tape.validate_tape(
        trades_df, brokers_df, listings_df, store.violating_trades
    )
    violated_rules = [
        "unlisted_symbol",
        "missing_field",
        "below_min_lot",
        "bad_contract_no",
    ]
    assert violation_counts == dict.fromkeys(violated_rules, 1)
    tape.clean_tape(trades_df, listings_df, store.clean_tape, store.unusable_trades)
    assert_same_rows(store.clean_tape.read(), make_trades_df(spark, [make_trade()]))
    assert collect_values(store.unusable_trades.read().select("reasons")) == [
        ["no_time"]
    ]


@pytest.mark.parametrize("faulty", [bar("11:00", 11.0), bar("11:01", sector=None)])
def test_load_bars_rejects_entire_input_on_null_value_or_duplicate_key(
    spark, store, faulty
):
    with pytest.raises(bars.UnloadableBarsError):
        bars.load_bars(make_bars_df(spark, [bar("11:00"), faulty]), store.minute_bars)
    assert store.minute_bars.read().isEmpty()


def test_bar_load_and_rollup_rebuild_are_idempotent(spark, store):
    history_df = make_bars_df(
        spark, [bar("11:00", ingested_at=at("11:02")), bar("2021-02-01 11:00")]
    )
    for _ in range(2):
        bars.load_bars(history_df, store.minute_bars)
        rollup.rebuild_rollup(store.minute_bars.read(), store.five_minute_bars)
    assert_same_rows(store.minute_bars.read().select(*history_df.columns), history_df)
    assert store.five_minute_bars.read().count() == 2


def test_backfill_overwrites_only_days_in_input(spark, store):
    table = store.minute_bars
    quarantine = store.unstorable_bars
    first_batch = [
        make_trade("11:00"),
        make_trade("2021-01-05 11:00", None),
        make_trade("2021-01-06 11:00"),
    ]
    second_batch = [make_trade("11:30", quantity=0), make_trade("2021-01-05 12:00")]
    for batch in (first_batch, second_batch):
        bars.backfill_bars(make_trades_df(spark, batch), table, quarantine)
    window_starts = sorted(collect_values(table.read().select("window_start")))
    assert window_starts == [at("2021-01-05 12:00"), at("2021-01-06 11:00")]
    assert collect_values(quarantine.read().select("window_start")) == [at("11:30")]


def test_rollup_refresh_overwrites_only_buckets_in_range(spark, store):
    times = ["12:35", "12:40", "13:29", "13:30"]
    rollup_table = store.five_minute_bars
    rollup.rebuild_rollup(
        make_bars_df(spark, map(bar, [*times, "13:00"])), rollup_table
    )
    bars.load_bars(
        make_bars_df(spark, [bar(time, volume=7) for time in times]), store.minute_bars
    )
    for _ in range(2):
        rollup.refresh_rollup_from_table(
            store.minute_bars, rollup_table, now=at("13:37")
        )
        volumes = collect_values(
            rollup_table.read().orderBy("window_start").select("volume")
        )
        assert volumes == [100, 7, 7, 100]


def test_dashboard_refresh_reads_all_panels_from_same_snapshot(spark, store):
    bars.load_bars(
        make_bars_df(spark, [bar("23:30"), bar("2021-01-05 00:10")]), store.minute_bars
    )
    snapshot = dashboard.StoredBarState(store)
    bars.load_bars(
        make_bars_df(spark, [bar("2021-01-05 00:11", symbol="NEW")]), store.minute_bars
    )
    panel_dfs = dashboard.refresh_dashboard(
        spark, snapshot, "AAA", store.path("panels")
    )
    assert len(panel_dfs) == 7
    assert (
        panel_dfs["health"].first().total_records == panel_dfs["candles"].count() == 2
    )
    assert collect_values(panel_dfs["symbols"].select("symbol")) == ["AAA"]


def test_symbol_parameter_is_safe_from_sql_injection(spark, store, markets):
    # Synthetic SQL injection payload.
    injection_payload = "x' OR '1'='1"
    bars.load_bars(make_bars_df(spark, [bar("11:00"), bar("12:01")]), store.minute_bars)
    statement = """
        SELECT window_start AS "time" FROM ohlcv_1min WHERE symbol = :symbol
        AND window_start + INTERVAL '1 hour' >= (SELECT max(window_start) FROM ohlcv_1min)
    """
    assert collect_values(dashboard.run_sql(store, statement, {"symbol": "AAA"})) == [
        at("12:01")
    ]
    assert dashboard.run_sql(store, statement, {"symbol": injection_payload}).isEmpty()
    assert panels.dashboard_candles(
        spark, markets["sample"], injection_payload
    ).isEmpty()


def test_panels_use_predicate_pushdown_and_column_pruning(spark, markets):
    volume_plan = get_physical_plan(
        panels.dashboard_volume_bars(spark, markets["sample"])
    )
    assert (
        "GreaterThanOrEqual(window_start" in volume_plan
        and "EqualTo(symbol,ZQRT)" in volume_plan
    )
    assert (
        "struct<symbol:string,window_start:timestamp_ntz,volume:bigint>" in volume_plan
    )
    for panel in (panels.dashboard_top_turnover, panels.dashboard_latest_bars):
        plan = get_physical_plan(panel(spark, markets["sample"]))
        assert (
            "TakeOrderedAndProject" in plan
            and "GreaterThanOrEqual(window_start" in plan
        )


@pytest.mark.parametrize("market", ["sample", "awkward"])
def test_republished_bars_read_back_unchanged(spark, markets, market):
    fields = [name for name in schemas.BAR if name != "window_end"]
    republished_df = bar_table.bar_message_encode(spark, markets[market]).filter(
        "msg_key = symbol"
    )
    stored_df = MarketData(spark, markets[market]).minute_bars
    assert_same_rows(republished_df.select(*fields), stored_df.select(*fields))
