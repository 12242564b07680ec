"""Command-line interface. Each command parses its arguments and runs one job, stream or report."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from functools import cache, partial
from threading import Event
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewright import market, schemas
from candlewright.jobs import bars, chain, dashboard, rollup, tape
from candlewright.operators import rollups, ticks
from candlewright.plans.catalog import discover_reports
from candlewright.session import build_session
from candlewright.sources.datasets import MarketData, read_parquet_with_schema
from candlewright.sources.store import Store
from candlewright.sources.tape_files import TapeSource
from candlewright.sources.topics import open_topic
from candlewright.sources.workspace import checkpoint_dataframe
from candlewright.streaming import (
    archive,
    bar_stream,
    monitors,
    polling,
    runner,
    surveillance,
)
from candlewright.streaming.bar_sink import BarSink, ForeignCheckpointError
from candlewright.streaming.progress import ProgressLog
from candlewright.streaming.publisher import TapePublisher

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

MAX_DISPLAY_ROWS = 50

_TOPIC_HELP = "kafka://host:port/name, or a folder"

_OPTIONS = {
    "store": dict(
        required=True, help="root folder of the tables, quarantines and checkpoints"
    ),
    "data": dict(required=True, help="market data folder"),
    "trades": dict(required=True, help="Parquet trades"),
    "days": dict(
        required=True, nargs="+", help="Parquet trades, one path or one for each day"
    ),
    "history": dict(required=True, help="Parquet one-minute bars"),
    "listings": dict(required=True, help="Parquet listings"),
    "tape": dict(
        required=True, help="CSV tape file, a folder of them, or Parquet tape lines"
    ),
    "source": dict(required=True, help=f"topic to read: {_TOPIC_HELP}"),
    "target": dict(required=True, help=f"topic to write: {_TOPIC_HELP}"),
    "tick-topic": dict(help=f"{_TOPIC_HELP}; default: a folder in the store"),
    "bar-topic": dict(help=f"{_TOPIC_HELP}; default: a folder in the store"),
    "output": dict(required=True, help="folder to write to"),
    "checkpoint": dict(
        required=True, help="folder for the stream's progress and state"
    ),
    "symbol": dict(required=True, help="symbol of the candle and volume panels"),
    "live": dict(
        action="store_true", help="keep running instead of ending with the backlog"
    ),
    "batch-size": dict(
        type=int, help="most messages (Kafka) or deliveries (folder) in a batch"
    ),
    "lateness-minutes": dict(
        type=float, help="how long a window waits for ticks; default: 10"
    ),
    "consumer": dict(
        default="bar-sink", help="name of the checkpoint; each topic needs its own"
    ),
    "progress": dict(help="folder that receives a progress report for each batch"),
    "log-progress": dict(
        action="store_true", help="record each file's milestones in the store"
    ),
    "panel": dict(required=True, choices=list(dashboard.PANELS), help="which panel"),
    "market-open": dict(metavar="HH:MM", help="opening bell; default: 11:00"),
    "market-close": dict(metavar="HH:MM", help="closing bell; default: 15:00"),
    "zone": dict(
        help="zone of the exchange clock, as an offset or a name; default: +05:45"
    ),
    "console": dict(action="store_true", help="also print the changed bars"),
    "drop-repeats": dict(
        action="store_true", help="count a trade that was sent twice once"
    ),
    "with-rollup": dict(
        action="store_true", help="keep the five-minute rollup in step"
    ),
    "now": dict(
        type=datetime.fromisoformat, help="exchange time; default: the newest bar's"
    ),
    "repair": dict(
        action="store_true", help="also recalculate the missing and different buckets"
    ),
    "cold-days": dict(
        type=int, default=bars.COLD_AFTER.days, help="age from which a day is cold"
    ),
    "save-to": dict(
        help="write the result to this new Parquet folder instead of printing it"
    ),
    "statement": dict(required=True, help="Spark SQL over ohlcv_1min and ohlcv_5min"),
    "param": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="set a parameter",
    ),
    "monitor": dict(
        required=True, choices=list(monitors.MONITORS_BY_NAME), help="which figures"
    ),
    "name": dict(
        required=True,
        choices=list(discover_reports()),
        metavar="NAME",
        help="see list-reports",
    ),
}
_MARKET_OPTIONS = ("market-open", "market-close", "zone")
_STREAM_OPTIONS = ("live", "batch-size", "progress")
_WINDOW_OPTIONS = (*_STREAM_OPTIONS, "lateness-minutes")

_commands: list[tuple[Command, Sequence[str]]] = []


class UsageError(ValueError):
    """Raised when a command's arguments are invalid or incompatible."""


_USER_ERRORS = (
    FileNotFoundError,
    ForeignCheckpointError,
    UsageError,
    bars.UnloadableBarsError,
    dashboard.BareDecimalError,
)


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _commands.append((command, options))
        return command

    return register


def _build_trigger_config(args: Arguments) -> runner.Pace:
    trigger = runner.LIVE_TRIGGER if args.live else runner.BACKLOG_TRIGGER
    if (minutes := getattr(args, "lateness_minutes", None)) is not None:
        trigger = replace(trigger, lateness=timedelta(minutes=minutes))
    return replace(
        trigger, batch_size=getattr(args, "batch_size", None) or trigger.batch_size
    )


@contextmanager
def _stop_on_signal() -> Iterator[Event]:
    """Request a graceful shutdown on SIGINT or SIGTERM instead of interrupting a Spark call."""
    stop_event = Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in signals
    }
    try:
        yield stop_event
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)
    if stop_event.is_set():
        raise KeyboardInterrupt


def _await_query(spark: SparkSession, args: Arguments, query: StreamingQuery) -> None:
    on_poll = (
        ProgressLog(spark, args.progress).record
        if args.progress
        else lambda query: None
    )
    with _stop_on_signal() as stop_event:
        runner.wait(query, on_poll=on_poll, stop=stop_event)


def _write_or_show(df: DataFrame, args: Arguments, in_full: bool = False) -> None:
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        df.show(df.count() if in_full else MAX_DISPLAY_ROWS, truncate=False)


@_register_command("days", "output")
def export_tape(spark: SparkSession, args: Arguments) -> None:
    """Export daily trades as a single time-ordered CSV tape."""
    daily_dfs = [
        read_parquet_with_schema(spark, path, schemas.TRADE) for path in args.days
    ]
    print(tape.export_tape(daily_dfs, args.output))


@_register_command("data", "store")
def validate_tape(spark: SparkSession, args: Arguments) -> None:
    """Quarantine trades that violate exchange rules and count the violations per rule."""
    data = MarketData(spark, args.data)
    store = Store(spark, args.store)
    print(
        tape.validate_tape(
            data.trades, data.brokers, data.listings, store.violating_trades
        )
    )


@_register_command("data", "store")
def clean_tape(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the clean tape with one validated row per contract."""
    data = MarketData(spark, args.data)
    store = Store(spark, args.store)
    tape.clean_tape(data.trades, data.listings, store.clean_tape, store.unusable_trades)


@_register_command("trades", "store")
def load_tape(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the stored tape with typed trades."""
    tape.load_tape(
        read_parquet_with_schema(spark, args.trades, schemas.TRADE),
        Store(spark, args.store).tape,
    )


@_register_command("tape", "store")
def merge_tape(spark: SparkSession, args: Arguments) -> None:
    """Merge incoming tape files into the stored tape by contract number."""
    store = Store(spark, args.store)
    tape.merge_tape_files(
        TapeSource(spark, args.tape).read(), store.tape, store.rejected_lines
    )


@_register_command("tape", "target", "store", "log-progress", "live", "progress")
def publish_tape(spark: SparkSession, args: Arguments) -> None:
    """Publish trades from new tape files as messages keyed by symbol."""
    source = TapeSource(spark, args.tape)
    store = Store(spark, args.store)
    progress_table = store.publish_progress if args.log_progress else None
    publisher = TapePublisher(
        open_topic(spark, args.target), store.rejected_lines, progress_table
    )
    _await_query(
        spark,
        args,
        publisher.start(
            source, store.checkpoint("publish-tape"), _build_trigger_config(args)
        ),
    )
    print(publisher.summary())


@_register_command(
    "source", "target", "checkpoint", "console", "drop-repeats", *_WINDOW_OPTIONS
)
def stream_bars(spark: SparkSession, args: Arguments) -> None:
    """Aggregate the trade topic into one-minute bars and publish each update."""
    outputs = [bar_stream.make_topic_output(open_topic(spark, args.target))]
    if args.console:
        outputs.append(bar_stream.to_console)
    source = open_topic(spark, args.source)
    query = bar_stream.start_minute_bars(
        source, outputs, args.checkpoint, _build_trigger_config(args), args.drop_repeats
    )
    _await_query(spark, args, query)


@_register_command("source", "store", "consumer", "with-rollup", *_STREAM_OPTIONS)
def sink_bars(spark: SparkSession, args: Arguments) -> None:
    """Upsert the bar topic into the bar table."""
    source = open_topic(spark, args.source)
    store = Store(spark, args.store)
    rollup_table = store.five_minute_bars if args.with_rollup else None
    sink = BarSink(store.minute_bars, store.refused_bar_messages, rollup_table)
    _await_query(
        spark,
        args,
        sink.start(
            source, store.checkpoint(args.consumer), _build_trigger_config(args)
        ),
    )
    print(sink.summary())


@_register_command("tape", "store", "tick-topic", "bar-topic", *_WINDOW_OPTIONS)
def run_chain(spark: SparkSession, args: Arguments) -> None:
    """Run every stage from tape files to the bar table."""
    topics = [
        name and open_topic(spark, name) for name in (args.tick_topic, args.bar_topic)
    ]
    stages = chain.build_tape_stages(
        TapeSource(spark, args.tape), Store(spark, args.store), *topics
    )
    get_progress_log = cache(partial(ProgressLog, spark))

    def record_progress(query: StreamingQuery) -> None:
        if args.progress:
            get_progress_log(f"{args.progress}/{query.name}").record(query)

    with _stop_on_signal() as stop_event:
        chain.run_stages(
            stages, _build_trigger_config(args), stop_event, record_progress
        )


@_register_command("source", "output", "checkpoint", *_WINDOW_OPTIONS)
def closed_bars(spark: SparkSession, args: Arguments) -> None:
    """Append finalized five-minute bars once the watermark has passed their window."""
    source = open_topic(spark, args.source)
    query = bar_stream.start_finalized_bar_stream(
        source, args.output, args.checkpoint, _build_trigger_config(args)
    )
    _await_query(spark, args, query)


@_register_command("source", "output", "checkpoint", *_STREAM_OPTIONS)
def archive_ticks(spark: SparkSession, args: Arguments) -> None:
    """Archive the trade topic as typed rows partitioned by trade date."""
    source = open_topic(spark, args.source)
    query = archive.start_tick_archive(
        source, args.output, args.checkpoint, _build_trigger_config(args)
    )
    _await_query(spark, args, query)


@_register_command("source", "store")
def quarantine_ticks(spark: SparkSession, args: Arguments) -> None:
    """Quarantine trade messages that the bar stream drops or only partially parses."""
    quarantine_table = Store(spark, args.store).faulty_ticks
    quarantine_table.upsert(
        ticks.find_invalid_messages(open_topic(spark, args.source).read())
    )
    quarantine_table.read().groupBy("reason").count().show()


@_register_command("source", "output", "checkpoint", *_WINDOW_OPTIONS)
def round_trips(spark: SparkSession, args: Arguments) -> None:
    """Append round-trip trades that two brokers reverse within five minutes."""
    source = open_topic(spark, args.source)
    query = surveillance.start_round_trips(
        source, args.output, args.checkpoint, _build_trigger_config(args)
    )
    _await_query(spark, args, query)


@_register_command("source", "listings", "output", "checkpoint", *_WINDOW_OPTIONS)
def price_alerts(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table of price band breaches by symbol and minute."""
    band_monitor = surveillance.price_band_monitor(
        read_parquet_with_schema(spark, args.listings, schemas.LISTING)
    )
    source = open_topic(spark, args.source)
    _await_query(
        spark,
        args,
        band_monitor.start(
            source, args.output, args.checkpoint, _build_trigger_config(args)
        ),
    )


@_register_command("monitor", "source", "output", "checkpoint", *_WINDOW_OPTIONS)
def monitor(spark: SparkSession, args: Arguments) -> None:
    """Stream metrics from the trade topic into a table and print them on completion."""
    selected_monitor = monitors.MONITORS_BY_NAME[args.monitor]
    source = open_topic(spark, args.source)
    _await_query(
        spark,
        args,
        selected_monitor.start(
            source, args.output, args.checkpoint, _build_trigger_config(args)
        ),
    )
    selected_monitor.read(spark, args.output).show(MAX_DISPLAY_ROWS, truncate=False)


@_register_command("history", "store")
def load_bars(spark: SparkSession, args: Arguments) -> None:
    """Load historical bars into the bar table."""
    history_df = read_parquet_with_schema(spark, args.history, schemas.BAR_HISTORY)
    bars.load_bars(history_df, Store(spark, args.store).minute_bars)


@_register_command("trades", "store")
def backfill_bars(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the bar table's daily partitions from typed trades."""
    trades_df = read_parquet_with_schema(spark, args.trades, schemas.TRADE)
    store = Store(spark, args.store)
    bars.backfill_bars(trades_df, store.minute_bars, store.unstorable_bars)


@_register_command("source", "target")
def repair_bars(spark: SparkSession, args: Arguments) -> None:
    """Recompute and publish bars affected by dropped late ticks."""
    source = open_topic(spark, args.source)
    target = open_topic(spark, args.target)
    print(f"repaired {bars.repair_late_bars(source.read(), target).count()} bars")


@_register_command("store", "target")
def republish_bars(spark: SparkSession, args: Arguments) -> None:
    """Republish all stored bars to a topic."""
    bars.publish_bars(
        Store(spark, args.store).minute_bars.read(), open_topic(spark, args.target)
    )


@_register_command("store", "cold-days")
def compact_bars(spark: SparkSession, args: Arguments) -> None:
    """Compact the bar table's cold partitions and print the superseded directories."""
    table = Store(spark, args.store).minute_bars
    bars.compact_history(table, timedelta(days=args.cold_days))
    print(*table.superseded_folders(), sep="\n")


@_register_command("store")
def rebuild_rollup(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the five-minute rollup from the full bar history."""
    store = Store(spark, args.store)
    rollup.rebuild_rollup(store.minute_bars.read(), store.five_minute_bars)


@_register_command("store", "now")
def refresh_rollup(spark: SparkSession, args: Arguments) -> None:
    """Refresh the last hour of the rollup. Intended to run every five minutes."""
    store = Store(spark, args.store)
    rollup.refresh_rollup_from_table(
        store.minute_bars, store.five_minute_bars, args.now
    )


@_register_command("store", "repair", "save-to")
def audit_rollup(spark: SparkSession, args: Arguments) -> None:
    """List rollup buckets that have drifted from the one-minute bars."""
    store = Store(spark, args.store)
    drift_df = checkpoint_dataframe(
        rollups.find_rollup_drift(
            store.minute_bars.read(), store.five_minute_bars.read()
        )
    )
    _write_or_show(drift_df, args)
    if args.repair:
        rollup.refresh_buckets(store.minute_bars, store.five_minute_bars, drift_df)


@_register_command("store", "symbol", "output")
def refresh_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write all dashboard panels from a single snapshot of the bar table."""
    snapshot = dashboard.StoredBarState(Store(spark, args.store))
    dashboard.refresh_dashboard(spark, snapshot, args.symbol, args.output)


@_register_command("store", "panel", "symbol", "save-to")
def panel(spark: SparkSession, args: Arguments) -> None:
    """Compute one dashboard panel from the bar table and output all of its rows."""
    snapshot = dashboard.StoredBarState(Store(spark, args.store))
    _write_or_show(
        dashboard.PANELS[args.panel](snapshot, args.symbol), args, in_full=True
    )


@_register_command("store", "symbol", "live")
def poll_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Log the panels' summary metrics to the store, once or every ten seconds."""
    store = Store(spark, args.store)
    if args.live:
        with _stop_on_signal() as stop_event:
            polling.poll_until(stop_event, store, args.symbol)
    else:
        polling.poll(store, args.symbol)


@_register_command("store", "statement", "param", "save-to")
def sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over the stored bars."""
    _write_or_show(
        dashboard.run_sql(Store(spark, args.store), args.statement, dict(args.param)),
        args,
    )


@_register_command("name", "data", "param", "save-to")
def report(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in report on a market data directory."""
    report_fn = discover_reports()[args.name]
    _write_or_show(
        report_fn(
            spark, args.data, **_parse_report_parameters(report_fn, dict(args.param))
        ),
        args,
    )


def _parse_report_parameters(
    report_fn: Callable, raw_params: dict[str, str]
) -> dict[str, object]:
    """Parse string parameters using the report function's type annotations."""
    declared_params = dict(list(inspect.signature(report_fn).parameters.items())[2:])
    parsers = {
        datetime: datetime.fromisoformat,
        bool: {"true": True, "false": False}.__getitem__,
    }
    parsed_params = {}
    valid_names = ", ".join(declared_params) or "none"
    for name, raw_value in raw_params.items():
        if name not in declared_params:
            raise UsageError(f"no parameter {name}; this report has: {valid_names}")
        param_type, *_ = get_args(declared_params[name].annotation) or [
            declared_params[name].annotation
        ]
        try:
            parsed_params[name] = parsers.get(param_type, param_type)(raw_value)
        except (KeyError, ValueError) as error:
            raise UsageError(
                f"{name} must be a {param_type.__name__}, not {raw_value!r}"
            ) from error
    return parsed_params


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "candlewright", description="Market-tick analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _commands:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*options, *_MARKET_OPTIONS):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    list_parser = subparsers.add_parser(
        "list-reports", help="List the ready-made reports."
    )
    list_parser.set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, report_fn in discover_reports().items():
            print(f"{name:32}{inspect.getdoc(report_fn).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlewright").setLevel(logging.INFO)
    market_conf = {
        market.OPEN_CONF_KEY: args.market_open,
        market.CLOSE_CONF_KEY: args.market_close,
        market.ZONE_CONF_KEY: args.zone,
    }
    spark = build_session()
    for key, value in market_conf.items():
        if value:
            spark.conf.set(key, value)
    try:
        args.command(spark, args)
    except _USER_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        print("stopped; run the same command again to resume", file=sys.stderr)
        return 130
    return 0
