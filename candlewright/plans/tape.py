"""Reports on the trade tape: file processing, data quality and calendar coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlewright import schemas
from candlewright.jobs import tape as tape_jobs
from candlewright.operators import contracts, sessions, tape_lines, tape_quality, ticks
from candlewright.sources.datasets import MarketData
from candlewright.sources.store import Store
from candlewright.sources.tape_files import read_tape
from candlewright.streaming import runner
from candlewright.streaming.publisher import LINE_ORDER_SCHEMA, TapePublisher


def tape_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tape as time-ordered CSV and read it back.

    This format is used to share or replay the tape. All rows are kept, rows without a timestamp
    sort last, and timestamps are preserved as written.
    """
    output_path = Store.scratch(spark, "export").path("tape")
    report = tape_jobs.export_tape([MarketData(spark, data_dir).trades], output_path)
    return read_tape(spark, report.path)


def tape_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tape files as keyed messages and read them back as a consumer would.

    This is how trades enter the streaming pipeline. Lines that fail type validation are
    quarantined. Timestamps are passed through unvalidated, and values are not trimmed.
    """
    store = Store.scratch(spark, "publish")
    files = MarketData(spark, data_dir).tape_files
    topic = store.topic("ticks")
    publisher = TapePublisher(topic, store.rejected_lines)
    runner.wait(publisher.start(files, store.checkpoint("publish")))
    return ticks.decode_trades(topic.read(LINE_ORDER_SCHEMA)).select(
        *LINE_ORDER_SCHEMA,
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        *schemas.WIRE_TRADE,
    )


def publish_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tape files and return progress and throughput for each file.

    Each file gets one row per 50,000 messages and a final row with its failed line count. Elapsed
    seconds are measured from the start of publishing to the delivery that reached the count.
    """
    store = Store.scratch(spark, "publish-progress")
    files = MarketData(spark, data_dir).tape_files
    publisher = TapePublisher(
        store.topic("ticks"), store.rejected_lines, store.publish_progress
    )
    runner.wait(publisher.start(files, store.checkpoint("publish")))
    return store.publish_progress.read()


def tape_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tape lines that fail type validation, with the rejection reason.

    Run this on incoming files before publishing. A line must have nine fields, a symbol, integers
    for brokers and quantity, and plain decimals or empty values for rate and amount.
    """
    lines = MarketData(spark, data_dir).tape_files.read()
    return tape_lines.rejected_lines(tape_lines.validate_lines(lines))


def tape_files_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming files into the stored tape and return the result.

    The exchange corrects a trade by resending its contract number. The last line for each contract
    number replaces all matching stored rows; ``origin`` records each row's change type.
    """
    data = MarketData(spark, data_dir)
    store = Store.scratch(spark, "merge")
    tape_table = store.tape
    tape_jobs.load_tape(data.trades, tape_table)
    tape_jobs.merge_tape_files(data.tape_files.read(), tape_table, store.rejected_lines)
    return tape_table.read()


def replay_schedule(
    spark: SparkSession, data_dir: str, speed: float = tape_lines.REPLAY_SPEED
) -> DataFrame:
    """Compute each tape line's scheduled replay time, at 100x speed by default.

    Use this to pace a load test. Each file is replayed independently, and lines with unparsable or
    out-of-order timestamps add no delay.
    """
    return tape_lines.build_replay_schedule(
        MarketData(spark, data_dir).tape_files.read(), speed
    )


def replay_load(
    spark: SparkSession, data_dir: str, speed: float = tape_lines.REPLAY_SPEED
) -> DataFrame:
    """Simulate a replay's message rate, progress and backlog for a consumer at live throughput.

    Run this before a replay to check whether the bar stream will keep up.
    """
    return tape_lines.simulate_replay_load(replay_schedule(spark, data_dir, speed))


def tape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tape in a single row.

    Use this to profile a new tape: its size, distinct counts, time range, totals and first five
    contracts.
    """
    return tape_quality.summary(MarketData(spark, data_dir).trades)


def tape_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trades that fail data quality rules and list the violations per contract.

    The rules cover missing fields, the minimum lot size, self-trades, unknown brokers and symbols,
    incorrect amounts, weekend trades, and malformed or duplicate contract numbers.
    """
    data = MarketData(spark, data_dir)
    quarantine = Store.scratch(spark, "rules").violating_trades
    tape_jobs.validate_tape(data.trades, data.brokers, data.listings, quarantine)
    return tape_quality.count_violations(quarantine.read(), "contract_no")


def tape_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the deduplicated tape, with listed symbols and recomputed amounts.

    Use this for analyses that must not double-count trades. The latest record for each contract is
    kept, and rows without a listing, timestamp, rate or quantity are quarantined.
    """
    data = MarketData(spark, data_dir)
    store = Store.scratch(spark, "clean")
    clean_table = store.clean_tape
    tape_jobs.clean_tape(data.trades, data.listings, clean_table, store.unusable_trades)
    return clean_table.read()


def price_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced below half or above twice their base price.

    This catches misplaced decimal points. Prices exactly on a limit are valid, and unlisted symbols
    have no price band.
    """
    data = MarketData(spark, data_dir)
    return tape_quality.find_price_band_breaches(data.trades, data.listings)


def symbol_sector_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols and sectors on the tape that conflict with the listings.

    Bars take their sector from the trades, so these rows would split a symbol across two sectors
    on the dashboard.
    """
    data = MarketData(spark, data_dir)
    return tape_quality.find_sector_conflicts(data.trades, data.listings)


def contract_renumber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new contract numbers in time order within each day.

    Source numbers span several ranges, with gaps and duplicates. The new numbers form a single
    sequence across all symbols, starting at 1 each day.
    """
    return contracts.renumber_contracts(MarketData(spark, data_dir).trades)


def contract_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing ranges of contract numbers for each day.

    A gap in the sequence indicates trades that were executed but never delivered. Malformed numbers
    are ignored.
    """
    return contracts.find_sequence_gaps(MarketData(spark, data_dir).trades)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's trading calendar, marking which sessions the tape covers.

    The calendar does not account for holidays, so a ``missing`` day within the tape's date range
    is either a holiday or a lost delivery.
    """
    calendar = sessions.build_trading_calendar(spark)
    return sessions.compute_calendar_coverage(
        MarketData(spark, data_dir).trades, calendar
    )


def daily_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per session and flag days with unusually high or low counts.

    A weekday more than 20 percent from the mean often indicates a partial or duplicate delivery.
    """
    return sessions.compute_daily_counts(MarketData(spark, data_dir).trades)


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of trading activity across the session, in five-minute bins.

    The streaming pipeline must be sized for the peak load at market open and close.
    """
    return sessions.compute_intraday_profile(MarketData(spark, data_dir).trades)


def off_session_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades with timestamps outside market hours.

    These indicate clock errors or late reporting. The session's open and close times are inclusive.
    """
    return sessions.find_off_session_trades(MarketData(spark, data_dir).trades)
