"""Jobs that export, validate, clean and merge the trade tape."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from candlewright import schemas
from candlewright.functions import clock
from candlewright.operators import tape_lines, tape_quality
from candlewright.operators.joins import join_dimension
from candlewright.session import run_concurrently
from candlewright.sources import tape_files
from candlewright.sources.files import VersionedOutput
from candlewright.sources.table import Table, collect_distinct_days, is_scattered
from candlewright.sources.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """Output path and summary statistics of an export."""

    path: str
    rows: int
    first_time: str | None
    last_time: str | None
    columns: list[str]


def export_tape(trade_dfs: Iterable[DataFrame], output: str) -> ExportReport:
    """Union trades into one time-ordered CSV tape and publish it as a new version in ``output``.

    Each DataFrame may contain one or more days.
    """
    metrics = Observation()
    tape = tape_files.format_as_tape(reduce(DataFrame.unionByName, trade_dfs)).observe(
        metrics,
        count("*").alias("rows"),
        F.min("trade_time").alias("first_time"),
        F.max("trade_time").alias("last_time"),
    )
    path = VersionedOutput(tape.sparkSession, output).publish(
        partial(tape_files.write_tape, tape)
    )
    report = ExportReport(path, columns=tape.columns, **metrics.get)
    log.info("exported %s", report)
    return report


def validate_tape(
    trades: DataFrame, brokers: DataFrame, listings: DataFrame, quarantine: Table
) -> dict[str, int]:
    """Overwrite the quarantine table with invalid trades and return violation counts per rule."""
    quarantine.overwrite(tape_quality.violating_trades(trades, brokers, listings))
    violation_counts = dict(tape_quality.count_violations(quarantine.read()).collect())
    log.info("rows per broken rule: %s", violation_counts)
    return violation_counts


def clean_tape(
    trades: DataFrame, listings: DataFrame, clean: Table, quarantine: Table
) -> None:
    """Rebuild the clean tape and overwrite the quarantine table with the unusable trades."""
    matched = tape_quality.match_listings(trades, listings)
    writes = [
        partial(clean.overwrite, tape_quality.clean_trades(matched)),
        partial(quarantine.overwrite, matched.filter("not usable")),
    ]
    run_concurrently(trades.sparkSession, writes)


def load_tape(trades: DataFrame, tape: Table) -> None:
    """Overwrite the stored tape with typed trades."""
    scattered = is_scattered(trades, "trade_time")
    tape.overwrite(trades.withColumn("origin", lit("kept")), gather=scattered)


def merge_tape_files(lines: DataFrame, tape: Table, quarantine: Table) -> None:
    """Upsert incoming files into the tape, replacing all stored rows of each incoming contract.

    Only the day partitions that lose or gain rows are rewritten, all in a single commit.
    """
    validated = checkpoint_dataframe(tape_lines.validate_for_loading(lines))
    quarantine.upsert(tape_lines.rejected_lines(validated))
    incoming = checkpoint_dataframe(
        tape_lines.deduplicate_contracts(tape_lines.filter_valid_lines(validated))
    )
    incoming_keys = incoming.select("contract_no")

    snapshot = tape.snapshot()
    existing = snapshot.read().select("contract_no", "day")
    matched = checkpoint_dataframe(
        join_dimension(existing, incoming_keys, ["contract_no"], "left_semi").distinct()
    )
    days = collect_distinct_days(
        matched.select("day").union(incoming.select(clock.to_date("trade_time"))), "day"
    )
    replaced = matched.select("contract_no", lit("replaced").alias("origin")).distinct()
    upserts = incoming.join(replaced, "contract_no", "left").fillna("added", "origin")
    unchanged = join_dimension(
        snapshot.read(days),
        replaced.select("contract_no"),
        ["contract_no"],
        "left_anti",
    )
    tape.replace_days(
        unchanged.select(*schemas.TRADE, "origin").unionByName(upserts), days, snapshot
    )
