import shlex
import signal

import pytest
from building import tape_line, make_trade
from comparing import collect_rows

from candlewright.cli import main
from candlewright.plans.catalog import discover_reports
from candlewright.sources.topics import FolderTopic


@pytest.fixture
def run(spark, store, markets, tmp_path, capsys):
    """Provide a CLI runner that expands STORE, DATA and WORK to paths and returns stdout."""
    paths = {"STORE": store.root, "DATA": markets["awkward"], "WORK": str(tmp_path)}

    def run_command(command: str) -> str:
        for placeholder, path in paths.items():
            command = command.replace(placeholder, path)
        assert main(shlex.split(command)) == 0
        return capsys.readouterr().out

    return run_command


def test_pipeline_stages_run_from_csv_to_dashboard(spark, run, store, tmp_path):
    (tmp_path / "tape.csv").write_text(
        "\n".join(tape_line(make_trade(t)) for t in ("11:00", "11:20"))
    )
    assert "sent 2" in run(
        "publish-tape --tape WORK/tape.csv --target WORK/ticks --store STORE"
    )
    assert "AAA" in run(
        "stream-bars --source WORK/ticks --target WORK/bars --checkpoint WORK/state --console"
    )
    assert "upserted 2" in run(
        "sink-bars --source WORK/bars --store STORE --progress WORK/log"
    )
    assert len(list((tmp_path / "log").glob("*.json"))) == 1

    run("refresh-rollup --store STORE")
    assert "missing" in run("audit-rollup --store STORE --repair")
    assert "missing" not in run("audit-rollup --store STORE")

    run("refresh-dashboard --store STORE --symbol AAA --output WORK/panels")
    assert (
        spark.read.parquet(f"{tmp_path}/panels/edition-00000001/candles").count() == 2
    )
    assert "11:20" in run("panel --store STORE --panel candles --symbol AAA")
    assert "11:20" not in run("panel --store STORE --panel candles --symbol BBB")
    run("poll-dashboard --store STORE --symbol AAA")
    assert store.dashboard_polls.read().first().candles == 2
    statement = "SELECT sum(volume) AS shares FROM ohlcv_5min WHERE symbol = :symbol"
    run(
        f"sql --store STORE --statement '{statement}' --param symbol AAA --save-to WORK/answer"
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/answer")) == [(200,)]


def test_run_chain_accepts_exported_tape(run, store, tmp_path):
    run("export-tape --days DATA/trades.parquet --output WORK/export")
    run(
        "run-chain --tape WORK/export/edition-00000001 --store STORE --progress WORK/log"
    )
    assert len(list((tmp_path / "log").glob("*/*.json"))) == 3
    assert not store.minute_bars.read().isEmpty()
    assert (
        store.rejected_lines.read()
        .filter("reason in ('field_count', 'bad_decimal')")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("validate-tape --data DATA", "violating_trades"),
        ("clean-tape --data DATA", "clean_tape"),
        ("load-tape --trades DATA/trades.parquet", "tape"),
        ("merge-tape --tape DATA/tape_lines.parquet", "tape"),
        ("quarantine-ticks --source DATA/tick_messages.parquet", "faulty_ticks"),
        ("backfill-bars --trades DATA/trades.parquet", "minute_bars"),
    ],
)
def test_job_populates_target_table(run, store, line, table):
    run(f"{line} --store STORE")
    assert not getattr(store, table).read().isEmpty()


def test_maintenance_commands_run_on_loaded_bars(run, store):
    run("load-bars --history DATA/minute_bars.parquet --store STORE")
    run("rebuild-rollup --store STORE")
    assert "day=2020-12-31" in run("compact-bars --store STORE")
    run("republish-bars --store STORE --target STORE/topics/again")
    assert store.topic("again").read().count() == store.minute_bars.read().count()
    assert "repaired" in run(
        "repair-bars --source DATA/tick_messages.parquet --target WORK/bars"
    )


@pytest.mark.parametrize(
    "command",
    [
        "closed-bars --lateness-minutes 1",
        "archive-ticks",
        "round-trips",
        "price-alerts --listings DATA/listings.parquet",
        "monitor --monitor day-quotes",
    ],
)
def test_streaming_command_writes_parquet_output(run, tmp_path, command):
    run(
        f"{command} --source DATA/tick_messages.parquet --output WORK/out --checkpoint WORK/state"
    )
    assert list((tmp_path / "out").rglob("*.parquet"))


def test_reports_can_be_listed_and_run(run):
    assert [line.split()[0] for line in run("list-reports").splitlines()] == list(
        discover_reports()
    )
    assert "ZQRT" in run("report --name dashboard_symbols --data DATA")


def test_report_applies_and_validates_parameters(run, markets, capsys):
    assert (
        "AAA"
        in run("report --name dashboard_refresh --data DATA --param symbol AAA")[:400]
    )
    schedule_command = "report --name replay_schedule --data DATA"
    assert run(f"{schedule_command} --param speed 0.5") != run(schedule_command)
    for name, expected_error in {
        "colour": "this report has: speed",
        "speed": "must be a float",
    }.items():
        command = schedule_command.replace("DATA", markets["empty"])
        assert main([*command.split(), "--param", name, "red"]) == 1
        assert expected_error in capsys.readouterr().err


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_live_run_after_current_batch(
    spark, store, tmp_path, monkeypatch, number
):
    original_publish = FolderTopic.publish

    def signal_and_publish(*args) -> None:
        signal.raise_signal(number)
        original_publish(*args)

    monkeypatch.setattr(FolderTopic, "publish", signal_and_publish)
    tape_path = tmp_path / "tape.csv"
    tape_path.write_text(tape_line(make_trade()))
    path_args = [
        "--tape",
        str(tape_path),
        "--target",
        store.topic("ticks").address,
        "--store",
        store.root,
    ]
    assert main(["publish-tape", "--live", *path_args]) == 130
    assert not spark.streams.active
    assert store.topic("ticks").read().count() == 1


def test_missing_source_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(
            ["run-chain", "--tape", f"{tmp_path}/absent.csv", "--store", str(tmp_path)]
        )
        == 1
    )
    assert "absent.csv" in capsys.readouterr().err
