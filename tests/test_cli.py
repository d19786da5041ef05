import pytest

from millwatch import cli
from millwatch.jobs.gauges import read_scrape
from millwatch.sinks.webhook import dry_run
from millwatch.sources.files import read_counts
from tests.helpers import add_file, message, payload, reading, rows


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.delenv(cli.WEBHOOK_VARIABLE, raising=False)
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root])


def test_pipeline_end_to_end(run, warehouse, tmp_path, monkeypatch, capsys):
    readings_dir = tmp_path / "readings"
    alerts_dir = tmp_path / "alerts"
    payloads = [
        payload(),
        payload(),
        payload(reading(second=10, sensor1=120.0)),
        payload(time='"2025-01-01 00:00:05"'),
    ]
    add_file(
        readings_dir,
        "sensor_messages",
        [message(*pair) for pair in enumerate(payloads)],
    )
    monkeypatch.setattr(cli, "_sender", lambda: dry_run)

    run("drop-resent", "--readings", readings_dir, "--once")
    run("land", "--readings", warehouse.unique_messages, "--once")
    run("classify", "--alerts", alerts_dir, "--once")
    run("relay", "--alerts", alerts_dir, "--once", "--pause", 0)
    run("repair")
    run("summarise-scheduled", "2024-12-31T16:10:00Z")
    run("export-gauges", "--prefix", "mill_")
    run("compact")
    run("merge-state", "first", warehouse.raw.path)
    run("keep-current", "recoveries", "--once")

    gauges = dict(rows(read_scrape(warehouse, "mill_"), "metric", "value"))
    assert len(gauges) == 12
    assert (gauges["sensor1"], gauges["error_rate_summary"]) == (120.0, 33.33)
    assert rows(warehouse.alert_deliveries.read(), "sensors_text") == [
        ("[120.0, 60.0, 70.0]",)
    ]
    assert warehouse.compacted_raw.read().count() == 3
    assert rows(warehouse.device_state.read(), "last_status") == [("ALERT",)]
    assert rows(warehouse.recoveries.read(), "escalated") == [(True,)]

    capsys.readouterr()
    run("inspect-status", "2025-01-01-00")
    run("inspect-summary", "2025010100")
    stdout = capsys.readouterr().out
    assert stdout.count("SUCCESS") == 2 and "33.33" in stdout


@pytest.mark.parametrize("command", ["summarise", "inspect-status", "inspect-summary"])
def test_invalid_hours_are_rejected(run, command, capsys):
    with pytest.raises(SystemExit):
        run(command, "2025023000")
    assert "2025023000" in capsys.readouterr().err


def test_relay_requires_webhook(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("relay", "--alerts", tmp_path)
    assert cli.WEBHOOK_VARIABLE in capsys.readouterr().err


def test_count_words(run, spark, tmp_path):
    (tmp_path / "text").write_text(" a b a\n")
    cli.main(
        [
            "count-words",
            str(tmp_path / "text"),
            str(tmp_path / "out"),
            "--spaces",
            "unicode",
        ]
    )
    assert dict(rows(read_counts(spark, str(tmp_path / "out")))) == {"a": 2, "b": 1}


def test_runs_query_by_name(run, spark, capture, tmp_path):
    cli.main(
        ["query", "poll_health_report", capture, "--output", str(tmp_path / "health")]
    )
    assert spark.read.parquet(str(tmp_path / "health")).count() == 100
