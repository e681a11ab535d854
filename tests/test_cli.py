"""End-to-end tests that invoke the CLI as a scheduler would."""

import json
from pathlib import Path

import pytest

from attemptlake import cli
from attemptlake.sources.api import HttpTransport
from tests.support.datasets import record


@pytest.fixture
def run(spark, lake, capsys):
    def invoke_cli(command, *args):
        exit_code = cli.main([command, "--lake", lake.root, *args])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return invoke_cli


def test_import_backfill_dashboard_and_export_end_to_end(
    run, lake, small_data, tmp_path
):
    history_path = f"{small_data}/attempts.parquet"
    sheet_path = f"{small_data}/report_sheet.parquet"
    _, (import_summary,) = run(
        "import", "--attempts", history_path, "--sheet", sheet_path
    )

    exit_code, summaries = run(
        "backfill", "--responses", f"{small_data}/api_responses.parquet"
    )
    assert exit_code == 1
    assert {summary["status"] for summary in summaries} == {
        "success",
        "extract_failed",
        "load_failed",
    }
    stored_cnt = import_summary["stored_cnt"] + sum(
        summary["inserted_cnt"] for summary in summaries
    )

    assert run("dashboard", "--first", "2025-12-01") == (0, [])
    cards_df = lake.cards.read().filter(
        "date_filter = 'all' and card = 'attempts_count'"
    )
    assert cards_df.selectExpr("sum(cnt)").first()[0] == stored_cnt

    assert run("export", "--out", str(tmp_path / "csv")) == (0, [])
    assert len(list(Path(tmp_path / "csv").glob("*.csv"))) == 1


def test_ingests_json_lines_and_recovers_repairable_records(run, lake, tmp_path):
    batch_metadata = {
        "batch_date": "2025-12-01",
        "received_at": "2025-12-01T12:00:00.000001",
    }
    lines = [
        json.dumps(
            {"src_pos": pos, "raw": json.dumps(record(attempt_type=attempt_type))}
            | batch_metadata
        )
        for pos, attempt_type in enumerate(["submit", "RUN", "draft"])
    ]
    (tmp_path / "raw.jsonl").write_text("\n".join(lines))
    expected = (0, [{"accepted": ["2025-12-01"], "refused": [], "inserted_cnt": 1}])
    assert (
        run("ingest", "--raw", str(tmp_path / "raw.jsonl"), "--format", "json")
        == expected
    )
    assert run("recover") == expected
    assert lake.quarantine.read().count() == 1


def test_load_fails_on_rejected_batch(run, small_data):
    exit_code, (summary,) = run(
        "load", "--staged", f"{small_data}/staged_attempts.parquet"
    )
    assert exit_code == 1
    assert summary["refused"]
    assert summary["inserted_cnt"]


def test_daily_fails_when_nothing_was_fetched(run):
    exit_code, (summary,) = run("daily", "--run-date", "2025-12-02")
    assert (exit_code, summary["request_cnt"]) == (1, 0)


def test_missing_client_key_prints_one_line_error(spark, lake, capsys, monkeypatch):
    monkeypatch.delenv(cli.CLIENT_KEY_VARIABLE, raising=False)
    assert cli.main(["daily", "--lake", lake.root, "--url", "https://api.example"]) == 1
    assert capsys.readouterr().err == "attemptlake: the client key must not be empty\n"


def test_stream_processes_available_data_and_stops(
    spark, run, lake, small_data, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    spark.read.parquet(f"{small_data}/staged_attempts.parquet").write.parquet(
        landing_dir
    )
    assert run("stream", "--job", "struggles", "--landing", landing_dir) == (0, [])
    assert spark.read.parquet(lake.path("streams/struggles/alerts")).count()


def test_ingest_stream_updates_dashboard_cards(spark, run, lake, small_data, tmp_path):
    landing_dir = str(tmp_path / "landing")
    spark.read.parquet(f"{small_data}/api_responses.parquet").write.parquet(landing_dir)
    assert run("stream", "--job", "ingest", "--landing", landing_dir) == (0, [])
    assert run("compact", "--rows-per-file", "20")[1][0]["rewritten"]
    card_total_df = (
        lake.cards.read().filter("card = 'attempts_count'").selectExpr("sum(cnt)")
    )
    assert card_total_df.first()[0] == lake.attempts.read().count() > 0


def test_lists_and_runs_queries(spark, small_data, capsys):
    assert cli.main(["query"]) == 0
    assert "daily_stats" in capsys.readouterr().out
    assert (
        cli.main(["query", "--name", "outcome_distribution", "--data", small_data]) == 0
    )
    assert "Успешно" in capsys.readouterr().out
    assert cli.main(["query", "--name", "unknown", "--data", small_data]) == 1
