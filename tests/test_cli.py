"""End-to-end CLI tests, from publishing logs to writing predictions."""

import pytest

from loglantern.catalog import get_all_queries
from loglantern.cli import main
from loglantern.sources.tables import table_path


@pytest.fixture
def output_of(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_publish_report_train_and_score(spark, sample_dir, tmp_path, output_of):
    logs_dir, model_dir, predictions_dir = (
        str(tmp_path / name) for name in ("logs", "model", "predictions")
    )
    output_of("publish", table_path(sample_dir, "request_logs"), logs_dir)
    assert "2000.0" in output_of("dashboard", logs_dir)
    assert "weighted" in output_of("train", logs_dir, model_dir)
    assert "predicted_suspicious" in output_of(
        "check", logs_dir, model_dir, "--size", "100"
    )
    output_of("score", logs_dir, model_dir, predictions_dir)
    assert (
        spark.read.parquet(predictions_dir)
        .filter("true_label = predicted_label")
        .count()
        > 1_800
    )


def test_ingested_lines_can_be_published_reported_and_sampled(
    awkward_dir, tmp_path, output_of
):
    table_dir = tmp_path / "table"
    published_dir = tmp_path / "published"
    history_dir = tmp_path / "history"
    assert "bad_number" in output_of(
        "ingest",
        table_path(awkward_dir, "log_lines"),
        table_dir,
        tmp_path / "quarantine",
    )
    assert "count" in output_of("publish", table_dir, published_dir)
    output_of("daily-report", published_dir, history_dir, "--date", "2025-03-09")
    assert [path.name for path in history_dir.glob("log_date=*")] == [
        "log_date=2025-03-09"
    ]
    model_args = [
        table_path(awkward_dir, "model_terms"),
        "--stop-words",
        table_path(awkward_dir, "stop_words"),
    ]
    assert "SUSPICIOUS" in output_of("sample", published_dir, *model_args, "--size", 50)


def test_apply_uploads_is_idempotent(awkward_dir, tmp_path, output_of):
    first_output = output_of("apply-uploads", awkward_dir, tmp_path)
    assert (
        "2025-03-09" in first_output
        and output_of("apply-uploads", awkward_dir, tmp_path) == first_output
    )


def test_query_and_stream_commands_write_results(spark, awkward_dir, tmp_path, capsys):
    assert (
        main(["query", "top_endpoints", awkward_dir, "--output", str(tmp_path / "top")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    assert main(["stream", "sessions", awkward_dir, str(tmp_path / "live")]) == 0
    assert "started_at" in capsys.readouterr().out


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["dashboard", str(tmp_path / "absent")]) == 1
    assert "Cannot read" in capsys.readouterr().err


def test_list_prints_every_query_with_its_docstring(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert all(
        name in listing and query.__doc__ in listing
        for name, query in get_all_queries().items()
    )
