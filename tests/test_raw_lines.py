"""Tests for jobs on raw lines. Any JSON object is a record, and results are independent of line order and file layout."""

import json
import math

import pyarrow as pa
import pytest

from loglantern.classifier import jobs
from loglantern.classifier.model import load_deployed_model, save_model
from loglantern.errors import InputError
from loglantern.ingest.queries import strict_upload_check
from loglantern.operators.sampling import sample_rows, with_held_out
from loglantern.reports.queries import dashboard_report
from loglantern.sources.json_lines import open_logs, read_logs_inferred
from tests.support import make_logs_df, collect_tuples


def _write_files(path, *files):
    path.mkdir()
    for index, lines in enumerate(files):
        (path / f"{index}.json").write_text("\n".join(lines) + "\n")
    return str(path)


def _parse_json_object(line):
    try:
        return parsed if isinstance(parsed := json.loads(line), dict) else None
    except ValueError:
        return None


@pytest.mark.parametrize("opener", [open_logs])
def test_samples_and_splits_are_independent_of_line_order_and_file_layout(
    spark, tmp_path, monkeypatch, opener
):
    monkeypatch.setattr("loglantern.operators.sampling.COPIES_PER_STRETCH", 7)
    lines = [json.dumps({"endpoint": f"/{n}", "label": n % 2}) for n in range(60)]
    lines += [lines[0]] * 20 + ['{"log_id": 700, "label": 0}']

    def sample_and_split(name, *files):
        logs = opener(spark, _write_files(tmp_path / name, *files)).select(
            "log_id", "endpoint", "label"
        )
        return set(collect_tuples(sample_rows(logs, 10, len(lines)))), set(
            collect_tuples(with_held_out(logs, "label"))
        )

    sample, split = sample_and_split("whole", lines)
    assert sample_and_split("cut", lines[:30:-1], lines[30::-1]) == (sample, split)
    assert len({row[0] for row in split}) == len(lines) and 700 in {
        row[0] for row in split
    }


def test_model_and_predictions_cannot_overwrite_log_table(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "logs")
    model = load_deployed_model(spark, awkward_dir)
    make_logs_df(spark, [{}]).write.parquet(path)
    for overwrite in (
        lambda: save_model(spark, model, path),
        lambda: jobs.score_all(spark, path, model, path),
    ):
        with pytest.raises(InputError, match="another kind of table"):
            overwrite()
    assert spark.read.parquet(path).count() == 1


def test_schema_inference_handles_all_corrupt_input_and_rejects_case_conflicts(
    spark, tmp_path
):
    assert collect_tuples(
        read_logs_inferred(spark, _write_files(tmp_path / "bad", ["{broken", " "]))
    ) == [("{broken",)]
    with pytest.raises(InputError, match="Cannot infer"):
        read_logs_inferred(
            spark, _write_files(tmp_path / "clash", ['{"user": "a", "User": "b"}'])
        )
