"""Tests that the CLI writes job output and reports errors clearly."""

from loglantern.llm.command import main
from tests.support import read_table_rows


def test_writes_output_and_refuses_to_overwrite(spark, sample_dir, tmp_path, capsys):
    output_path = str(tmp_path / "mix")
    assert main(["mix", sample_dir, output_path]) == 0
    assert (
        main(["lines", sample_dir, output_path]) == 1
        and "exists already" in capsys.readouterr().err
    )
    output_df = spark.read.parquet(output_path)
    assert "position" in output_df.columns and output_df.count() == len(
        read_table_rows(sample_dir, "documents")
    )


def test_missing_table_fails_with_single_line_error(spark, tmp_path, capsys):
    assert main(["secrets", str(tmp_path), str(tmp_path / "found")]) == 1
    (message,) = capsys.readouterr().err.splitlines()
    assert "documents" in message and not (tmp_path / "found").exists()
