"""Tests for running corpus reports by name from the command line."""

from tallyrun.llm.__main__ import parse_arguments, run
from tests.compare import assert_same_rows
from tests.llm.corpus import write_data_dir


def test_writes_report_as_parquet(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, pages=[(1, "u", "<p>Hello")])
    output = str(tmp_path / "out")
    run(spark, parse_arguments([data_dir, "page_texts", "--output", output]))
    assert_same_rows(spark.read.parquet(output), [(1, "u", "Hello", 5)])
