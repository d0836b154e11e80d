"""Tests for job execution options and the command-line interface."""

import csv
import json
import re
from math import sqrt
from statistics import mean

import pytest

from tallyrun import cli
from tallyrun.jobs import queries
from tallyrun.plans.options import ExecutionOptions
from tallyrun.sources.files import list_names
from tallyrun.sources.tables import read_table
from tallyrun.uploads.ingest import IngestedLines
from tallyrun.uploads.sql import INGESTED_LINES
from tests.compare import assert_matches_sql


def is_cache_empty(spark):
    return spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_repartition_takes_precedence_over_coalesce(spark):
    partitioned_df = ExecutionOptions(repartition=5, coalesce=2).lay_out(
        spark.range(100)
    )
    assert partitioned_df.rdd.getNumPartitions() == 5


def test_cli_rejects_conflicting_options_at_parse_time(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["report", "anywhere", "--repartition", "8", "--aqe"])
    assert "choose one" in capsys.readouterr().err


def test_cli_runs_query_by_name(spark, tiny_dir, tmp_path):
    args = cli.parse_arguments(
        ["query", tiny_dir, "step_row_counts", "--output", str(tmp_path)]
    )
    args.run(spark, args)
    assert spark.read.parquet(f"{tmp_path}/step_row_counts").count() == 7


def test_cli_persists_job_tables_between_runs(spark, tiny_dir, tmp_path):
    args = cli.parse_arguments(
        ["query", tiny_dir, "csv_ingest_job", "--store", str(tmp_path)]
    )
    for _ in range(2):
        args.run(spark, args)
    assert_matches_sql(
        IngestedLines(spark, str(tmp_path)).outcomes(), tiny_dir, INGESTED_LINES
    )
    with pytest.raises(SystemExit):
        cli.parse_arguments(
            ["query", tiny_dir, "payment_mix", "--store", str(tmp_path)]
        )
