"""Test run log storage, JSON import and export, and analyses that have no reference SQL."""

import json
import random
import shutil
from dataclasses import asdict
from datetime import datetime
from fractions import Fraction
from math import isnan, nan
from statistics import mean, variance
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader

from tallyrun.plans.options import ExecutionOptions
from tallyrun.plans.steps import REQUIRED_STEPS
from tallyrun.runs import exchange, history, queries, samples, sql, trimming
from tallyrun.runs.log import RunLog
from tallyrun.runs.selection import get_latest_runs
from tallyrun.sources.tables import read_table
from tests.compare import (
    assert_is_quantile,
    assert_matches_sql,
    assert_same_rows,
    query_rows,
)
from tests.failures import stopped_before_commit
from tests.odd_tables import at, write_tables


@pytest.fixture
def entries(spark, odd_dir):
    return read_table(spark, odd_dir, "run_entries")


def collect_sorted_row_reprs(df):
    return sorted(map(repr, df.collect()))


def test_option_effects_step_gains_and_cache_payoff_match_known_values(spark, tmp_path):
    def make_entry(entry_id, label, total_s, peak_mb, step_seconds):
        steps = {step: {"elapsed_s": elapsed} for step, elapsed in step_seconds.items()}
        return entry_id, label, at(entry_id), total_s, peak_mb, None, steps

    rows = [
        make_entry(1, "1M_a_baseline", 40.0, 100.0, {"3_filter": 5.0, "4_join": 20.0}),
        make_entry(
            2,
            "1M_a_cache",
            10.0,
            350.5,
            {"3_filter": 9.0, "3_cache": 4.0, "4_join": 2.0},
        ),
        make_entry(3, "1M_a_cache_broadcast", 20.0, None, {}),
        make_entry(4, "1M_b_baseline", 9.0, None, {"3_filter": 3.0, "4_join": 6.0}),
        make_entry(5, "1M_b_cache", 9.0, 80.0, {"3_cache": 7.0, "4_join": 1.0}),
    ]
    data_dir = write_tables(tmp_path, run_entries=rows)
    assert_same_rows(
        queries.option_effects(spark, data_dir),
        [("1M", "cache", 2, 1, 2.0), ("1M", "broadcast", 1, 0, 0.5)],
    )
    assert_same_rows(
        queries.step_gains(spark, data_dir).filter("saved_s <> 0"),
        [
            ("1M", "cache", "3_filter", 3, 2, 4.5, 4.0, -0.5),
            ("1M", "cache", "3_cache", 4, 2, 5.5, 0.0, -5.5),
            ("1M", "cache", "4_join", 5, 2, 1.5, 13.0, 11.5),
        ],
    )
    assert_same_rows(
        queries.cache_payoff(spark, data_dir),
        [
            ("a", "1M", "cache", 4.0, 18.0, 14.0, 250.5),
            ("b", "1M", "cache", 7.0, 5.0, -2.0, None),
        ],
    )


def test_overlapping_runs_match_known_values(spark, tmp_path):
    runs = [
        ("1M_a_x", 0, 100),
        ("1M_a_y", 10, 20),
        ("3M_a_z", 20, 30),
        ("1M_a_y", 10, 20),
    ]
    runs += [("1M_a_x", 100, 110), ("1M_b_x", 0, 100), ("nameless", 0, 100)]
    rows = [
        (entry_id, label, at(end), float(end - start), None, None, None)
        for entry_id, (label, start, end) in enumerate(runs)
    ]
    assert_same_rows(
        queries.overlapping_runs(spark, write_tables(tmp_path, run_entries=rows)),
        [
            (0, "a", at(0), at(100), 2),
            (1, "a", at(10), at(20), 1),
            (2, "a", at(20), at(30), 1),
        ],
    )


def test_audit_flags_invalid_entries(spark, tmp_path):
    steps = dict.fromkeys(REQUIRED_STEPS, {"elapsed_s": 1.0, "ram_mb": 50.0})
    defaults = asdict(ExecutionOptions())
    valid_entry = {
        "label": "1M_a_baseline",
        "at": at(0),
        "total": 6.995,
        "peak": 50.0,
        "opts": defaults,
    }
    cases = [
        ({}, []),
        ({"label": "1M_a"}, ["bad_label"]),
        ({"label": "2M_a_baseline"}, ["unplanned"]),
        ({"opts": defaults | {"aqe": True}}, ["options_differ"]),
        (
            {"opts": defaults | {"aqe": True, "repartition": 8}},
            ["options_differ", "options_conflict"],
        ),
        ({"steps": dict(list(steps.items())[1:])}, ["missing_step"]),
        ({"peak": None}, ["peak_differs"]),
        ({"total": 6.994}, ["bad_total"]),
    ]
    rows = [
        (i, *(valid_entry | {"steps": steps} | overrides).values())
        for i, (overrides, _) in enumerate(cases)
    ]
    assert_same_rows(
        queries.run_entry_audit(spark, write_tables(tmp_path, run_entries=rows)),
        [(i, problem) for i, (_, problems) in enumerate(cases) for problem in problems],
    )


def test_log_recovers_from_interrupted_upsert(spark, entries, tmp_path):
    log_dir = f"{tmp_path}/log"
    with stopped_before_commit("log", 2):
        RunLog(spark, log_dir).upsert(entries, n_batches=4)
    log = RunLog(spark, log_dir)
    assert log.entries().count() > 0
    log.upsert(entries, n_batches=2)
    log.upsert(entries.filter("entry_id < 500"))
    assert collect_sorted_row_reprs(log.entries()) == collect_sorted_row_reprs(
        get_latest_runs(entries)
    )


def test_unreadable_log_is_treated_as_empty(spark, entries, tmp_path):
    RunLog(spark, str(tmp_path)).upsert(entries)
    for path in tmp_path.rglob("*.parquet"):
        path.write_text("damaged for the test")
    log = RunLog(spark, str(tmp_path))
    assert log.entries().count() == 0
    log.upsert(entries)
    assert collect_sorted_row_reprs(log.entries()) == collect_sorted_row_reprs(
        get_latest_runs(entries)
    )


@pytest.mark.parametrize("damage", ["page", "page without checksum", "folder"])
def test_log_excludes_corrupt_batch_and_retains_valid_batches(
    spark, entries, tmp_path, damage
):
    log = RunLog(spark, str(tmp_path))
    batch_expr = "pmod(hash(entry_id), 3)"
    for batch_id in range(3):
        log.upsert(entries.filter(f"{batch_expr} = {batch_id}"))
    path = max(
        tmp_path.glob("version=1/*/*.parquet"), key=lambda path: path.stat().st_size
    )
    # Corrupt a data page but leave the Parquet footer intact.
    path.write_bytes(path.read_bytes()[:4] + b"\xff" * 196 + path.read_bytes()[200:])
    if damage == "page without checksum":
        path.with_name(f".{path.name}.crc").unlink()
    if damage == "folder":
        shutil.rmtree(path.parent)
    log = RunLog(spark, str(tmp_path))
    assert collect_sorted_row_reprs(log.entries()) == collect_sorted_row_reprs(
        get_latest_runs(entries.filter(f"{batch_expr} <> 1"))
    )
    log.upsert(entries)
    assert collect_sorted_row_reprs(log.entries()) == collect_sorted_row_reprs(
        get_latest_runs(entries)
    )


def test_storage_outage_is_not_treated_as_corruption(spark, entries, tmp_path):
    RunLog(spark, str(tmp_path)).upsert(entries)
    connection_error = PySparkException("Connection refused")
    with patch.object(DataFrameReader, "load", side_effect=connection_error):
        with pytest.raises(PySparkException, match="refused"):
            RunLog(spark, str(tmp_path))
    assert collect_sorted_row_reprs(
        RunLog(spark, str(tmp_path)).entries()
    ) == collect_sorted_row_reprs(get_latest_runs(entries))


def test_merge_files_is_idempotent(spark, odd_dir, entries, tmp_path):
    log = RunLog(spark, f"{tmp_path}/log")
    log.upsert(entries)
    run_files_df = read_table(spark, odd_dir, "run_files")
    merged_df = exchange.merge_files(log, run_files_df, str(tmp_path))
    snapshot = collect_sorted_row_reprs(log.entries())
    assert snapshot == collect_sorted_row_reprs(merged_df.select(*entries.columns))
    assert {row.action for row in merged_df.collect()} == {
        "inserted",
        "updated",
        "kept",
    }

    remerged_df = exchange.merge_files(log, run_files_df, str(tmp_path))
    assert {row.action for row in remerged_df.collect()} == {"kept"}
    assert collect_sorted_row_reprs(log.entries()) == snapshot
    reasons_df = spark.read.parquet(f"{tmp_path}/left_out").select("reason").distinct()
    assert_same_rows(
        reasons_df, [("unreadable_file",), ("no_label",), ("no_timestamp",)]
    )


def test_files_that_are_not_valid_json_arrays_are_quarantined(spark, odd_dir, tmp_path):
    _, quarantined_df = exchange.load_files(
        read_table(spark, odd_dir, "run_files"), str(tmp_path)
    )
    assert_matches_sql(
        quarantined_df,
        odd_dir,
        "FROM run_files WHERE json_type(if(json_valid(json_text), json_text, '0')) <> 'ARRAY'",
    )


def test_recording_runs_again_creates_no_duplicates(spark, odd_dir, tmp_path):
    readings_df = read_table(spark, odd_dir, "step_samples")
    samples.record_runs(spark, readings_df.filter("step <> '1_load'"), str(tmp_path))
    recorded_df = samples.record_runs(spark, readings_df, str(tmp_path))
    assert_matches_sql(
        recorded_df.selectExpr("run_id", "total_s", "size(checkpoints) AS n_steps"),
        odd_dir,
        f"SELECT run_id, total_s, n_steps FROM ({sql.RECORDED_RUNS})",
    )
    samples.record_runs(spark, readings_df, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/version=2").isEmpty()


def nan_to_none(value):
    if isinstance(value, dict):
        return {key: nan_to_none(item) for key, item in value.items()}
    return None if isinstance(value, float) and isnan(value) else value


def test_json_export_round_trips_entries(spark, data_dir):
    rows = (
        read_table(spark, data_dir, "run_entries")
        .orderBy("saved_at", "entry_id")
        .collect()
    )
    latest_ids = {row.experiment: row.entry_id for row in rows}
    expected = {}
    for row in rows:
        entry = nan_to_none(row.asDict(recursive=True))
        if (
            entry.pop("entry_id") == latest_ids[row.experiment]
            and row.experiment.count("_") >= 2
        ):
            expected.setdefault(row.experiment.split("_")[1], []).append(entry)

    exported = {}
    for row in queries.run_log_json_export(spark, data_dir).collect():
        exported[row.cluster] = parsed = json.loads(row.json_text)
        for entry in parsed:
            entry["saved_at"] = datetime.fromisoformat(entry.pop("timestamp"))
        assert (row.n_entries, row.last_saved_at) == (
            len(parsed),
            parsed[-1]["saved_at"],
        )
    assert exported == expected


@pytest.mark.parametrize("block", [1, 7])
def test_regressions_are_independent_of_block_size(odd_dir, entries, block):
    assert_matches_sql(
        history.detect_regressions(entries, block=block), odd_dir, sql.RUN_REGRESSIONS
    )


def compute_expected_trimmed_stats(data_dir):
    query = f"""WITH {sql.DISTINCT_RUNS_CTE}
        SELECT experiment, list(total_s) FROM distinct_runs GROUP BY experiment"""
    for label, times in query_rows(data_dir, query):
        remaining, n_iterations = [Fraction(str(time)) for time in times], 0
        while len(remaining) > 1:
            mean_time, max_sq_deviation = mean(remaining), 9 * variance(remaining)
            inliers = [
                time
                for time in remaining
                if (time - mean_time) ** 2 <= max_sq_deviation
            ]
            if inliers == remaining:
                break
            remaining, n_iterations = inliers, n_iterations + 1
        yield label, len(times), len(remaining), float(mean(remaining)), n_iterations


def test_trimmed_times_match_reference_sigma_clipping(spark, data_dir):
    assert_same_rows(
        queries.trimmed_run_times(spark, data_dir),
        compute_expected_trimmed_stats(data_dir),
    )


def test_trimming_runs_extra_passes_when_tails_are_exhausted(odd_dir, entries):
    expected = list(compute_expected_trimmed_stats(odd_dir))
    assert max(n_iterations for *_, n_iterations in expected) >= 3
    with patch.object(
        trimming, "_summaries", wraps=trimming._summaries
    ) as summaries_spy:
        assert_same_rows(
            trimming.compute_trimmed_times(entries, tail_length=2), expected
        )
    assert (
        1
        < summaries_spy.call_count
        <= 1 + max(n_iterations for *_, n_iterations in expected)
    )


def test_approx_step_time_percentiles_are_within_tolerance(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        f"""WITH {sql.RUNS_CTE}, {sql.READINGS_CTE}
        SELECT size, variant, step, count(*), list(elapsed_s ORDER BY elapsed_s)
        FROM runs JOIN readings USING (entry_id) WHERE elapsed_s IS NOT NULL GROUP BY ALL""",
    )
    approx_rows = queries.approx_step_time_percentiles(spark, data_dir).collect()
    for actual, expected in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert actual[:4] == expected[:4]
        for percentile in (50, 95, 99):
            assert_is_quantile(
                actual[f"p{percentile}_s"], percentile / 100, expected[4]
            )


def test_speedup_confidence_intervals_achieve_nominal_coverage(spark, tmp_path):
    rng = random.Random(11)
    runs = [
        (
            f"1M_c{cluster}_{variant}",
            round(seconds * rng.lognormvariate(cluster % 3, 0.1), 3),
        )
        for cluster in range(1500)
        for variant, seconds, n_runs in (
            ("baseline", 60, 3),
            ("cache", 30, 2),
            ("aqe", 60, 1),
        )
        for _ in range(n_runs)
    ]
    runs += [
        ("3M_once_baseline", 9.0),
        ("3M_once_aqe", 3.0),
        ("3M_alone_aqe", 1.0),
        ("x", 1.0),
    ]
    runs += [("3M_once_aqe", total_s) for total_s in (None, nan, 0.0)]
    rows = [
        (i, label, at(i), total_s, None, None, None)
        for i, (label, total_s) in enumerate(runs)
    ]
    duplicates = [(-1 - row[0], *row[1:]) for row in rows]
    data_dir = write_tables(tmp_path, run_entries=rows + duplicates)

    intervals = queries.speedup_confidence(spark, data_dir).collect()
    for variant, true_speedup in (("cache", 2), ("aqe", 1)):
        variant_rows = [
            row for row in intervals if (row["size"], row.variant) == ("1M", variant)
        ]
        coverage = mean(
            row.speedup_low <= true_speedup <= row.speedup_high for row in variant_rows
        )
        assert len(variant_rows) == 1500 and coverage == pytest.approx(0.95, abs=0.02)
        assert all(
            (row.verdict == "faster") == (row.speedup_low > 1) for row in variant_rows
        )
        assert all(
            (row.verdict == "slower") == (row.speedup_high < 1) for row in variant_rows
        )
    single_run_rows = [row for row in intervals if row["size"] == "3M"]
    assert_same_rows(
        single_run_rows, [("once", "3M", "aqe", 1, 1, 3.0, None, None, "unclear")]
    )
