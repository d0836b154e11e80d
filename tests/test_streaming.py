"""Live tables end up the same whatever the batches, their order, or where the stream stops."""

import random
import re
import shutil
from unittest.mock import patch

import pytest

from tallyrun.plans.options import read_variants
from tallyrun.sales.sql import REVENUE_REPORT
from tallyrun.sources import formats
from tallyrun.sources.tables import read_table
from tallyrun.streaming import queries, sessions, sql
from tallyrun.streaming.feeds import (
    run_until_caught_up,
    read_table_streams,
    read_file_stream,
)
from tallyrun.streaming.runs import LiveSpeedupBoard, LiveStepTimes, LiveUnfinishedRuns
from tallyrun.streaming.sales import LiveRevenueReport, LiveTopTransactions
from tallyrun.streaming.sessions import LiveBenchmarkSessions
from tallyrun.streaming.uploads import LiveEnrichedLines, LiveUploadProgress
from tests import odd_tables
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.failures import stopped_before_commit
from tests.odd_tables import at

STREAMS = {
    LiveRevenueReport: REVENUE_REPORT,
    LiveTopTransactions: sql.TOP_TRANSACTIONS,
    LiveEnrichedLines: sql.ENRICHED_LINES,
    LiveUploadProgress: sql.UPLOAD_PROGRESS,
    LiveSpeedupBoard: sql.SPEEDUP_BOARD,
    LiveStepTimes: sql.HOURLY_STEP_TIMES,
    LiveUnfinishedRuns: sql.UNFINISHED_RUNS,
    LiveBenchmarkSessions: sql.BENCHMARK_SESSIONS,
}


def create_streaming_job(kind, spark, folder, data_dir):
    if kind in (LiveRevenueReport, LiveEnrichedLines):
        return kind(spark, folder, read_table(spark, data_dir, "category_meta"))
    if kind is LiveSpeedupBoard:
        return kind(spark, folder, read_variants(spark, data_dir))
    return kind(spark, folder)


@pytest.mark.parametrize("kind", STREAMS, ids=lambda kind: kind.__name__)
def test_stops_on_either_side_of_a_commit_lose_and_repeat_nothing(
    spark, odd_dir, tmp_path, kind
):
    tables = kind.inputs
    for table in tables:
        rows = odd_tables.make_edge_case_rows()[table]
        random.Random(2).shuffle(rows)
        for part in range(4):
            odd_tables.write_table(
                tmp_path / table / f"{part}.parquet", table, rows[part::4]
            )

    def run():
        live = create_streaming_job(kind, spark, f"{tmp_path}/live", odd_dir)
        streams = [
            read_file_stream(spark, f"{tmp_path}/{t}", t, files_per_batch=1)
            for t in tables
        ]
        run_until_caught_up(live.writer(*streams))
        return live

    store = kind.store

    def store_and_stop(self, updates, batch_id):
        store(self, updates, batch_id)
        raise OSError("stopped before Spark noted the batch")

    with stopped_before_commit("table", 1):
        run()
    with patch.object(kind, "store", store_and_stop), pytest.raises(
        Exception, match="noted"
    ):
        run()
    live = run()
    assert live.table.last_version() == 3
    assert_matches_sql(live.read(), odd_dir, STREAMS[kind])


def test_a_job_with_a_folder_takes_only_the_new_files_on_its_next_run(
    spark, odd_dir, tmp_path
):
    data_dir = tmp_path / "data"
    rows = odd_tables.make_edge_case_rows()
    odd_tables.write_table(data_dir / "uploads.parquet", "uploads", rows["uploads"])
    for part in range(2):
        arrived = data_dir / "upload_lines.parquet" / f"{part}.parquet"
        odd_tables.write_table(arrived, "upload_lines", rows["upload_lines"][part::2])
        progress = queries.stream_upload_progress(
            spark, str(data_dir), f"{tmp_path}/live"
        )
    assert_matches_sql(progress, odd_dir, sql.UPLOAD_PROGRESS)


def test_a_late_reading_joins_two_sessions(spark, tmp_path):
    live = LiveBenchmarkSessions(spark, f"{tmp_path}/live")

    def sessions_after(name, *readings):
        rows = [
            (run, "3M_c_aqe", step, at(end), at(end), 0, 0)
            for run, step, end in readings
        ]
        odd_tables.write_table(tmp_path / "in" / name, "step_samples", rows)
        run_until_caught_up(
            live.writer(read_file_stream(spark, f"{tmp_path}/in", "step_samples"))
        )
        return live.read()

    far = ("c", at(9000), at(9000), 1, 1, 0)
    assert_same_rows(
        sessions_after(
            "first", (1, "1_load", 0), (1, "7_write", 600), (2, "1_load", 9000)
        ),
        [("c", at(0), at(0), 1, 1, 0), ("c", at(600), at(600), 1, 1, 1), far],
    )
    assert_same_rows(
        sessions_after("late", (1, "4_join", 1), (1, "1_load", 0)),
        [("c", at(0), at(600), 3, 1, 1), far],
    )
    assert live.table.read_version(1).count() == 1


def test_invalid_lines_of_several_batches_reach_the_quarantine(
    spark, odd_dir, tmp_path
):
    live = create_streaming_job(LiveEnrichedLines, spark, str(tmp_path), odd_dir)
    run_until_caught_up(
        live.writer(*read_table_streams(spark, odd_dir, live.folder, "upload_lines"))
    )
    assert live.table.last_version() == 2
    quarantined = {row.line_text: row.status for row in live.quarantine().collect()}
    assert (
        quarantined[odd_tables.HEADER] == "bad_number"
        and quarantined[" "] == "bad_fields"
    )
    assert ",,,,,,," not in quarantined


def test_transactions_may_arrive_as_csv(spark, odd_dir, tmp_path):
    transactions = read_table(spark, odd_dir, "shop_transactions").repartition(2)
    arrivals = formats.write_files(transactions, str(tmp_path), "in")
    live = create_streaming_job(LiveRevenueReport, spark, f"{tmp_path}/live", odd_dir)
    stream = read_file_stream(
        spark, arrivals, "shop_transactions", "csv", files_per_batch=1
    )
    run_until_caught_up(live.writer(stream))
    assert_matches_sql(live.read(), odd_dir, REVENUE_REPORT)


def test_a_backlog_comes_in_batches_with_state_on_disk_and_resumes_midway(
    spark, odd_dir, tmp_path
):
    rows = odd_tables.make_edge_case_rows()["step_samples"]
    store = tmp_path / "live"
    for part in range(12):
        arrived = tmp_path / "step_samples.parquet" / f"{part}.parquet"
        odd_tables.write_table(arrived, "step_samples", rows[part::12])
    with stopped_before_commit("table", 2):
        queries.stream_unfinished_runs(spark, str(tmp_path), str(store))
    committed = set(store.glob("table/_commits/[0-9]*"))
    result = queries.stream_unfinished_runs(spark, str(tmp_path), str(store))
    assert_matches_sql(result, odd_dir, sql.UNFINISHED_RUNS)
    assert len(committed) == 2 and committed < set(store.glob("table/_commits/[0-9]*"))
    assert list(store.rglob("*.changelog")) and not (store / "arrivals").exists()


@pytest.mark.parametrize("lost", ["checkpoint", "table"])
def test_a_lost_checkpoint_or_table_is_refused(spark, tmp_path, lost):
    def run_after_arrival(run_id):
        rows = [(run_id, "a", "1_load", at(0), at(1), 0, 0)]
        odd_tables.write_table(
            tmp_path / f"step_samples.parquet/{run_id}", "step_samples", rows
        )
        queries.stream_unfinished_runs(spark, str(tmp_path), f"{tmp_path}/live")

    run_after_arrival(1)
    shutil.rmtree(tmp_path / "live" / lost)
    for run_id in (2, 3):
        with pytest.raises(Exception, match="CheckpointMismatchError"):
            run_after_arrival(run_id)


def test_a_batch_of_sessions_reads_only_its_days_and_clusters(spark, tmp_path):
    live = LiveBenchmarkSessions(spark, f"{tmp_path}/live")
    day = 86_400
    midnight = 81_000

    def arrive(name, readings):
        rows = [(end, f"1M_{c}_aqe", c, at(end), at(end), 0, 0) for c, end in readings]
        odd_tables.write_table(tmp_path / "in" / name, "step_samples", rows)
        run_until_caught_up(
            live.writer(read_file_stream(spark, f"{tmp_path}/in", "step_samples"))
        )

    arrive(
        "history",
        [(cluster, midnight - 1 + n * day) for cluster in "ab" for n in range(90)],
    )
    reads, on_days_of = [], sessions._on_days_of

    def noted(touched, stored):
        rows = on_days_of(touched, stored)
        reads.append(
            (
                rows.count(),
                bool(re.search(r"(EqualTo|In)\(day", get_physical_plan(rows))),
            )
        )
        return rows

    with patch.object(sessions, "_on_days_of", noted):
        arrive("late", [("a", midnight + 1)])
    # The sessions at both ends of the touched day, and the visits on both days of the joined one.
    assert reads == [(2, True), (3, True)] and live.read().count() == 180
    joined = [("a", at(midnight - 1), at(midnight + 1), 2, 2, 0)]
    assert_same_rows(live.read().filter("n_samples > 1"), joined)
