"""Test upload jobs for idempotency, failure recovery and independence from batch boundaries."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tallyrun.sources.tables import read_table
from tallyrun.streaming.queries import stream_csv_enrichment
from tallyrun.uploads import queries, sql
from tallyrun.uploads.incremental import IncrementalRevenueReport
from tallyrun.uploads.ingest import IngestedLines
from tallyrun.uploads.publish import PublishedDatasets
from tests.compare import assert_matches_sql, assert_same_rows
from tests.failures import stopped_before_commit
from tests.odd_tables import at, write_tables


@pytest.fixture
def uploads(spark, odd_dir):
    return read_table(spark, odd_dir, "uploads")


@pytest.fixture
def lines(spark, odd_dir):
    return read_table(spark, odd_dir, "upload_lines")


def test_reloading_lines_does_not_create_duplicates(spark, odd_dir, lines, tmp_path):
    IngestedLines(spark, str(tmp_path)).load(lines.filter("line_no < 5"))
    ingested = IngestedLines(spark, str(tmp_path))
    ingested.load(lines)
    ingested.load(lines)
    assert_matches_sql(
        ingested.transactions(),
        odd_dir,
        f"SELECT * EXCLUDE (status) FROM ({sql.INGESTED_LINES}) WHERE status = 'ok'",
    )
    assert_matches_sql(
        ingested.quarantine(),
        odd_dir,
        f"""SELECT upload_id, line_no, status, line_text FROM ({sql.INGESTED_LINES})
        JOIN upload_lines USING (upload_id, line_no) WHERE status <> 'ok'""",
    )


def test_incremental_publish_is_atomic_and_idempotent(
    spark, odd_dir, uploads, lines, tmp_path
):
    datasets = PublishedDatasets(spark, str(tmp_path))
    datasets.publish(uploads.filter("upload_id > 50"), lines)
    rows_before_failure = sorted(datasets.lines().collect())
    with stopped_before_commit("shown", 1):
        datasets.publish(uploads.filter("upload_id <= 50"), lines)
    assert sorted(datasets.lines().collect()) == rows_before_failure

    for batch_df in (uploads.filter("upload_id <= 50"), uploads):
        PublishedDatasets(spark, str(tmp_path)).publish(batch_df, lines)
        assert_matches_sql(datasets.lines(), odd_dir, sql.PUBLISHED_LINES)
    assert_matches_sql(
        datasets.to_send_again().select("target_path"),
        odd_dir,
        f"""SELECT uploads.target_path FROM ({sql.UPLOAD_ROW_COUNT_CHECK}) JOIN uploads
        USING (upload_id) GROUP BY 1 HAVING last(status ORDER BY uploaded_at, upload_id) <> 'ok'""",
    )


def test_publish_job_writes_paths_to_reupload(spark, odd_dir, tmp_path):
    queries.dataset_publish_job(spark, odd_dir, str(tmp_path))
    reupload_rows = spark.read.csv(f"{tmp_path}/send_again", header=True).collect()
    counts = {
        row.target_path: (row.declared_rows, row.loaded_rows) for row in reupload_rows
    }
    assert counts["/lost"] == ("5", "0") and "/odd" not in counts


def test_incremental_report_is_independent_of_batching_and_failures(
    spark, odd_dir, uploads, lines, tmp_path
):
    def merge_uploads(uploads_df, n_batches):
        IncrementalRevenueReport(spark, str(tmp_path)).merge(
            uploads_df, lines, n_batches
        )

    with stopped_before_commit("report", 1):
        merge_uploads(uploads, 5)
    with stopped_before_commit("ledger", 2):
        merge_uploads(uploads, 3)
    merge_uploads(uploads.filter(F.col("upload_id") < 60), 1)
    merge_uploads(uploads, 2)
    merge_uploads(uploads, 2)
    report_df = IncrementalRevenueReport(spark, str(tmp_path)).report(
        read_table(spark, odd_dir, "category_meta")
    )
    assert_matches_sql(report_df, odd_dir, sql.UPLOADED_REVENUE)


def write_single_line_uploads(data_dir, target_paths, line_items):
    """Write a single-line upload per path and (price, quantity, discount); return the directory."""
    uploads = [(n, path, at(n), 1) for n, path in enumerate(target_paths)]
    lines = [
        (n, 2, f"1,1,{q},{p},{d},Books,cash,r{n}")
        for n, (p, q, d) in enumerate(line_items)
    ]
    return write_tables(data_dir, uploads=uploads, upload_lines=lines)


def test_revenue_is_exact_for_arbitrary_precision_inputs(spark, tmp_path):
    line_items = [
        ("49.99", 1, "0.5"),
        ("49.99", 1, "0.50000000001"),
        ("49.99", -1, "0.5" + "0" * 40 + "1"),
        ("49.990", -1, "0.5000"),
        ("0.0099999999", 1, "0.5"),
        ("0.000000004", 2000000000, "0.5"),
        ("1000000000000000000", 1, "0.5"),
        ("9999999999.99", 2**31 - 1, "9.999"),
        ("0." + "0" * 60 + "3", 7, "1" + "0" * 60),
        ("123456789" * 20, 3, "0.25"),
    ]
    with localcontext(prec=400, rounding=ROUND_HALF_UP):
        revenues = [
            Decimal(price) * qty * (1 - Decimal(discount))
            for price, qty, discount in line_items
        ]
        expected = {
            f"r{n}": float(revenue.quantize(Decimal("0.01")))
            for n, revenue in enumerate(revenues)
        }
    data_dir = write_single_line_uploads(tmp_path, expected, line_items)
    enriched_df = stream_csv_enrichment(spark, data_dir).select("region", "revenue")
    merged_df = queries.incremental_revenue_merge(spark, data_dir).select(
        "region", "total_revenue"
    )
    assert dict(enriched_df.collect()) == dict(merged_df.collect()) == expected


def test_superseded_uploads_are_removed_from_stored_tables(spark, tmp_path):
    prices = ["9" * 50, "3", "5", "8"]
    data_dir = write_single_line_uploads(
        tmp_path, ["/same"] * 4, [(price, 1, "0.5") for price in prices]
    )
    uploads, lines = (
        read_table(spark, data_dir, name) for name in ("uploads", "upload_lines")
    )
    datasets = PublishedDatasets(spark, f"{tmp_path}/published")
    revenue_report = IncrementalRevenueReport(spark, f"{tmp_path}/revenue")
    for upload_id in range(len(prices)):
        datasets.publish(uploads.filter(F.col("upload_id") == upload_id), lines)
        assert datasets._lines.read().count() <= 2
    revenue_report.merge(uploads, lines, n_batches=len(prices))
    assert_same_rows(datasets.lines().select("upload_id"), [(3,)])
    assert_same_rows(revenue_report._ledger.read().select("upload_id"), [(3,)])
    report_df = revenue_report.report(read_table(spark, data_dir, "category_meta"))
    assert_same_rows(report_df, [("Books", "r3", "C", 1, 4.0)])
