"""Tests that shards are contiguous, balanced by byte size and numbered without gaps."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyrun.llm import queries, sql
from tallyrun.llm.sharding import assign_shards, stored_size, write_shards
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    write_data_dir,
    create_dataframe,
    check_and_collect_documents,
    make_edge_case_documents,
    generate_text,
    query_rows,
    read_table_rows,
)


def assert_sharded(rows, n_shards):
    """Check key order (nulls first), numbering and balance of (shard, slot, key, size) rows."""
    rows = sorted(rows, key=lambda row: row[:2])
    keys = [(key is not None, key) for _, _, key, _ in rows]
    assert keys == sorted(keys)
    target_size = sum(row[3] for row in rows) / n_shards
    max_row_size = max(row[3] for row in rows)
    assert {row[0] for row in rows} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row[3] for row in shard_rows) - target_size) <= max_row_size


def test_query_matches_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.document_shards(spark, sample_dir)
    assert not any(
        word in get_physical_plan(result_df) for word in ("Python", "Arrow", "Pandas")
    )
    expected = query_rows(sample_dir, sql.DOCUMENT_SHARD_ASSIGNMENTS)
    assert_same_rows(result_df.select("doc_id", "size", "shard", "slot"), expected)
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        result_df.select("doc_id", "text_crc32", "law", "grown_shard"),
        [(doc_id, zlib.crc32(text.encode()), "bytes", None) for doc_id, text in docs],
    )


@pytest.mark.parametrize("size", ["pmod(hash(id), 500)", "0", "400000000000000"])
def test_hot_key_is_distributed_across_shards_and_tasks(spark, size):
    df = spark.range(0, 9000, numPartitions=9).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 77 WHEN id % 50 > 0 THEN id END AS doc_id",
        f"{size} AS size",
    )
    sharded_df = assign_shards(df, F.col("size"), 13).select(
        "shard", "slot", "doc_id", "size"
    )
    assert_sharded(rows := sharded_df.collect(), 13)
    assert len(rows) == 9000
    rows_per_task = [
        pq.read_metadata(path).num_rows for path in sharded_df.inputFiles()
    ]
    assert max(rows_per_task) < 9000 / 4


def test_handles_edge_cases_and_empty_table(spark, tmp_path):
    docs_df = create_dataframe(spark, make_edge_case_documents()).withColumn(
        "shard", F.lit("old")
    )
    sharded_df = assign_shards(docs_df, stored_size("text"), 4)
    assert check_and_collect_documents(sharded_df.drop("shard", "slot")) == Counter(
        make_edge_case_documents()
    )
    assert_sharded(
        sharded_df.select("shard", "slot", "doc_id", stored_size("text")).collect(), 4
    )
    assert queries.document_shards(spark, write_data_dir(tmp_path)).isEmpty()


def test_written_shards_contain_all_documents_in_order(spark, tmp_path):
    docs = [(i, generate_text(i)) for i in range(50)]
    write_shards(create_dataframe(spark, docs[::-1]), str(tmp_path / "shards"), 3)
    stored_df = spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot")
    assert [row[:2] for row in stored_df.collect()] == docs
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
