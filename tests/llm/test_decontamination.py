"""Tests that benchmark contamination is detected at any position, without false positives."""

from collections import Counter

import numpy as np
import pytest

from tallyrun.llm import decontamination, queries, sql
from tallyrun.llm.decontamination import (
    NgramIndex,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    write_data_dir,
    create_dataframe,
    check_and_collect_documents,
    make_edge_case_documents,
    generate_text,
    query_rows,
)

QUESTION = "Which of the twelve ships left Ålesund first, and who was on it?"
BENCHMARK = [
    (9, QUESTION),
    (9, QUESTION),
    (10, f"Tell me: {QUESTION}"),
    (11, "Blue heron"),
    (12, None),
    (13, "?!"),
    (None, "grey goose"),
]
DOCUMENTS = [
    (1, f"Öl. {QUESTION} Yes."),
    (2, "WHICH of_the twelve\nships--left Ålesund first and WHO"),
    (3, "which of the twelve ships left Ålesund first and"),
    (4, "which of the twelve ships left ålesund first and who"),
    (5, "A blue heron; blue heron, grey goose."),
]


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_dir = write_data_dir(
        tmp_path, documents=DOCUMENTS + make_edge_case_documents(), benchmark=BENCHMARK
    )
    for data_dir in (sample_dir, edge_case_dir):
        expected = query_rows(data_dir, sql.BENCHMARK_CONTAMINATION)
        assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
        assert 0 < sum(row[-1] for row in expected) < len(expected) / 3


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 90])
def test_single_and_multi_pass_find_same_matches(spark, max_broadcast_bytes):
    docs = create_dataframe(spark, DOCUMENTS)
    benchmark = create_dataframe(spark, BENCHMARK, "benchmark")
    result = find_contamination(
        docs, benchmark, max_broadcast_bytes=max_broadcast_bytes
    )
    assert sorted(map(tuple, result.collect())) == [
        (1, 15, 13, [(5, 69)], ["10", "9"]),
        (2, 10, 10, [(0, 54)], ["10", "9"]),
        (3, 9, 0, [], []),
        (4, 10, 0, [], []),
        (5, 7, 6, [(2, 12), (14, 24), (26, 36)], ["11"]),
    ]


def test_benchmark_chunks_respect_size_limit(spark):
    benchmark = create_dataframe(
        spark, [(i, generate_text(i, 20)) for i in range(30)], "benchmark"
    )
    chunks = [
        chunk["text"].to_pylist()
        for chunk in decontamination._split_benchmark(benchmark, 1500)
    ]
    assert sum(map(len, chunks)) == 30 and all(
        len(b"".join(chunk)) <= 1500 for chunk in chunks
    )


def test_removes_documents_or_spans_without_shuffle(spark):
    docs = create_dataframe(spark, DOCUMENTS + make_edge_case_documents())
    benchmark = create_dataframe(spark, BENCHMARK, "benchmark")
    clean = DOCUMENTS[2:4] + make_edge_case_documents()
    filtered = drop_contaminated(docs, benchmark)
    assert (
        "Exchange" not in get_physical_plan(filtered)
        and get_physical_plan(filtered).count("ArrowEvalPython") == 1
    )
    assert check_and_collect_documents(filtered) == Counter(clean)
    decontaminated = [(1, "Öl. ? Yes."), (2, ""), (5, "A ; , .")]
    assert check_and_collect_documents(
        remove_contaminated_spans(docs, benchmark)
    ) == Counter(clean + decontaminated)


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination, "_word_hashes", lambda words: np.ones(len(words))
    )
    index = NgramIndex(["1", "2"], [b"a b", b"c d"], window_words=2)
    assert index.scan(b"x y c d") == (4, [(2, 4)], [(4, 7)], ["2"])


def test_handles_empty_documents_or_benchmark(spark):
    filtered = drop_contaminated(
        create_dataframe(spark, DOCUMENTS), create_dataframe(spark, [], "benchmark")
    )
    assert check_and_collect_documents(filtered) == Counter(DOCUMENTS)
    assert find_contamination(
        create_dataframe(spark, []), create_dataframe(spark, BENCHMARK, "benchmark")
    ).isEmpty()
