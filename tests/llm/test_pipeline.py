"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyrun.llm.inputs import read_input
from tallyrun.sources.workspace import materialize
from tests.failures import simulate_executor_data_loss
from tests.llm.corpus import (
    write_data_dir,
    check_and_collect_documents,
    make_edge_case_documents,
    generate_text,
)


def test_each_stage_filters_correctly_and_recovers_from_executor_loss(spark, tmp_path):
    question = generate_text("question", 30)
    passage = generate_text("passage", 100)
    clean = [(i, generate_text(i, 200)) for i in range(20)]
    valid_edge_cases = [
        doc for doc in make_edge_case_documents() if len((doc[1] or "").split()) >= 50
    ]
    # Synthetic low-quality documents.
    low_quality = [
        (30, generate_text("junk").replace(" ", " ### ")),
        (31, "Too short."),
    ]
    duplicates = [(40, clean[0][1]), (41, clean[1][1].replace(" ", "  "))]
    with_passage = [
        (50, f"{generate_text(50)}({passage})"),
        (51, f"[{passage}]{generate_text(51)}"),
    ]
    without_passage = [(50, f"{generate_text(50)}()"), (51, f"[]{generate_text(51)}")]
    contaminated = [(60, f"{generate_text(60)} {question}")]
    documents = (
        clean
        + low_quality
        + duplicates
        + with_passage
        + contaminated
        + make_edge_case_documents()
    )
    data_dir = write_data_dir(tmp_path, documents=documents, benchmark=[(1, question)])
    expected_by_stage = [
        clean + valid_edge_cases + contaminated + with_passage + duplicates,
        {*clean, *valid_edge_cases, *contaminated, *with_passage},
        {*clean, *valid_edge_cases, *contaminated, *without_passage},
        {*clean, *valid_edge_cases, *without_passage},
    ]

    docs = read_input(spark, data_dir, "documents")
    for (name, stage), expected_docs in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_output = stage(spark, docs, data_dir)
        simulate_executor_data_loss(spark)
        docs = materialize(stage_output, name)
        assert check_and_collect_documents(docs) == Counter(expected_docs), name
    first_pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
        .filter("piece = 0")
        .collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        doc_id for doc_id, _ in expected_by_stage[-1]
    )


def test_passage_deduplication_updates_n_chars(spark, tiny_dir):
    docs = read_input(spark, tiny_dir, "documents")
    deduplicated = corpus_pipeline.cut_repeated_passages(spark, docs, tiny_dir)
    rows = deduplicated.collect()
    assert deduplicated.dtypes == docs.dtypes and 0 < len(rows) < docs.count()
    assert all(0 < row.n_chars == len(row.text) for row in rows)


def test_removes_shared_passages_over_fifty_words(spark, sample_dir):
    def count_shared_passages(docs):
        doc_frequencies = Counter()
        for row in docs.collect():
            words = (row.text or "").split(" ")
            doc_frequencies.update(
                {hash(tuple(words[i : i + 51])) for i in range(len(words) - 50)}
            )
        return sum(n > 1 for n in doc_frequencies.values())

    docs = read_input(spark, sample_dir, "documents")
    assert count_shared_passages(docs) > 0
    assert (
        count_shared_passages(
            corpus_pipeline.cut_repeated_passages(spark, docs, sample_dir)
        )
        == 0
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_data_dir(tmp_path))
    assert "sequence_id" in packed.columns and packed.isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter("raise_error('stopped by the test') IS NULL")

    def run_pipeline(*stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(zip("ab", stages)))
        return corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))

    data_dir = write_data_dir(
        tmp_path, documents=[(1, generate_text(1)), (2, "Too short.")]
    )
    with pytest.raises(Exception, match="stopped by the test"):
        run_pipeline(corpus_pipeline.filter_quality, failing_stage)
    assert [
        row.doc_id
        for row in run_pipeline(failing_stage, corpus_pipeline.pack_sequences).collect()
    ] == [1]
