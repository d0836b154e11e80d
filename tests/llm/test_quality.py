"""Tests for document quality metrics, the label model and the low-quality document filter."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyrun.llm import queries
from tallyrun.llm.inputs import read_input
from tallyrun.llm.label_model import BAD, fit_label_model
from tallyrun.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    standard_votes,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    write_data_dir,
    create_dataframe,
    check_and_collect_documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)

CLEAN_DOCUMENTS = [(i, generate_text(i, 120)) for i in range(60)]


def compute_expected_counts(text):
    def split_words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", text)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated_words = sum(
        any(counts[trigram] > 1 for trigram in trigrams[max(0, i - 2) : i + 1])
        for i in range(len(words))
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def test_counts_match_reference_on_sample_and_edge_cases(spark, sample_dir, tmp_path):
    vocab = [f"w{i}" for i in range(50)]
    boundary_cases = [
        vocab[:49],
        vocab,
        vocab[:45] + vocab[:15],
        vocab[:44] + vocab[:15],
    ]
    docs = (
        read_table_rows(sample_dir, "documents", "doc_id", "text")
        + make_edge_case_documents()
    )
    docs += [
        (2000, "a\n \na\na \n \na"),
        *((2001, " ".join(words)) for words in boundary_cases),
    ]
    rows = queries.document_quality(
        spark, write_data_dir(tmp_path, documents=docs)
    ).collect()
    expected = [(doc_id, *compute_expected_counts(text or "")) for doc_id, text in docs]
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)


def test_predictions_match_held_out_labels(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = (
        queries.document_quality(spark, sample_dir).filter("NOT base_failed").collect()
    )
    confusion = Counter(
        (labels[row.doc_id], row.kept) for row in rows if row.doc_id in labels
    )
    assert confusion[1, False] <= 0.005 * confusion[1, True]
    assert confusion[0, True] <= 0.05 * confusion[0, False] > 0


def test_label_model_recovers_accuracies_and_beats_majority_vote(spark):
    rng = np.random.default_rng(1)
    labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.7, "d": 0.55, "e": 0.55}
    simulated_votes = {
        name: np.where(rng.random(len(labels)) < accuracy, labels, -labels)
        * (rng.random(len(labels)) < 0.8)
        for name, accuracy in accuracies.items()
    }
    df = spark.createDataFrame(pa.table({"truth": labels, **simulated_votes}))
    votes = {name: F.nullifzero(name).cast("int") for name in simulated_votes}
    model = fit_label_model(df, votes)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.05)
    is_correct = (model.probability_good(votes) >= 0.5) == (F.col("truth") == 1)
    majority_accuracy = np.mean((sum(simulated_votes.values()) >= 0) == (labels == 1))
    assert df.agg(F.avg(is_correct.cast("int"))).first()[0] > majority_accuracy + 0.03


def test_filter_drops_low_quality_documents_and_keeps_prose(spark):
    # Three kinds of synthetic low-quality documents.
    low_quality_docs = [
        *((100 + i, generate_text(-i).replace(" ", " | ")) for i in range(4)),
        *((200 + i, generate_text(-i).replace(" ", "$$$ ")) for i in range(4)),
        *((300 + i, generate_text(-i).upper().replace(" ", "!! ")) for i in range(4)),
    ]
    valid_docs = [
        doc for doc in make_edge_case_documents() if len((doc[1] or "").split()) >= 50
    ]
    filtered_df = drop_low_quality(
        create_dataframe(
            spark, CLEAN_DOCUMENTS + low_quality_docs + make_edge_case_documents()
        )
    )
    assert check_and_collect_documents(filtered_df) == Counter(
        CLEAN_DOCUMENTS + valid_docs
    )


def test_filter_matches_scores_without_materializing_or_shuffling(spark, tiny_dir):
    docs_df = read_input(spark, tiny_dir, "documents")
    filtered_df = drop_low_quality(docs_df)
    plan = get_physical_plan(filtered_df)
    assert filtered_df.inputFiles() == docs_df.inputFiles()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    expected = score_quality(docs_df).filter("kept").select("doc_id").collect()
    assert_same_rows(filtered_df.select("doc_id"), expected)


def test_keeps_clean_documents_and_tolerates_one_negative_vote(spark):
    doc_without_periods = (99, generate_text("verse").replace(".", ""))
    n_negative_votes = sum(
        (vote == BAD).cast("int") for vote in standard_votes().values()
    )
    scored_df = score_quality(
        create_dataframe(spark, [*CLEAN_DOCUMENTS, doc_without_periods])
    )
    expected = [(doc_id, 0, True) for doc_id, _ in CLEAN_DOCUMENTS] + [(99, 1, True)]
    assert_same_rows(scored_df.select("doc_id", n_negative_votes, "kept"), expected)


def test_handles_empty_table(spark):
    assert not check_and_collect_documents(
        drop_low_quality(create_dataframe(spark, []))
    )
    assert (
        min(fit_quality_model(create_dataframe(spark, [])).accuracies().values()) > 0.5
    )
