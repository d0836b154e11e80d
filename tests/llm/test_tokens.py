"""Tests that token IDs, spans and per-section counts match the ``tokenizers`` library."""

from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyrun.llm import queries
from tallyrun.llm.inputs import TOKENIZER, get_tokenizer_path
from tallyrun.llm.token_counts import (
    ALLOCATION_RULES,
    count_field_tokens,
    count_section_tokens,
)
from tallyrun.llm.tokenizer import Tokenizer
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import write_data_dir, make_edge_case_documents, read_table_rows

TOKENIZER_PATHS = [
    get_tokenizer_path(TOKENIZER),
    get_tokenizer_path("word_bpe_49k.json"),
]
TOKENIZERS_UNDER_TEST = {
    path: Tokenizer(Path(path).read_text(encoding="utf-8")) for path in TOKENIZER_PATHS
}
REFERENCE_TOKENIZERS = {
    path: tokenizers.Tokenizer.from_file(path) for path in TOKENIZER_PATHS
}
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 '.é😀1",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("path", TOKENIZER_PATHS, ids=["bytes", "words"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map("".join)
)
def test_ids_and_spans_match_reference_tokenizer(path, text):
    expected = REFERENCE_TOKENIZERS[path].encode(text, add_special_tokens=False)
    assert TOKENIZERS_UNDER_TEST[path].ids(text).tolist() == expected.ids
    assert list(zip(*TOKENIZERS_UNDER_TEST[path].spans(text))) == expected.offsets


@pytest.mark.parametrize("unit", [" ", "\n", "ab", "7"])
def test_long_repeated_sequence_is_fully_tokenized(unit):
    text = unit * (1_100_000 // len(unit)) + "x"
    expected = (
        REFERENCE_TOKENIZERS[TOKENIZER_PATHS[0]]
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert TOKENIZERS_UNDER_TEST[TOKENIZER_PATHS[0]].ids(text).tolist() == expected


def test_only_plain_byte_level_bpe_uses_fast_path():
    assert [
        TOKENIZERS_UNDER_TEST[path]._byte_level is not None for path in TOKENIZER_PATHS
    ] == [True, False]


def compute_expected_token_counts(doc_id, sections, rule, path=TOKENIZER_PATHS[0]):
    sections = [section or "" for section in sections or [""]]
    char_to_section = [i for i, section in enumerate(sections) for _ in section]
    offsets = (
        REFERENCE_TOKENIZERS[path]
        .encode("".join(sections), add_special_tokens=False)
        .offsets
    )
    n_tokens, n_crossing = Counter(), Counter()
    for start, end in offsets:
        section_ids = char_to_section[start:end]
        section_by_rule = {
            "first": section_ids[0],
            "last": section_ids[-1],
            "most": max(section_ids, key=section_ids.count),
        }
        n_tokens[section_by_rule[rule]] += 1
        n_crossing[section_by_rule[rule]] += section_ids[0] != section_ids[-1]
    spans = enumerate(pairwise(accumulate(map(len, sections), initial=0)))
    return [
        (doc_id, i, *span, n_tokens[i], n_crossing[i], len(offsets))
        for i, span in spans
    ]


@pytest.mark.parametrize(
    "rule, path",
    [
        *((rule, TOKENIZER_PATHS[0]) for rule in ALLOCATION_RULES),
        ("most", TOKENIZER_PATHS[1]),
    ],
)
def test_tokens_spanning_sections_follow_allocation_rule(spark, rule, path):
    rows = [
        (1, ["The i", "nternat", "", None, "ional te", "am"]),
        (2, ["th", "is😀", "é\n", "\n"]),
        (None, None),
        (4, []),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, parts array<string>").coalesce(
        1
    )
    counts_df = count_section_tokens(docs_df, F.col("parts"), path, rule)
    assert "Exchange" not in get_physical_plan(counts_df)
    expected = [
        row for doc in rows for row in compute_expected_token_counts(*doc, rule, path)
    ]
    assert_same_rows(counts_df, expected)
    assert sum(row[5] for row in expected) >= 3


def test_counts_tokens_by_field_name(spark):
    df = spark.createDataFrame(
        [(1, "Hi there", None)], "doc_id int, title string, body string"
    )
    counts_df = count_field_tokens(
        df.coalesce(1), ["title", "body"], TOKENIZER_PATHS[0]
    )
    assert_same_rows(counts_df.select("field", "n_tokens"), [("title", 3), ("body", 0)])


def test_line_token_counts_match_reference_on_sample_and_edge_cases(
    spark, tiny_dir, tmp_path
):
    docs = (
        read_table_rows(tiny_dir, "documents", "doc_id", "text")
        + make_edge_case_documents()
        + [(7, "\na\n\n")]
    )

    def split_lines(text):
        *complete_lines, remainder = (text or "").split("\n")
        return [f"{line}\n" for line in complete_lines] + [remainder] * bool(remainder)

    assert_same_rows(
        queries.line_token_counts(spark, write_data_dir(tmp_path, documents=docs)),
        [
            row
            for doc_id, text in docs
            for row in compute_expected_token_counts(doc_id, split_lines(text), "most")
        ],
    )
    assert queries.line_token_counts(spark, write_data_dir(tmp_path)).isEmpty()
