"""Tests for exact substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrun.llm import queries
from tallyrun.llm.repeats import (
    split_into_segments,
    find_repeats,
    remove_long_passages,
    remove_repeats,
)
from tallyrun.llm.run_index import RunIndex, build_suffix_array
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    write_data_dir,
    create_dataframe,
    check_and_collect_documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9])
).map(b"".join)


def compute_expected_repeats(docs, width):
    """Yield (doc_id, size in bytes, repeated spans, remaining bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    hashes_by_doc = [
        [hash(t[i : i + width]) for i in range(len(t) - width + 1)] for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(docs, texts, hashes_by_doc):
        keep_mask = bytearray(b"\1" * len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                keep_mask[start : start + width] = bytes(width)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


def compute_expected_passage_bytes(docs):
    """Yield each document's byte count in repeated spans of over 50 words or at least 400 bytes."""
    for (_, text), (_, _, spans, _) in zip(docs, compute_expected_repeats(docs, 204)):
        passages = [text.encode()[start:end] for start, end in spans]
        yield sum(len(p) for p in passages if len(p) >= 400 or len(p.split()) > 50)


def assert_finds_all_repeats(spark, docs, width, **kwargs):
    repeats = find_repeats(create_dataframe(spark, docs), width, **kwargs).collect()
    rows = [(*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in repeats]
    assert_same_rows(rows, compute_expected_repeats(docs, width))


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES)
def test_suffixes_are_sorted(text):
    suffixes, ranks = build_suffix_array(np.frombuffer(text, np.uint8).astype(np.int16))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    assert ranks[suffixes].tolist() == list(range(len(text)))


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=4))
def test_matching_statistics_equal_brute_force_reference(texts):
    index = RunIndex(texts)
    suffixes = {
        s + i: text[i:]
        for s, text in zip(index.starts, texts)
        for i in range(len(text))
    }
    statistics = index.matching_statistics()
    for offset, suffix in suffixes.items():
        prefixes = (
            os.path.commonprefix([suffix, s])
            for p, s in suffixes.items()
            if p != offset
        )
        assert statistics[offset] == max(map(len, prefixes), default=0)


def test_duplicates_add_at_most_two_runs_to_index():
    text = generate_text("copied").encode()
    assert RunIndex([text] * 100).n_runs <= RunIndex([text]).n_runs + 2


@pytest.mark.parametrize("n_places", [1, 7, 30])
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(n_places):
    text = (
        generate_text("long", 12_000) + "z" * 200 + generate_text("long", 50)
    ).encode()
    starts, anchors = [], {}
    for offset, length, anchor, *_ in split_into_segments(text, 30, n_places):
        assert 30 <= length < 30 + n_places
        for start in range(offset, offset + length - 29):
            starts.append(start)
            assert anchors.setdefault(text[start : start + 30], anchor) == anchor
    assert starts == list(range(len(text) - 29))


def test_query_matches_reference_on_sample_and_edge_cases(spark, sample_dir, tmp_path):
    passage = generate_text("passage", 200).replace("ø", "o").replace("Ø", "O")
    docs = (
        read_table_rows(sample_dir, "documents", "doc_id", "text")
        + make_edge_case_documents()
    )
    docs += [(2000, f"<{passage[:400]}>"), (2001, f"[{passage[:400]}]")]
    docs += [(2002, f"<{passage[500:899]}>"), (2003, f"[{passage[500:899]}]")]
    docs += [(2004, "q" * 400), (2005, "w" * 401)]
    expected = {
        i: (
            doc_id,
            size,
            size - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for i, (doc_id, size, spans, kept) in enumerate(
            compute_expected_repeats(docs, 400)
        )
    }
    assert [row[2] for row in expected.values()][-6:] == [400, 400, 0, 0, 0, 401]
    result_df = queries.repeated_passages(
        spark, write_data_dir(tmp_path, documents=docs)
    )
    passage_bytes = compute_expected_passage_bytes(docs)
    assert_same_rows(
        result_df, [(*row, n) for row, n in zip(expected.values(), passage_bytes)]
    )


def test_passage_of_many_short_words_is_reported_but_not_removed(spark, tmp_path):
    long, short = (" ".join(f"{n}{i:02}" for i in range(n)) for n in (51, 50))
    docs = list(enumerate([f"({long})", f"[{long}]", f"({short})", f"[{short}]"]))
    result_df = queries.repeated_passages(
        spark, write_data_dir(tmp_path, documents=docs)
    )
    expected = [(0, 0, len(long)), (1, 0, len(long)), (2, 0, 0), (3, 0, 0)]
    assert_same_rows(
        result_df.select("doc_id", "n_removed", "n_repeated_bytes"), expected
    )


def test_passage_in_varying_contexts_is_split_into_single_windows(spark):
    rng = random.Random(1)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 45)))

    passage = generate_text("footer", 12)
    docs = [
        (i, make_noise() + passage[: rng.randint(30, 70)] + make_noise())
        for i in range(150)
    ]
    assert_finds_all_repeats(spark, docs + docs[:1] * 75, 40, max_anchor_bytes=200)


def test_finds_duplicates_across_salt_buckets_of_hot_anchor(spark):
    window = "a window that is found in each partition"
    docs_df = spark.range(8, numPartitions=8).selectExpr(
        "id AS doc_id", f"'{window}' AS text"
    )
    repeats = find_repeats(docs_df, len(window)).collect()
    assert [(row.n_bytes, bytes(row.kept)) for row in repeats] == [
        (len(window), b"")
    ] * 8


def test_finds_self_overlapping_repeats_at_every_period(spark):
    rng = random.Random(2)

    def make_periodic_text(period, length):
        pattern = [chr(200 + period), *rng.choices("abcdefgh", k=period)]
        return (
            generate_text(rng.random(), 3)
            + "".join(pattern * 40)[:length]
            + generate_text(rng.random(), 3)
        )

    docs = [
        (period, make_periodic_text(period, period + rng.randint(30, 50)))
        for period in range(60)
    ]
    assert_finds_all_repeats(spark, docs, 40)


def test_output_is_valid_utf8_when_repeat_splits_multibyte_character(spark):
    # The characters before the digits share their last byte; those after share their leading bytes.
    docs = [(1, "aé0123456789😀b"), (2, "cĩ0123456789😁d"), (3, None), (4, "01234")]
    docs += [(5, "56789"), (None, "just this"), (None, "just this")]
    expected = [(1, "ab"), (2, "cd"), *docs[2:5], (None, ""), (None, "")]
    assert check_and_collect_documents(
        remove_repeats(create_dataframe(spark, docs), 8)
    ) == Counter(expected)


def test_removes_passages_meeting_word_or_byte_threshold(spark):
    def make_passage(letter, n_words):
        return " ".join(f"{letter}{i:03}" for i in range(n_words))

    def make_docs(passages):
        return [
            (ord(text[0]), fmt.format(text))
            for text in passages
            for fmt in get_formats(text)
        ]

    def get_formats(text):
        return "%s({})" % text[0], "%s[{}]" % text[0]

    unspaced = [make_passage(letter, 100).replace(" ", "") for letter in "de"]
    long_passages = [
        make_passage("a", 51),
        make_passage("é", 51).replace(" ", "\n"),
        unspaced[0],
    ]
    short_docs = make_docs([make_passage("c", 50), unspaced[1][:-1]])
    edge_cases = [(None, None), (1, ""), (None, generate_text("long", 30_000))]
    stripped_docs = [
        (ord(text[0]), fmt.format(""))
        for text in long_passages
        for fmt in get_formats(text)
    ]
    duplicates = [(2, generate_text("twice"))] * 2
    result_df = remove_long_passages(
        create_dataframe(
            spark, make_docs(long_passages) + short_docs + edge_cases + duplicates
        )
    )
    assert check_and_collect_documents(result_df) == Counter(
        stripped_docs + short_docs + edge_cases + [(2, "")] * 2
    )


def test_handles_empty_table(spark):
    assert_finds_all_repeats(spark, [], 400)
    assert not check_and_collect_documents(
        remove_long_passages(create_dataframe(spark, []))
    )
