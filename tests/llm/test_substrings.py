"""Test substring deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chubasco.llm import queries, sql
from chubasco.llm.substrings import select_anchors, recompress, remove_repeated_spans
from chubasco.llm.words import mix64
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_corpus_sql,
    documents,
    random_words,
    ngrams,
    verbatim_words,
    with_clashing_columns,
    reference_substring_dedup,
)

FEW_WORDS = st.lists(st.integers(1, 3), max_size=25)


@settings(deadline=None, max_examples=300)
@given(FEW_WORDS, FEW_WORDS, FEW_WORDS, st.integers(3, 20))
def test_identical_windows_share_an_anchor_regardless_of_context(
    prefix, repeated, separator, window
):
    words = prefix + repeated + separator + repeated * 3
    hashes = mix64(np.array(words, np.uint64))
    symbols, starts, lengths = recompress(hashes, window - 2)
    expansions = {
        (symbol, tuple(words[start : start + length]))
        for symbol, start, length in zip(symbols, starts, lengths)
    }
    assert (
        len(expansions)
        == len(set(symbols))
        == len({expansion for _, expansion in expansions})
    )

    _, anchors = select_anchors(hashes, window)
    anchor_by_ngram = {}
    for start, (ngram, anchor) in enumerate(
        zip(ngrams(words, window), anchors, strict=True)
    ):
        assert anchor_by_ngram.setdefault(
            ngram, (symbols[anchor], starts[anchor] - start)
        ) == (symbols[anchor], starts[anchor] - start)


def _build_corpus() -> list[tuple]:
    rng = random.Random(1)
    passage, texts = random_words(rng, 60), []
    for _ in range(150):
        start = rng.randrange(30)
        excerpt = passage[start : start + rng.choice([19, 20, 21, 40])]
        texts.append(
            random_words(rng, rng.randrange(40))
            + excerpt
            + random_words(rng, rng.randrange(40))
        )
    texts += [random_words(rng, 3000, 2) for _ in range(3)] + [
        ["a"] * 19,
        ["a"] * 500,
        ["a", "b", "c"] * 100,
        passage * 3,
    ]
    repeated_span = random_words(rng, 25)
    texts += [
        repeated_span + random_words(rng, 9) + repeated_span,
        random_words(rng, 120_000) + passage,
        *[random_words(rng, 50)] * 80,
    ]
    rng.shuffle(texts)
    rows = [
        (index - 50, rng.choice([" ", "\n", " \t"]).join(words))
        for index, words in enumerate(texts)
    ]
    duplicate_text = " ".join(random_words(rng, 30))
    return [
        *rows,
        *EDGE_CASE_DOCUMENTS,
        (None, " ".join(passage)),
        (950, duplicate_text),
        (950, duplicate_text),
        (950, f"{duplicate_text} more"),
    ]


@pytest.mark.parametrize("window", [20, 4])
def test_removed_words_match_brute_force(spark, window):
    rows = _build_corpus()
    deduplicated_rows = remove_repeated_spans(documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, verbatim_words(row.text), row.n_words, row.n_removed)
        for row in deduplicated_rows
    ]
    word_counts = (len(verbatim_words(text)) for _, text in rows)
    expected_words = reference_substring_dedup(rows, window)
    expected = [
        (row[0], remaining, count, count - len(remaining))
        for row, remaining, count in zip(rows, expected_words, word_counts)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {row.text for row in deduplicated_rows if not row.n_removed} <= {
        text for _, text in rows
    }


def test_preserves_extra_columns_and_reports_removed_spans(spark):
    extra_columns = "order", "version", "repeats", "fields", "a.b"
    docs = with_clashing_columns(
        documents(spark, [(1, "a b c"), (2, "x a b c y")]), *extra_columns, "n_words"
    )
    expected = [
        (1, "a b c", *extra_columns, 3, 0, []),
        (2, "x y", *extra_columns, 5, 3, [{"start": 1, "end": 4}]),
    ]
    assert_rows(remove_repeated_spans(docs, 3), expected)


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_query_matches_sql(spark, small_dir):
    assert_matches_corpus_sql(
        queries.substring_dedup(spark, small_dir), small_dir, sql.REPEATED_WORDS
    )
