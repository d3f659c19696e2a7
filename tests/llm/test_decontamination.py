"""Tests for the suffix automaton and contamination detection, checked against brute-force n-gram matching."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chubasco.llm import queries, sql
from chubasco.llm.decontamination import (
    SuffixAutomaton,
    decontaminate,
    find_contamination,
)
from chubasco.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_corpus_sql,
    documents,
    normalised_words,
    random_words,
    ngrams,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
LETTERS = st.text("abc", max_size=20)


@settings(deadline=None, max_examples=300)
@given(st.lists(LETTERS, max_size=4), LETTERS, st.integers(1, 25))
def test_automaton_tracks_longest_matching_suffix(items, text, max_length):
    def longest_match_length(end: int) -> int:
        match_lengths = (
            n
            for n in range(min(end, max_length) + 1)
            if any(text[end - n : end] in item for item in items)
        )
        return max(match_lengths, default=0)

    lengths = [length for _, length in SuffixAutomaton(items).stream(text, max_length)]
    assert lengths == [longest_match_length(end) for end in range(1, len(text) + 1)]


def _brute_force(text: str | None, items: list[tuple]) -> tuple:
    words = normalised_words(text)
    matched_positions = set()
    matched_ids = set()
    ngram_cache = {}
    for item_id, item_text in items:
        size = min(13, len(normalised_words(item_text)))
        item_ngrams = set(ngrams(normalised_words(item_text), size)) if size else set()
        for start, ngram in enumerate(
            ngram_cache.get(size) or ngram_cache.setdefault(size, ngrams(words, size))
        ):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    remaining_words = [
        word for position, word in enumerate(words) if position not in matched_positions
    ]
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        len(matched_positions) > 0 and 20 * len(matched_positions) >= len(words),
        remaining_words,
    )


@pytest.mark.parametrize("automaton_bytes", [2**21, 700])
def test_find_contamination_matches_brute_force(spark, automaton_bytes):
    rng = random.Random(7)
    passages = [random_words(rng, 30) for _ in range(6)] + [
        random_words(rng, 40, 2) for _ in range(4)
    ]
    passages += [passages[0][5:20], passages[1][3:6], ["Solo"]]
    items = [
        *enumerate(map(" ".join, passages)),
        (20, None),
        (21, "?!"),
        (None, "NO id"),
        (12, "solo"),
        (30, "É é"),
    ]
    texts = [
        random_words(rng, 400, 2),
        random_words(rng, 100_000) + passages[2],
        ["é", "É"],
        ["É,", "é"],
    ]
    texts += [
        random_words(rng, n_words) + passages[3][:13] for n_words in (247, 248)
    ] + [passages[4][:7], passages[4][7:19]]
    for _ in range(100):
        excerpt = rng.choice(passages)[rng.randrange(3) :][: rng.choice([12, 13, 30])]
        texts.append(
            random_words(rng, rng.randrange(200))
            + [word.upper() for word in excerpt]
            + random_words(rng, 5)
        )
    rows = [*enumerate(map(", ".join, texts)), *EDGE_CASE_DOCUMENTS]

    benchmark = create_small_dataframe(spark, items, BENCHMARK_SCHEMA)
    results = find_contamination(
        documents(spark, rows), benchmark, automaton_bytes=automaton_bytes
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        summary = (
            row.n_words,
            row.n_hit,
            row["items"],
            row.contaminated,
            normalised_words(row.clean_text),
        )
        assert summary == _brute_force(row.text, items)
    assert next(row.longest_match for row in results if row.doc_id == 1) == 30


def test_drops_contaminated_documents_and_removes_minor_overlaps(spark):
    column_names = ("row", "n_hit", "clean_text", "earlier")
    filler = "word " * 99
    docs = documents(
        spark, [(1, "The secret answer"), (2, f"{filler}secret ANSWER end"), (3, None)]
    )
    cleaned = decontaminate(
        with_clashing_columns(docs, *column_names),
        create_small_dataframe(spark, [(1, "secret answer")], BENCHMARK_SCHEMA),
    )
    assert_rows(cleaned, [(2, f"{filler}end", *column_names), (3, None, *column_names)])


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "twin")]), (EDGE_CASE_DOCUMENTS, [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert_rows(
        decontaminate(
            documents(spark, rows),
            create_small_dataframe(spark, items, BENCHMARK_SCHEMA),
        ),
        rows,
    )


def test_benchmark_contamination_matches_sql(spark, medium_dir):
    actual = queries.benchmark_contamination(spark, medium_dir)
    assert_matches_corpus_sql(actual, medium_dir, sql.BENCHMARK_CONTAMINATION)
