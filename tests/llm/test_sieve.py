"""Test that the Bloom filter keeps every document sharing an n-gram with a benchmark item, with few false positives."""

from __future__ import annotations

import random

import pytest

from chubasco.llm.sieve import MAX_BLOOM_CELLS, filter_candidate_documents
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
    with_clashing_columns,
)


@pytest.mark.parametrize("most_cells, most_others", [(MAX_BLOOM_CELLS, 3), (20, 300)])
def test_no_false_negatives_regardless_of_filter_saturation(
    spark, most_cells, most_others
):
    rng = random.Random(5)
    passages = [random_words(rng, 30) for _ in range(20)] + [
        ["short", "item"],
        ["solo"],
    ]
    contaminated_texts = [
        random_words(rng, n) + [word.upper() for word in passage[-13:]]
        for n, passage in enumerate(passages)
    ]
    contaminated_texts.append(random_words(rng, 100_000) + passages[0][:13] + ["end"])
    clean_texts = [
        random_words(rng, 40) + rng.choice(passages[:20])[:12] + ["end"]
        for _ in range(290)
    ]
    rows = [
        *enumerate(map(", ".join, contaminated_texts + clean_texts)),
        *EDGE_CASE_DOCUMENTS,
    ]
    benchmark_df = documents(
        spark, [*enumerate(map(" ".join, passages)), (30, None), (31, ""), (32, "?!")]
    )

    docs = with_clashing_columns(documents(spark, rows), "passes")
    candidate_ids = {
        row.doc_id
        for row in filter_candidate_documents(
            docs, benchmark_df, 13, most_cells
        ).collect()
    }
    assert (
        candidate_ids >= set(range(len(contaminated_texts)))
        and len(candidate_ids) <= len(contaminated_texts) + most_others
    )


@pytest.mark.parametrize(
    "rows, items",
    [
        ([], [(1, "twin")]),
        (EDGE_CASE_DOCUMENTS, []),
        (EDGE_CASE_DOCUMENTS, [(1, None)]),
    ],
)
def test_no_candidates_when_either_input_has_no_words(spark, rows, items):
    assert filter_candidate_documents(
        documents(spark, rows), documents(spark, items), 13
    ).isEmpty()
