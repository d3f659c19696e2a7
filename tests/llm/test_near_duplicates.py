"""Test near-duplicate clusters against all-pairs comparison, and signatures against exact weighted Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from chubasco.llm import near_duplicates, queries
from chubasco.llm.frames import map_groups
from chubasco.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    signature,
    weighted_jaccard,
)
from chubasco.llm.tables import read_table
from chubasco.llm.words import mix64
from chubasco.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    brute_force_duplicate_clusters,
    documents,
    random_words,
    with_clashing_columns,
)


@pytest.mark.parametrize("elements, scale", [(1, 1), (5, 0.3), (40, 6), (60_000, 1)])
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    hashes = np.sort(mix64(np.arange(1, elements + 1, dtype=np.uint64)))
    left, right = ((hashes, rng.uniform(0.2, 1, elements) * scale) for _ in range(2))
    expected = np.minimum(left[1], right[1]).sum() / np.maximum(left[1], right[1]).sum()
    assert weighted_jaccard(left, right) == pytest.approx(expected)
    assert (signature(left, 4096) == signature(right, 4096)).mean() == pytest.approx(
        expected, abs=0.03
    )


def _replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.random()}" if position in positions else word
        for position, word in enumerate(words)
    ]


def _build_corpus() -> list[tuple]:
    """Build a corpus of difficult near-duplicate cases.

    Includes a large cluster near the similarity threshold, a long chain of edits, shared boilerplate,
    exact duplicates and very short texts.
    """
    rng = random.Random(2)
    original = random_words(rng, 200)
    boilerplate = random_words(rng, 60)
    chain = [random_words(rng, 150)]
    long_doc = random_words(rng, 99_000)
    for _ in range(25):
        chain.append(_replace_random_words(rng, chain[-1], 2))
    texts = [
        _replace_random_words(rng, original, rng.randrange(1, 7)) for _ in range(120)
    ] + chain
    texts += [boilerplate + random_words(rng, rng.randrange(4, 30)) for _ in range(80)]
    texts += (
        [random_words(rng, 30)] * 100
        + [random_words(rng, n) for n in range(1, 40)]
        + [["a", "b"], ["A", "B"], ["b", "a"]]
    )
    texts += [
        ["la"] * 50,
        ["la"] * 55,
        ["la"] * 200,
        long_doc,
        _replace_random_words(rng, long_doc, 99),
        long_doc[:50_000],
    ]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_DOCUMENTS,
        (None, " ".join(original)),
    ]


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(block_rows=6, damping=0.5)]
)
def test_clusters_match_brute_force(spark, likeness):
    rows = _build_corpus()
    cluster_ids = brute_force_duplicate_clusters(rows, likeness.damping)
    result_df = near_duplicate_classes(documents(spark, rows), likeness)
    assert_rows(
        result_df.select("doc_id", "class_id"),
        [(row[0], cluster_id) for row, cluster_id in zip(rows, cluster_ids)],
    )
    cluster_sizes = Counter(cluster_ids)
    for row in result_df.filter("doc_id < 903").collect():
        assert (row.class_size, row.is_kept) == (
            cluster_sizes[row.class_id],
            row.doc_id == row.class_id,
        )


def test_large_cluster_with_two_centres_shuffles_few_rows_per_member(
    spark, monkeypatch
):
    rng = random.Random(5)
    original = random_words(rng, 400)
    revised = original[:365] + random_words(rng, 35)
    texts = [
        _replace_random_words(rng, centre, 1)
        for centre in (original, revised)
        for _ in range(1500)
    ]
    row_counts = []

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    result_df = near_duplicate_classes(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows(
        result_df.select("class_id", "class_size").distinct(), [(0, len(texts))]
    )
    assert sum(row_counts) < 1.25 * len(texts)


def test_outlier_in_large_bucket_is_compared_with_each_member_once(spark):
    rows = [*((7, 0, node, 0) for node in range(999)), (7, 0, 999, 999)]
    members_df = create_small_dataframe(
        spark, rows, "bucket bigint, band int, node bigint, label bigint"
    )
    tile_counts_df = (
        near_duplicates._assign_tiles(members_df, block_rows=10).groupBy("node").count()
    )
    assert_rows(tile_counts_df.filter("node != 999").select("count").distinct(), [(1,)])


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    extra_columns = "order", "version", "node", "first"
    expected = [(900, None), (None, "no id"), (903, "twin"), (903, "other")]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS), *extra_columns)
    assert_rows(
        drop_near_duplicates(docs), [(*row, *extra_columns) for row in expected]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    result_df = queries.near_duplicate_classes(spark, medium_dir).select(
        "doc_id", "class_id"
    )
    assert_rows(
        result_df,
        [
            (row[0], cluster_id)
            for row, cluster_id in zip(rows, brute_force_duplicate_clusters(rows))
        ],
    )
