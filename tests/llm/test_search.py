"""Test top-k vector search against brute-force inner products."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from chubasco.llm import queries, sql
from chubasco.llm.search import quantize, top_k
from chubasco.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import assert_matches_corpus_sql, with_clashing_columns

SCHEMA = "vec_id bigint, vector array<bigint>"


def _brute_force(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    def filter_valid(rows: list[tuple]) -> list[tuple]:
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    hits = []
    for query_id, query_vector in filter_valid(query_rows):
        scores = [
            (-sum(map(int.__mul__, query_vector, vector)), vec_id)
            for vec_id, vector in filter_valid(candidate_rows)
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return hits


@pytest.mark.parametrize("filled, block_rows", [(1.0, 4096), (0.1, 4096), (0.3, 25)])
def test_top_k_matches_brute_force(spark, filled, block_rows):
    rng = random.Random(3)
    rows = [
        (n, [rng.randint(-3, 3) * (rng.random() < filled) for _ in range(12)])
        for n in range(200)
    ]
    rows += [(n, [2] * 12) for n in range(200, 300)]
    rows += [
        (300, None),
        (305, [1, None]),
        (None, [9]),
        (310, []),
        (315, [2**30]),
        (320, [1] * 40),
        (5, [7]),
        (5, [7]),
    ]
    query_rows = [row for row in rows if row[0] is None or row[0] % 5 == 0]
    input_dfs = (
        with_clashing_columns(
            create_small_dataframe(spark, data, SCHEMA), "row", "id", "rank"
        )
        for data in (query_rows, rows)
    )
    assert_rows(top_k(*input_dfs, 5, block_rows), _brute_force(query_rows, rows, 5))


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(0, [1]), (1, [-4])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = create_small_dataframe(spark, rows, SCHEMA)
    assert_rows(top_k(vectors_df, vectors_df, 5), _brute_force(rows, rows, 5))


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [float("nan")], [1.0, float("-inf")], [1.0, None], None]
    quantized_df = create_small_dataframe(
        spark, zip(vectors), "vector array<float>"
    ).select(quantize(col("vector"), 256))
    assert [row[0] for row in quantized_df.collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_sql(spark, small_dir):
    assert_matches_corpus_sql(
        queries.nearest_vectors(spark, small_dir), small_dir, sql.NEAREST_VECTORS
    )
