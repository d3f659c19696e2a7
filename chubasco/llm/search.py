"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks of bounded size, and each query block is paired with each
candidate block once. For each pair, an inverted index is built over the candidates, each query term scatter-adds its
weighted postings into a dense score array, and a partial sort selects the local top k. Only those results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    row_number,
    transform,
    when,
)

from chubasco.llm.frames import arrow_schema, to_record_batch
from chubasco.llm.words import expand_counts, find_run_starts
from chubasco.runtime import materialize_counted

_HITS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"

# Number of scores accumulated per batch, sized to stay in the CPU cache while iterating over terms.
_SCORES_PER_BATCH = 2**16


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Return null if any component is null or non-finite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def _build_postings(
    vectors: pa.Array,
) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Build an inverted index from each term to its rows and weights. Frequent terms are stored as dense arrays."""
    weights = vectors.flatten().to_numpy()
    rows, terms = expand_counts(vectors.value_lengths().to_numpy())
    nonzero_idx = np.flatnonzero(weights)
    nonzero_idx = nonzero_idx[np.argsort(terms[nonzero_idx], kind="stable")]
    postings = {}
    for entries in np.split(nonzero_idx, find_run_starts(terms[nonzero_idx]))[1:]:
        if 4 * len(entries) < len(vectors):
            postings[terms[entries[0]]] = rows[entries], weights[entries]
        else:
            dense = np.zeros(len(vectors), np.int64)
            dense[rows[entries]] = weights[entries]
            postings[terms[entries[0]]] = slice(None), dense
    return postings


def _accumulate_scores(
    queries: pa.Array, postings: dict, num_candidates: int
) -> np.ndarray:
    scores = np.zeros((len(queries), num_candidates), np.int64)
    for term, (query_rows, query_weights) in _build_postings(queries).items():
        if term in postings:
            rows, weights = postings[term]
            both_sparse = not isinstance(query_rows, slice) and not isinstance(
                rows, slice
            )
            scores[query_rows[:, None] if both_sparse else query_rows, rows] += (
                query_weights[:, None] * weights
            )
    return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> list[tuple]:
    if not len(queries) or not len(candidates):
        return []
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    postings = _build_postings(candidates["vector"].combine_chunks())
    hits = []
    for batch in queries.to_batches(max(1, _SCORES_PER_BATCH // len(ids))):
        batch_scores = _accumulate_scores(batch["vector"], postings, len(ids))
        for query_row, query_id, scores in zip(
            batch["row"].to_pylist(), batch["id"].to_pylist(), batch_scores
        ):
            non_self_idx = np.flatnonzero(ids != query_id)
            top_idx = non_self_idx[_top_k_indices(scores[non_self_idx], k)]
            hits += [
                (query_row, query_id, *hit)
                for hit in zip(ids[top_idx].tolist(), scores[top_idx].tolist())
            ]
    return hits


def _partition_into_blocks(
    vectors: DataFrame, block_rows: int
) -> tuple[DataFrame, int]:
    """Materialize the valid vectors with unique row ids, and return them with the number of blocks needed."""
    valid = vectors.selectExpr(
        "bigint(vec_id) AS id", "cast(vector AS array<bigint>) AS vector"
    )
    valid = valid.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    materialized, num_rows = materialize_counted(
        valid.withColumn("row", monotonically_increasing_id())
    )
    return materialized, max(1, math.ceil(num_rows / block_rows))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. A query never matches its own id, and ties go to the smaller
    id. Rows with a null id, vector or component are ignored. Shorter vectors are treated as zero-padded. Duplicate
    rows count as separate queries or candidates. Scores are exact 64-bit integers and wrap around on overflow.
    """
    queries, query_blocks = _partition_into_blocks(queries, block_rows)
    candidates, candidate_blocks = _partition_into_blocks(candidates, block_rows)
    schema = arrow_schema(_HITS_SCHEMA)

    def assign_block_pairs(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        replicate_sql = f"explode(sequence(0L, {num_other_blocks - 1})) AS {other_col}"
        return df.selectExpr(
            "*", f"pmod(xxhash64(row), {num_blocks}) AS {block_col}", replicate_sql
        )

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        hits = _search_block(query_table, candidate_table, k)
        return pa.Table.from_batches(
            [to_record_batch(zip(*hits), schema)] if hits else [], schema
        )

    keys = "query_block", "candidate_block"
    query_groups = assign_block_pairs(
        queries, keys[0], query_blocks, keys[1], candidate_blocks
    ).groupBy(*keys)
    candidate_groups = assign_block_pairs(
        candidates, keys[1], candidate_blocks, keys[0], query_blocks
    ).groupBy(*keys)
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    ranked = (
        query_groups.cogroup(candidate_groups)
        .applyInArrow(search_block_pair, _HITS_SCHEMA)
        .withColumn("rank", rank)
    )
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
