"""Small test corpora and pure-Python reference implementations. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chubasco.runtime import create_small_dataframe
from tests.compare import assert_matches_table

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")

# Null and duplicate IDs, duplicate rows, and texts without words.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \n\t"),
    (None, "no id"),
    (903, "twin"),
    (903, "twin"),
    (903, "other"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns. Each holds its own name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def assert_matches_corpus_sql(actual: DataFrame, corpus_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
            )
        assert_matches_table(actual, pa.table(connection.sql(sql)))


def verbatim_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalised_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def order_of(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def reference_substring_dedup(rows: Sequence[tuple], window: int) -> list[list[str]]:
    first_doc_by_ngram: dict[tuple, float] = {}
    for doc_id, text in sorted(rows, key=lambda row: order_of(row[0])):
        for ngram in ngrams(verbatim_words(text), window):
            first_doc_by_ngram.setdefault(ngram, order_of(doc_id))
    remaining_words = []
    for doc_id, text in rows:
        words, seen, removed_positions = verbatim_words(text), set(), set()
        for start, ngram in enumerate(ngrams(words, window)):
            if ngram in seen or first_doc_by_ngram[ngram] < order_of(doc_id):
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return remaining_words


def brute_force_duplicate_clusters(
    rows: Sequence[tuple], damping: float = 1.0
) -> list[int | None]:
    """Return the smallest document ID in each row's near-duplicate cluster."""
    tokenized = [verbatim_words((text or "").lower()) for _, text in rows]
    shingle_counts = (
        Counter(ngrams(words, 5) or [tuple(words)]) for words in tokenized
    )
    weights = [
        {shingle: count**damping for shingle, count in counts.items()}
        for counts in shingle_counts
    ]
    totals, clusters = [sum(doc_weights.values()) for doc_weights in weights], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if clusters[a] != clusters[b] and min(totals[a], totals[b]) >= 0.79 * max(
            totals[a], totals[b]
        ):
            intersection = sum(
                min(weights[a][shingle], weights[b][shingle])
                for shingle in weights[a].keys() & weights[b].keys()
            )
            if intersection / (totals[a] + totals[b] - intersection) >= 0.8:
                clusters = [
                    clusters[a] if cluster == clusters[b] else cluster
                    for cluster in clusters
                ]
    min_doc_ids = {}
    for (doc_id, _), cluster in zip(rows, clusters):
        min_doc_ids[cluster] = min(min_doc_ids.get(cluster), doc_id, key=order_of)
    return [min_doc_ids[cluster] for cluster in clusters]
