"""Test histogram-sort sharding against a plain sort with running totals."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count_distinct, lit

from chubasco.llm import queries
from chubasco.llm.sharding import assign_shards, grouped_key, write_shards
from chubasco.llm.tables import read_table
from chubasco.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import with_clashing_columns

SCHEMA = "key bigint, size bigint"


def _assign_and_check_shards(
    spark, rows: list[tuple], num_shards: int, divide_ties: bool = False
) -> list:
    """Assign shards and return the rows ordered by shard and slot, asserting sorted keys and contiguous slots."""
    df = with_clashing_columns(
        create_small_dataframe(spark, rows, SCHEMA), "range", "shard"
    )
    assigned_rows = assign_shards(
        df, col("key"), col("size"), num_shards, divide_ties=divide_ties
    ).collect()
    assigned_rows.sort(key=lambda row: (row.shard, row.slot))
    assert Counter(row[:3] for row in assigned_rows) == Counter(
        (*row, "range") for row in rows
    )
    keys = [-(2**63) if row.key is None else row.key for row in assigned_rows]
    assert keys == sorted(keys)
    counts = Counter(row.shard for row in assigned_rows).values()
    assert [row.slot for row in assigned_rows] == [
        slot for count in counts for slot in range(count)
    ]
    return assigned_rows


def test_dense_key_ranges_are_refined_until_shards_are_balanced(spark):
    rng = random.Random(5)
    keys = [
        *range(20_000),
        *(rng.randrange(-(2**63), 2**63) for _ in range(20_000)),
        -(2**63),
        2**63 - 1,
    ]
    shard_sizes = Counter()
    for row in _assign_and_check_shards(
        spark, [(key, rng.randrange(1, 50)) for key in keys], 7
    ):
        shard_sizes[row.shard] += row.size
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / 7] * 7, rel=0.002
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 5)],
        [(1, 0), (2, 0)],
        [(None, 3), (4, None), (5, -1), (6, 10**12), (7, 1)],
        [(3, 2)] * 50 + [(4, 2)],
    ],
)
def test_edge_case_rows_are_assigned_to_valid_shards(spark, rows):
    assigned_rows = _assign_and_check_shards(spark, rows, 4)
    assert len({(row.key, row.shard) for row in assigned_rows}) == len(
        {row.key for row in assigned_rows}
    )
    assert all(0 <= row.shard < 4 for row in assigned_rows)


@pytest.mark.parametrize("hot_key", [None, 0, 2**63 - 1])
def test_divide_ties_splits_hot_key_across_shards(spark, hot_key):
    rng = random.Random(6)
    rows = [(hot_key, 9)] * 10_000 + [
        (rng.randrange(-(2**63), 2**63), 9) for _ in range(20_000)
    ]
    counts = Counter(
        row.shard for row in _assign_and_check_shards(spark, rows, 10, divide_ties=True)
    )
    assert list(counts.values()) == pytest.approx([3000] * 10, rel=0.002)


def test_query_balances_identical_rows(spark, tmp_path):
    spark.range(400).selectExpr("bigint(null) doc_id", "'same' text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assigned_df = queries.document_shards(spark, str(tmp_path)).select("shard", "slot")
    assert_rows(
        assigned_df, [(shard, slot) for shard in range(40) for slot in range(10)]
    )


def test_only_oversized_groups_are_split_across_shards(spark, tmp_path):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id div 4) AS team")
    assigned_df = assign_shards(df, grouped_key(col("team"), col("id")), lit(1), 10)
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert [
        row["count"] for row in written_df.groupBy("shard").count().collect()
    ] == pytest.approx([3000] * 10, abs=6)
    assert_rows(
        written_df.groupBy("team")
        .agg(count_distinct("shard").alias("n"))
        .where("n > 1")
        .select("team"),
        [(-1,)],
    )


def test_query_balances_shard_bytes_to_within_one_document(spark, medium_dir):
    shards_df = queries.document_shards(spark, medium_dir)
    expected_df = read_table(spark, medium_dir, "documents").selectExpr(
        "doc_id", "octet_length(text) + 16", "crc32(text)"
    )
    assert_rows(shards_df.select("doc_id", "size", "text_crc32"), expected_df.collect())
    shards_pdf = shards_df.toPandas()
    shard_sizes = shards_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(40))
        and (shard_sizes - shard_sizes.mean()).abs().max() <= shards_pdf["size"].max()
    )
