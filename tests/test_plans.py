"""Tests for physical plans under large-cluster settings: invoice line shuffle counts and store skew handling."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from chubasco.analysis import queries as analysis
from chubasco.analysis.sql import SALES_LATEST_READING
from chubasco.plans import queries as plans
from chubasco.plans import sales, star
from chubasco.plans.sql import ENRICHED_SALES, FACT_SALES
from chubasco.runtime import materialize_lookup
from tests.compare import assert_matches_sql


def _count_invoice_line_shuffles(df: DataFrame) -> int:
    """Count the shuffle exchanges between the invoice line scan and the root of the plan."""

    def count_exchanges(node) -> int | None:
        children = [node.children().apply(i) for i in range(node.children().size())]
        if not children:
            return 0 if "fecha_venta" in node.schema().simpleString() else None
        child_counts = [
            count for count in map(count_exchanges, children) if count is not None
        ]
        return (
            sum(child_counts) + (node.nodeName() == "Exchange")
            if child_counts
            else None
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan().initialPlan())


@pytest.mark.parametrize(
    "query, sql, exchanges",
    [
        pytest.param(plans.fact_sales, FACT_SALES, 2, id="fact"),
        pytest.param(plans.enriched_sales, ENRICHED_SALES, 2, id="enriched"),
        pytest.param(
            analysis.sales_latest_reading, SALES_LATEST_READING, 3, id="latest_reading"
        ),
    ],
)
def test_invoice_lines_have_no_redundant_shuffles(
    spark, odd_dir, large_cluster, query, sql, exchanges
):
    df = query(spark, odd_dir)
    assert _count_invoice_line_shuffles(df) == exchanges
    assert_matches_sql(df, odd_dir, sql)


def test_skewed_store_is_split_across_partitions_even_for_a_single_day(
    spark, large_cluster, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    day_expr = f"DATE '{date(1970, 1, 1)}' AS fecha_dia"
    lines_df = spark.range(90_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS tienda_id", day_expr
    )
    null_exprs = [
        f"int(null) AS {name}"
        for name in ("sensor_nombre", "distancia_km", *star.STORE_ATTRIBUTES)
    ]
    stores_df = spark.range(1000).selectExpr(
        "id AS tienda_id", "id AS sensor_id", *null_exprs
    )
    rainfall_df = spark.range(1000).selectExpr(
        "id sensor_id", day_expr, "0d precip_promedio", "0d precip_max", "0d precip_min"
    )
    for joined_df in sales.with_store_and_rainfall(
        lines_df, stores_df, rainfall_df, [0]
    ), star.with_store_attributes(lines_df, materialize_lookup(stores_df)):
        partition_counts = (
            joined_df.withColumn("task", spark_partition_id())
            .toPandas()
            .task.value_counts()
        )
        assert partition_counts.sum() == 90_000 and partition_counts.max() < 10_000
