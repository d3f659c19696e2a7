"""Approximate aggregations using mergeable sketches, where exact results would require a full rescan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from chubasco.functions.statistics import total
from chubasco.operators.totals import with_grand_total
from chubasco.plans.sales import counted_sale_lines, with_sale_day
from chubasco.runtime import materialize_lookup, materialize_observed

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A store-product pair is a heavy hitter if it accounts for at least 1 / HEAVY_HITTER_ONE_IN of sale lines.
HEAVY_HITTER_ONE_IN = 1000


def build_invoice_sketches(
    sales: DataFrame, tickets: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute the exact sale line count and a HyperLogLog sketch of invoice ids per region and day."""
    dated_tickets = with_sale_day(tickets).filter("fecha_dia IS NOT NULL")
    return (
        counted_sale_lines(sales, dated_tickets, ["fecha_dia"], "inner")
        .join(
            materialize_lookup(stores.select("tienda_id", "region_id").dropna()),
            "tienda_id",
        )
        .groupBy("region_id", "fecha_dia")
        .agg(
            F.sum("lines").alias("sales"),
            hll_sketch_agg("factura_id", HLL_PRECISION).alias("invoice_sketch"),
        )
    )


def estimate_distinct_invoices(sketch_df: DataFrame) -> DataFrame:
    """Roll up sale line counts and approximate distinct invoices per region and month, per region, and overall."""
    return with_grand_total(
        sketch_df.withColumn("month_start", trunc("fecha_dia", "month")),
        lambda df: df.rollup("region_id", "month_start"),
        total("sales").alias("sales"),
        hll_sketch_estimate(hll_union_agg("invoice_sketch", True)).alias("invoices"),
    )


def rainfall_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate quantiles of positive rain readings, per sensor and across all sensors (null `sensor_id`)."""
    return (
        readings.filter("valor > 0")
        .rollup("sensor_id")
        .agg(
            count("*").alias("readings"),
            percentile_approx(
                "valor", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("valor").alias("max_value"),
        )
        .selectExpr(
            "sensor_id",
            "readings",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
            "max_value",
        )
    )


def heavy_store_products(
    line_counts: DataFrame, threshold_divisor: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return the store-product pairs that account for at least `1 / threshold_divisor` of sale lines.

    The counts are exact because, after partial aggregation, they cost less than the upstream join.
    """
    counts, metrics = materialize_observed(
        line_counts.dropna(subset=["tienda_id", "product_id"]), lines=total("lines")
    )
    return counts.filter(
        col("lines") >= -(-metrics["lines"] // threshold_divisor)
    ).selectExpr(
        "tienda_id",
        "product_id",
        "lines AS estimated_sales",
        f"{metrics['lines']}L AS total_sales",
    )
