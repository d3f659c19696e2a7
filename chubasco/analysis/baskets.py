"""Market basket analysis of products that are frequently bought together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from chubasco.runtime import (
    materialize_lookup,
    materialize_counted,
    create_small_dataframe,
)

MIN_SUPPORT = Fraction(1, 1000)
MIN_BASKETS = 10

_SCHEMA = "products array<bigint>, set_size int, baskets bigint, support double"


def frequent_product_sets(
    tickets: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Find all frequent itemsets of two or more products, with exact counts, using parallel FP-growth.

    A basket is the set of distinct products on an invoice. Products with too few lines cannot be in a frequent
    itemset and are pruned first. This bounds basket size by the mean lines per invoice divided by `min_support`,
    regardless of how many lines or unknown products an invoice has.
    """
    lines = tickets.filter("factura_id IS NOT NULL AND product_id IS NOT NULL").select(
        "factura_id", "product_id"
    )
    total_baskets = lines.select("factura_id").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets), 1)
    candidates = materialize_lookup(
        lines.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    baskets = (
        lines.join(candidates, "product_id")
        .groupBy("factura_id")
        .agg(collect_set("product_id").alias("items"))
    )
    multi_item_baskets, multi_item_count = materialize_counted(
        baskets.filter("size(items) > 1").select("items")
    )
    if multi_item_count < min_count:
        return create_small_dataframe(tickets.sparkSession, [], _SCHEMA)

    # MLlib's threshold is ceil(minSupport * row count). Subtract 0.5 so floating-point error cannot raise it.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / multi_item_count)
        .fit(multi_item_baskets)
        .freqItemsets
    )
    return itemsets.filter("size(items) > 1").selectExpr(
        "sort_array(items) AS products",
        "size(items) AS set_size",
        "freq AS baskets",
        f"freq / {total_baskets} AS support",
    )
