"""Standard reports. Each takes a `Star`, so it can run on either stored Gold tables or source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    lit,
    row_number,
)

from chubasco.dashboard.measures import (
    CHANNEL_MEASURES,
    FACT_MEASURES,
    Request,
    aggregate_across_channels,
    build_aggregates,
    evaluate,
)
from chubasco.dashboard.star import CHANNEL_NAME, Star
from chubasco.functions.statistics import pearson, total
from chubasco.operators.joins import null_safe_join
from chubasco.operators.ranking import (
    top_k_per_group,
    with_rank_descending,
    with_running_total,
)
from chubasco.operators.totals import share_of_group, with_grand_total
from chubasco.plans.daily_sales import training_table
from chubasco.plans.star import IN_STORE, ONLINE
from chubasco.runtime import materialize, materialize_observed

REGION_COLUMNS = ("region_id", "region_nombre")


def rain_sales_by_region(star: Star) -> DataFrame:
    """Return sales and mean rainfall by region."""
    return evaluate(star, Request(["sales", "mean_rainfall"], REGION_COLUMNS))


def channel_mix_by_region(star: Star) -> DataFrame:
    """Return in-store, online and other sales by region, with the online share of the two known channels."""
    return evaluate(
        star, Request(["sales", *CHANNEL_MEASURES], REGION_COLUMNS)
    ).selectExpr(
        *REGION_COLUMNS,
        *CHANNEL_MEASURES,
        "sales - in_store_sales - online_sales AS other_sales",
        "try_divide(online_sales, in_store_sales + online_sales) AS online_share",
    )


def weekday_pattern(star: Star) -> DataFrame:
    """Return each weekday's share of regional sales, excluding null dates, and flag the lowest-selling days."""
    weekday_sales = evaluate(
        star, Request(["sales"], [*REGION_COLUMNS, "dia_semana"])
    ).filter("dia_semana IS NOT NULL")
    is_weakest = col("sales") == F.min("sales").over(Window.partitionBy("region_id"))
    return weekday_sales.withColumns(
        {"share": share_of_group("sales", "region_id"), "is_weakest": is_weakest}
    )


def sales_by_axis(star: Star) -> DataFrame:
    """Return sales series by weekday, by day and by month, for a chart with a selectable time axis."""
    bucketed_sales = evaluate(star, Request(["sales"], ["fecha_dia"])).selectExpr(
        "sales",
        """stack(3,
            'weekday', string(dayofweek(fecha_dia)),
            'day', string(fecha_dia),
            'month', format_string('%04d-%02d', year(fecha_dia), month(fecha_dia))
        ) AS (axis, bucket)""",
        "fecha_dia",
    )
    bucket = expr("if(fecha_dia IS NULL, NULL, bucket) AS bucket")
    return bucketed_sales.groupBy("axis", bucket).agg(F.sum("sales").alias("sales"))


def cube(star: Star) -> DataFrame:
    """Return measures for every combination of region, month and channel, with all subtotals."""
    dimensions = {
        "by_region": "region_id",
        "by_month": "month_start",
        "by_channel": "channel",
    }
    fact_df = star.fact_with(["month_start", CHANNEL_NAME]).withColumn(
        "channel", col(CHANNEL_NAME)
    )
    grouping_flags = [
        (grouping(column) == 0).alias(flag) for flag, column in dimensions.items()
    ]
    measures = [*FACT_MEASURES, *CHANNEL_MEASURES]
    cube_df = with_grand_total(
        fact_df,
        lambda df: df.cube(*dimensions.values()),
        *grouping_flags,
        *build_aggregates(measures),
    )
    cube_df = aggregate_across_channels(
        cube_df, CHANNEL_MEASURES, [*dimensions, "region_id", "month_start"]
    )
    return cube_df.select(*dimensions, *dimensions.values(), *measures)


def product_ranking(star: Star) -> DataFrame:
    """Assign each sold product a `position` by descending sales, breaking ties by ascending product ID."""
    product_sales = evaluate(star, Request(["sales"], ["producto_id"])).filter(
        "producto_id IS NOT NULL"
    )
    ranked_df = with_running_total(
        product_sales, [], [desc("sales"), "producto_id"], lit(1)
    )
    return ranked_df.join(star.products, "producto_id", "left").selectExpr(
        "int(before + 1) AS position", "producto_id", "producto_nombre", "sales"
    )


def top_products(star: Star, k: int = 2) -> DataFrame:
    """Return the top `k` products and their share of total sales. The total includes sales with a null product ID."""
    product_sales, metrics = materialize_observed(
        evaluate(star, Request(["sales"], ["producto_id"])), sales=total("sales")
    )
    sort_order = desc("sales"), asc("producto_id")
    top_k_df = (
        product_sales.filter("producto_id IS NOT NULL").orderBy(*sort_order).limit(k)
    )
    rank_window = Window.orderBy(*sort_order)
    ranked_df = top_k_df.withColumns(
        {
            "position": row_number().over(rank_window),
            "share": col("sales") / metrics["sales"],
            "cumulative_share": F.sum("sales").over(rank_window) / metrics["sales"],
        }
    )
    return ranked_df.join(star.products, "producto_id", "left").select(
        "position",
        "producto_id",
        "producto_nombre",
        "sales",
        "share",
        "cumulative_share",
    )


def best_products_per_store(star: Star, k: int = 1) -> DataFrame:
    """Return each store's top `k` products by sales, including ties."""
    product_sales = evaluate(
        star, Request(["sales"], ["tienda_id", "producto_id"])
    ).dropna()
    return top_k_per_group(product_sales, ["tienda_id"], desc("sales"), k, "sales_rank")


def top_products_by_weather(star: Star, k: int = 5) -> DataFrame:
    """Return the top `k` products per region on wet and on dry days, with `lift` over their overall regional share."""
    group_cols = ["region_id", "weather"]
    product_sales = materialize(
        star.fact.filter("producto_id IS NOT NULL AND precip_max IS NOT NULL")
        .withColumn("weather", expr("if(precip_max > 0, 'wet', 'dry')"))
        .groupBy(*group_cols, "producto_id")
        .agg(*build_aggregates(["sales"]))
        .withColumn(
            "product_sales",
            F.sum("sales").over(Window.partitionBy("region_id", "producto_id")),
        )
    )
    totals = product_sales.groupBy(*group_cols).agg(F.sum("sales").alias("group_sales"))
    totals = totals.withColumn(
        "region_sales", F.sum("group_sales").over(Window.partitionBy("region_id"))
    )
    top_k_df = null_safe_join(
        top_k_per_group(product_sales, group_cols, desc("sales"), k, "sales_rank"),
        totals,
        group_cols,
    )
    return top_k_df.join(star.products, "producto_id", "left").selectExpr(
        *group_cols,
        "producto_id",
        "producto_nombre",
        "sales",
        "sales_rank",
        "sales / group_sales AS share",
        "(sales / group_sales) / (product_sales / region_sales) AS lift",
    )


def channel_shift_by_rain(star: Star) -> DataFrame:
    """Return each region's online share of sales on wet and on dry days, with the difference as `shift`."""
    is_wet = col("precip_max") > 0
    is_online = col(CHANNEL_NAME) == ONLINE
    fact_df = star.fact_with([CHANNEL_NAME]).filter(
        is_wet.isNotNull() & col(CHANNEL_NAME).isin(IN_STORE, ONLINE)
    )
    conditions = {
        "wet_sales": is_wet,
        "dry_sales": ~is_wet,
        "wet_online": is_wet & is_online,
        "dry_online": ~is_wet & is_online,
    }
    counts = fact_df.groupBy("region_id").agg(
        *(
            total("fact_rows", condition).alias(name)
            for name, condition in conditions.items()
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(wet_online, wet_sales) AS wet_share",
        "try_divide(dry_online, dry_sales) AS dry_share",
    ).withColumn("shift", expr("wet_share - dry_share"))


def store_scorecard(star: Star, invoices: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each store's sales, productivity, weather measures and rank within its region.

    `invoices` can be any table with `tienda_id` and `factura_id`, such as the sales table or the full fact table.
    """
    store_measures = evaluate(star, Request(list(FACT_MEASURES), ["tienda_id"]))
    invoice_counts = invoices.groupBy("tienda_id").agg(
        count_distinct("factura_id").alias("invoices")
    )
    scorecards = (
        star.stores.join(store_measures, "tienda_id", "left")
        .join(invoice_counts, "tienda_id", "left")
        .join(
            sizes.selectExpr("id AS tamano_id", "nombre AS size_name"),
            "tamano_id",
            "left",
        )
        .fillna({"sales": 0, "invoices": 0})
        .selectExpr(
            "tienda_id",
            "region_id",
            "size_name",
            "sales",
            "invoices",
            "if(empleados > 0, sales / empleados, NULL) AS sales_per_employee",
            "mean_rainfall",
            "mean_sensor_km",
        )
    )
    return with_rank_descending(
        materialize(scorecards), ["region_id"], "sales", "region_rank"
    )


def rain_sales_correlation(star: Star) -> DataFrame:
    """Compute Pearson's r of rainfall and sales per region, over the training table, and across regional totals."""

    def build_correlation_aggregates(rainfall_col: str, sales_col: str) -> list:
        return [
            count(sales_col).alias("pairs"),
            pearson(rainfall_col, sales_col).alias("r"),
        ]

    daily_correlations = with_grand_total(
        training_table(star.fact),
        lambda df: df.rollup("region_id"),
        expr("if(grouping(region_id) = 0, 'region', 'all') AS scope"),
        *build_correlation_aggregates("precip_promedio", "num_ventas"),
    )
    region_totals = rain_sales_by_region(star).dropna(
        subset=["region_id", "mean_rainfall"]
    )
    cross_region_correlation = region_totals.agg(
        lit("region_totals").alias("scope"),
        *build_correlation_aggregates("mean_rainfall", "sales"),
    )
    return daily_correlations.select("scope", "region_id", "pairs", "r").unionByName(
        cross_region_correlation, allowMissingColumns=True
    )
