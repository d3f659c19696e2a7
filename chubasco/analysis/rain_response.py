"""Sales response to rain in the store-day panel: t-tests, regression slopes, deciles and confidence intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    lit,
    rank,
    regr_intercept,
    regr_slope,
    try_divide,
    var_samp,
    when,
)

from chubasco.functions.statistics import (
    pearson,
    deterministic_sum,
    has_multiple_values,
)
from chubasco.operators.joins import null_safe_join
from chubasco.operators.ranking import value_ranks, values_at_ranks, with_running_total
from chubasco.runtime import materialize, materialize_counted, estimate_task_count

RESAMPLES = 1000
BOOTSTRAP_SEED = 42


def wet_dry_test(panel: DataFrame) -> DataFrame:
    """Run Welch's t-test per store, comparing mean sales on wet and dry days."""
    groups = {
        "wet": expr("if(precip_max > 0, sales, NULL)"),
        "dry": expr("if(precip_max <= 0, sales, NULL)"),
    }
    moments = (
        panel.filter("precip_max IS NOT NULL")
        .groupBy("tienda_id")
        .agg(
            *(count(sales).alias(f"{group}_days") for group, sales in groups.items()),
            *(avg(sales).alias(f"{group}_mean") for group, sales in groups.items()),
            *(
                when(
                    has_multiple_values(sales),
                    try_divide(var_samp(sales), count(sales)),
                )
                .otherwise(0.0)
                .alias(f"{group}_noise")
                for group, sales in groups.items()
            ),
        )
    )
    mean_diff_variance = (
        "if(wet_days > 1 AND dry_days > 1, nullif(wet_noise + dry_noise, 0), NULL)"
    )
    dof_denominator = "try_divide(pow(wet_noise, 2), wet_days - 1) + try_divide(pow(dry_noise, 2), dry_days - 1)"
    return moments.selectExpr(
        "* EXCEPT (wet_noise, dry_noise)",
        f"(wet_mean - dry_mean) / sqrt({mean_diff_variance}) AS t_value",
        f"try_divide(pow({mean_diff_variance}, 2), {dof_denominator}) AS degrees_of_freedom",
    )


def _mean_rank(col_name: str) -> Column:
    """Rank a column within each store, assigning tied values their average rank."""
    window = Window.partitionBy("tienda_id").orderBy(col_name)
    return (rank().over(window) + count("*").over(window)) / 2


def rain_sensitivity(panel: DataFrame) -> DataFrame:
    """Compute each store's least-squares fit of sales on mean rainfall, with Pearson and Spearman correlations."""
    rank_cols = {
        "sales_rank": _mean_rank("sales"),
        "rain_rank": _mean_rank("precip_max"),
    }
    rain_varies = has_multiple_values("precip_promedio")
    return (
        panel.filter("precip_promedio IS NOT NULL")
        .withColumns(rank_cols)
        .groupBy("tienda_id")
        .agg(
            count("*").alias("day_count"),
            when(rain_varies, regr_slope("sales", "precip_promedio")).alias("slope"),
            when(rain_varies, regr_intercept("sales", "precip_promedio")).alias(
                "intercept"
            ),
            pearson("precip_promedio", "sales").alias("pearson"),
            pearson(*rank_cols).alias("spearman"),
        )
    )


def sales_by_rain_decile(panel: DataFrame) -> DataFrame:
    """Compute mean and median sales for dry days (band 0) and each exact rainfall decile of wet days (bands 1-10)."""
    # Most days are dry, which skews the join key towards zero, so pre-aggregate before joining to the bands.
    grouped_days = panel.filter("precip_max IS NOT NULL").groupBy("precip_max", "sales")
    day_counts = materialize(grouped_days.agg(count("*").alias("days")))
    bands = value_ranks(
        day_counts.filter("precip_max > 0"), [], "precip_max", weight="days"
    ).selectExpr("precip_max", "int(1 + 10 * before div total) AS band")
    banded = materialize(
        day_counts.join(bands, "precip_max", "left").fillna({"band": 0})
    )
    median_ranks = {
        "lower": expr("(total + 1) div 2"),
        "upper": expr("total div 2 + 1"),
    }
    medians = values_at_ranks(banded, ["band"], "sales", median_ranks, weight="days")
    summary = banded.groupBy("band").agg(
        expr("sum(days) AS store_days"),
        expr("min(precip_max) AS rain_from"),
        expr("max(precip_max) AS rain_to"),
        expr("sum(sales * days) / sum(days) AS mean_sales"),
    )
    return summary.join(
        medians.selectExpr("band", "(lower + upper) / 2 AS median_sales"), "band"
    )


def uplift_bootstrap(
    test_results: DataFrame, stores: DataFrame, num_resamples: int = RESAMPLES
) -> DataFrame:
    """Compute each region's mean ratio of wet-day to dry-day sales, with a 95% bootstrap confidence interval.

    `test_results` is the output of `wet_dry_test`. Stores are indexed within their region, and in every resample
    each store draws one of those indices by hash. This keeps the draws partitioned by store and deterministic.
    """
    uplifts = (
        test_results.filter("wet_mean IS NOT NULL AND dry_mean > 0")
        .join(stores, "tienda_id")
        .selectExpr("region_id", "tienda_id", "wet_mean / dry_mean AS uplift")
    )
    indexed, store_count = materialize_counted(
        with_running_total(uplifts, ["region_id"], ["tienda_id"], lit(1))
    )
    draws = (
        indexed.repartition(
            estimate_task_count(test_results.sparkSession, store_count * num_resamples),
            "tienda_id",
        )
        .selectExpr(
            "region_id",
            "tienda_id",
            "total",
            f"explode(sequence(1, {num_resamples})) AS resample",
        )
        .selectExpr(
            "region_id",
            "resample",
            f"pmod(xxhash64({BOOTSTRAP_SEED}, tienda_id, resample), total) AS before",
        )
    )
    resampled = null_safe_join(
        draws, indexed.select("region_id", "before", "uplift"), ["region_id", "before"]
    )
    mean_uplift = deterministic_sum("uplift") / count("*")
    intervals = (
        resampled.groupBy("region_id", "resample")
        .agg(mean_uplift.alias("mean"))
        .groupBy("region_id")
        .agg(
            expr("percentile(mean, 0.025) AS low"),
            expr("percentile(mean, 0.975) AS high"),
        )
    )
    point_estimates = indexed.groupBy("region_id").agg(
        count("*").alias("stores"), mean_uplift.alias("mean_uplift")
    )
    return null_safe_join(point_estimates, intervals, ["region_id"])
