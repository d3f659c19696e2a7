"""Dashboard measures and reports exposed as queries over a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chubasco.dashboard import reports
from chubasco.dashboard.measures import (
    CHANNEL_MEASURES,
    FACT_MEASURES,
    PREDICTION_MEASURES,
    Filter,
    Request,
    evaluate,
)
from chubasco.dashboard.star import (
    CHANNEL_ATTRIBUTES,
    CHANNEL_NAME,
    DATE_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    Star,
)
from chubasco.functions.dates import WEEKEND
from chubasco.model import forest
from chubasco.plans.daily_sales import training_table
from chubasco.plans.star import ONLINE
from chubasco.plans.views import Views

HEADLINE = Request([*FACT_MEASURES, *CHANNEL_MEASURES, "modelled_sales"])

WEEKEND_ONLINE_AT_LARGER_STORES = Request(
    measures=["sales", "mean_rainfall", "in_store_sales", "modelled_sales"],
    by=["region_id", "tamano_id"],
    filters=[
        Filter("empleados", ">=", 10),
        Filter("dia_semana", "in", WEEKEND),
        Filter(CHANNEL_NAME, "=", ONLINE),
    ],
    idle_stores=True,
)

QUARTERLY_MENU_REVIEW = Request(
    measures=[*FACT_MEASURES, *CHANNEL_MEASURES, "modelled_sales"],
    by=["anio", "trimestre", "region_nombre", "producto_nombre", CHANNEL_NAME],
)


def _build_star(spark: SparkSession, source_dir: str, *grain: str) -> Star:
    views = Views.of(spark, source_dir)
    return Star.around(views, views.fact_counts(*grain))


def _build_daily_star(spark: SparkSession, source_dir: str, *grain: str) -> Star:
    views = Views.of(spark, source_dir)
    return Star.around(views, views.daily_fact_counts(*grain))


def build_star_for_request(views: Views, request: Request) -> Star:
    """Build the minimal star schema for a request, fitting the random forest only if a measure needs predictions."""
    measures = set(request.measures)
    attributes = request.attributes
    prediction_measures = measures & set(PREDICTION_MEASURES)
    grain = ["product_id"] if attributes & set(PRODUCT_ATTRIBUTES) else []
    if (
        prediction_measures
        or measures & set(CHANNEL_MEASURES)
        or attributes & set(CHANNEL_ATTRIBUTES)
    ):
        grain.append("tipo_compra_id")

    if not prediction_measures and "mean_rainfall" not in measures:
        date_cols = ["fecha_dia"] if attributes & set(DATE_ATTRIBUTES) else []
        return Star.around(views, views.fact_counts(*date_cols, *grain))
    fact_df = views.daily_fact_counts(*grain)
    if not prediction_measures:
        return Star.around(views, fact_df)
    if prediction_measures == {"modelled_sales"}:
        return Star.around(
            views,
            fact_df,
            training_table(fact_df).selectExpr(
                "tienda_id", "num_ventas AS ventas_reales"
            ),
        )
    _, scored_df = forest.fit_and_score(training_table(fact_df))
    return Star.around(views, fact_df, forest.to_predictions_table(scored_df))


def dashboard_adhoc_measures(
    spark: SparkSession, source_dir: str, request: Request = QUARTERLY_MENU_REVIEW
) -> DataFrame:
    """Evaluate a report request. Defaults to measures by quarter, region, product and channel."""
    return evaluate(
        build_star_for_request(Views.of(spark, source_dir), request), request
    )


def dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the headline KPIs over the full dataset."""
    return dashboard_adhoc_measures(spark, source_dir, HEADLINE)


def dashboard_filtered_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return online weekend sales for stores with ten or more employees, by region and store size."""
    return dashboard_adhoc_measures(spark, source_dir, WEEKEND_ONLINE_AT_LARGER_STORES)


def sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales by store."""
    return dashboard_adhoc_measures(
        spark, source_dir, Request(["sales"], ["tienda_id"])
    )


def rainfall_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales-weighted mean rainfall by month."""
    return dashboard_adhoc_measures(
        spark, source_dir, Request(["mean_rainfall"], ["month_start"])
    )


def sensor_distance_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales-weighted mean distance from store to rain sensor by region."""
    return dashboard_adhoc_measures(
        spark, source_dir, Request(["mean_sensor_km"], reports.REGION_COLUMNS)
    )


def in_store_sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return in-store sales by day of week."""
    return dashboard_adhoc_measures(
        spark, source_dir, Request(["in_store_sales"], ["dia_semana"])
    )


def online_sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return online sales by product."""
    return dashboard_adhoc_measures(
        spark, source_dir, Request(["online_sales"], PRODUCT_ATTRIBUTES)
    )


def weekend_sales_by_size_and_channel(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return weekend sales and mean rainfall by store size and channel."""
    request = Request(
        ["sales", "mean_rainfall"],
        ["tamano_id", CHANNEL_NAME],
        [Filter("dia_semana", "in", WEEKEND)],
    )
    return dashboard_adhoc_measures(spark, source_dir, request)


def modelled_sales_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual sales in the model's training table by store size."""
    return dashboard_adhoc_measures(
        spark, source_dir, Request(["modelled_sales"], ["tamano_id"])
    )


def predicted_sales_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the random forest's predicted sales by store size."""
    return dashboard_adhoc_measures(
        spark, source_dir, Request(["predicted_sales"], ["tamano_id"])
    )


def model_measures_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return modelled sales, predicted sales and absolute percentage error by region."""
    return dashboard_adhoc_measures(
        spark, source_dir, Request(list(PREDICTION_MEASURES), reports.REGION_COLUMNS)
    )


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return measures for every combination of region, month and channel, with all subtotals."""
    return reports.cube(_build_daily_star(spark, source_dir, "tipo_compra_id"))


def rain_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the primary report: sales and mean rainfall by region."""
    return reports.rain_sales_by_region(_build_daily_star(spark, source_dir))


def channel_mix_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare in-store and online sales by region."""
    return reports.channel_mix_by_region(
        _build_star(spark, source_dir, "tipo_compra_id")
    )


def weekday_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each region's sales distribution by day of week."""
    return reports.weekday_pattern(_build_star(spark, source_dir, "fecha_dia"))


def sales_by_axis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales series by weekday, by day and by month."""
    return reports.sales_by_axis(_build_star(spark, source_dir, "fecha_dia"))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the two best-selling products and their share of total sales."""
    return reports.top_products(_build_star(spark, source_dir, "product_id"))


def product_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all sold products in descending order of sales."""
    return reports.product_ranking(_build_star(spark, source_dir, "product_id"))


def best_product_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's best-selling product, including ties."""
    return reports.best_products_per_store(_build_star(spark, source_dir, "product_id"))


def top_products_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each region's five best-selling products on wet and on dry days."""
    return reports.top_products_by_weather(
        _build_daily_star(spark, source_dir, "product_id")
    )


def channel_shift_by_rain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the online share of sales on wet and dry days by region."""
    return reports.channel_shift_by_rain(
        _build_daily_star(spark, source_dir, "tipo_compra_id")
    )


def store_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank stores within their region, with invoice counts, sales per employee, rainfall and sensor distance."""
    views = Views.of(spark, source_dir)
    return reports.store_scorecard(
        _build_daily_star(spark, source_dir), views["ventas"], views["tamanos"]
    )


def rain_sales_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the correlation between rainfall and sales overall, within regions and across regional totals."""
    return reports.rain_sales_correlation(
        _build_daily_star(spark, source_dir, "tipo_compra_id")
    )
