"""Every table of the data model, derived directly from the sources without going through the lake."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chubasco.functions.dates import hour_start
from chubasco.plans import daily_sales, locations, readings, sales, star
from chubasco.runtime import Plan, materialize, run_with_lookups
from chubasco.sources.tables import SCHEMAS, Manifest, read_source


class Views:
    """Composes the plans for one set of sources. Index by name, as in `views["ticket"]`, to read a source table."""

    def __init__(self, spark: SparkSession, sources: Manifest):
        self.spark = spark
        self._sources = sources

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> Views:
        """Create views over a directory of Parquet sources."""
        return cls(
            spark,
            {name: partial(read_source, spark, source_dir, name) for name in SCHEMAS},
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._sources[name]()

    def stores(self) -> DataFrame:
        """Return the stores with parsable coordinates."""
        return locations.filter_valid_locations(self["tiendas"])

    def sensors(self) -> DataFrame:
        """Return the sensor documents with parsable coordinates."""
        return locations.filter_valid_locations(self["ubicacion_sensores"])

    def nearest_sensors(self) -> DataFrame:
        """Return each store's nearest sensors, including ties."""
        return locations.nearest_sensors(self.stores(), self.sensors())

    def store_sensors(self) -> DataFrame:
        """Return the single sensor assigned to each store."""
        return locations.store_sensors(self.stores(), self.sensors())

    def readings(self) -> DataFrame:
        """Return the clean readings with their lineage (source document and position)."""
        return readings.readings_with_lineage(self["sensor_eventos"])

    def daily_rainfall(self) -> DataFrame:
        """Aggregate rainfall by sensor and day."""
        return readings.daily_rainfall(self.readings())

    def dim_store(self) -> DataFrame:
        """Build the store dimension."""
        return star.dim_store(self["tiendas"], self["regiones"])

    def sale_lines(self, how: str = "inner") -> DataFrame:
        """Join sales to their invoice lines, producing one row per sale and line."""
        return sales.sale_lines(self["ventas"], self["ticket"], how)

    def line_counts(self, *grain: str, how: str = "inner") -> DataFrame:
        """Count `lines` by store and `grain`, which may include `fecha_dia`, `product_id` and `tipo_compra_id`."""
        return sales.store_line_counts(
            self["ventas"], sales.with_sale_day(self["ticket"]), grain, how
        )

    def hourly_line_counts(self) -> DataFrame:
        """Count `lines` by store and `hour_start`."""
        tickets = self["ticket"].withColumn("hour_start", hour_start("fecha_venta"))
        return sales.store_line_counts(self["ventas"], tickets, ["hour_start"], "inner")

    def selling_days(self) -> DataFrame:
        """Count `lines` for each known store on each day with sales."""
        known_stores = self["tiendas"].selectExpr("id AS tienda_id")
        return (
            self.line_counts("fecha_dia")
            .filter("fecha_dia IS NOT NULL")
            .join(known_stores, "tienda_id")
        )

    def enriched_sales(self) -> DataFrame:
        """Return one row per sale, invoice line and nearest sensor, with that day's rainfall."""
        return self._lines_with(
            lambda: sales.select_sensor_attributes(self.nearest_sensors()),
            self.daily_rainfall,
        )

    def fact_sales(self, rainfall_plan: Plan | None = None) -> DataFrame:
        """Build the line-level fact table. `rainfall_plan` defaults to the daily rainfall of all readings."""

        def build_store_lookup() -> DataFrame:
            return sales.with_nearest_sensors(
                self.dim_store().drop("ubicacion"), self.nearest_sensors()
            )

        return star.to_fact_grain(
            self._lines_with(build_store_lookup, rainfall_plan or self.daily_rainfall)
        )

    def _lines_with(self, stores_plan: Plan, rainfall_plan: Plan) -> DataFrame:
        return sales.enrich_lines(
            self["ventas"], self["ticket"], stores_plan, rainfall_plan
        )

    def fact_counts(self, *grain: str) -> DataFrame:
        """Return the fact table without rainfall, aggregated to `fact_rows` counts by store, sensor and `grain`.

        This grain is sufficient for reports, and the lookups run once per group instead of once per line.
        """
        counts_plan = partial(self._fact_rows, *grain)
        counts, nearest, stores = run_with_lookups(
            self.spark, counts_plan, self.nearest_sensors, self.dim_store
        )
        return star.fact_sales(sales.with_nearest_sensors(counts, nearest), stores)

    def daily_fact_counts(self, *grain: str) -> DataFrame:
        """Return `fact_counts` by `fecha_dia` and `grain`, enriched with rainfall."""
        counts_plan = partial(self._fact_rows, "fecha_dia", *grain)
        lookup_plans = self.nearest_sensors, self.daily_rainfall, self.dim_store
        counts, nearest, rainfall, stores = run_with_lookups(
            self.spark, counts_plan, *lookup_plans
        )
        return star.fact_sales(sales.with_weather(counts, nearest, rainfall), stores)

    def _fact_rows(self, *grain: str) -> DataFrame:
        return materialize(
            self.line_counts(*grain, how="left").withColumnRenamed("lines", "fact_rows")
        )

    def training_table(self) -> DataFrame:
        """Build the model's training table."""
        return daily_sales.training_table(self.daily_fact_counts("tipo_compra_id"))

    def open_days(self) -> DataFrame:
        """Return daily `sales` for each known store from its first sale to its last, filling gaps with zero."""
        return daily_sales.fill_zero_sales_days(self.selling_days())

    def panel(self) -> DataFrame:
        """Build the store-day panel by joining `open_days` to the rainfall at each store's assigned sensor."""
        panel_inputs = run_with_lookups(
            self.spark, self.open_days, self.store_sensors, self.daily_rainfall
        )
        return daily_sales.store_day_panel(*panel_inputs)
