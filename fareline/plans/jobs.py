"""Jobs that build models from the raw tables in `data_dir`. Tables are written to `output_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareline.ingest.feeds import append_by_export_date
from fareline.operators.checks import run_tests
from fareline.operators.hot_keys import find_hot_keys, find_hot_keys_after_append
from fareline.operators.unions import union_all
from fareline.plans.daily_mart import build_deduped_daily_mart
from fareline.plans.fact import deduped_order_fact, order_fact
from fareline.plans.project import (
    MODEL_TESTS,
    build_model,
    build_models,
    describe_models,
    read_warehouse_sources,
)
from fareline.plans.publishing import compute_control_totals, publish_models
from fareline.plans.star_schema import build_star_schema
from fareline.sources.declared import (
    raw_mapping,
    raw_orders,
    read_raw_sources,
    read_source,
)
from fareline.sources.layouts import LAYOUTS, MAPPING, ORDERS
from fareline.sources.warehouse import Warehouse
from fareline.workspace import stage


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view of all orders with their time columns parsed as timestamps."""
    return build_model(
        Warehouse(spark), "stg_orders", read_raw_sources(spark, data_dir)
    )


def stg_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view with one mapping row per order, preferring one that has a cancel reason."""
    return build_model(
        Warehouse(spark), "stg_mapping", read_raw_sources(spark, data_dir)
    )


def fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of the region's orders with their customer and cancellation details."""
    return build_model(
        Warehouse(spark, output_dir), "fact_orders", read_raw_sources(spark, data_dir)
    )


def daily_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of the region's requests, outcomes, customers and GMV per day and service."""
    return build_model(
        Warehouse(spark, output_dir), "daily_mart", read_raw_sources(spark, data_dir)
    )


def fact_orders_deduped(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the order fact with one mapping row per order to avoid join fan-out."""
    fact = deduped_order_fact(raw_orders(spark, data_dir), raw_mapping(spark, data_dir))
    return (
        Warehouse(spark, output_dir).table("fact_orders_deduped").replace(fact).read()
    )


def daily_mart_deduped(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily mart with one mapping row per order to avoid inflating GMV."""
    mart = build_deduped_daily_mart(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )
    return Warehouse(spark, output_dir).table("daily_mart_deduped").replace(mart).read()


def build_all_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build every view and table in dependency order, and report the size of each."""
    build_models(Warehouse(spark, output_dir), read_raw_sources(spark, data_dir))
    return describe_models(spark)


def model_test_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the models, run their declared uniqueness and not-null tests, and count the failures."""
    return run_tests(
        build_models(Warehouse(spark, output_dir), read_raw_sources(spark, data_dir)),
        MODEL_TESTS,
    )


def star_schema_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the order fact into six dimensions and a keyed fact table, and report usage per dimension member."""
    fact = order_fact(raw_orders(spark, data_dir), raw_mapping(spark, data_dir))
    return build_star_schema(fact, Warehouse(spark, output_dir))


def publish_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the models, load the feeds and rebuild, reporting the control totals a dashboard sees after each phase.

    Views reflect the load immediately, while model tables change only after the rebuild.
    """
    warehouse = Warehouse(spark, output_dir)

    def snapshot_control_totals(phase: str) -> DataFrame:
        totals = stage(
            compute_control_totals(spark.newSession(), warehouse.folder),
            read_with=spark,
        )
        return totals.select(lit(phase).alias("phase"), "*")

    for name in LAYOUTS:
        if not warehouse.table(name).exists():
            warehouse.table(name).copy_from(read_source(spark, data_dir, name))
    mapping_table = warehouse.table(MAPPING.table)
    base_version = mapping_table.version()
    hot_keys = find_hot_keys(mapping_table.read(), "order_id")
    build_models(warehouse, read_warehouse_sources(warehouse), hot_keys)
    publish_models(warehouse)
    published_totals = snapshot_control_totals("published")

    for feed, layout in (("order_feed", ORDERS), ("mapping_feed", MAPPING)):
        append_by_export_date(
            warehouse.table(layout.table), read_source(spark, data_dir, feed), layout
        )
    loaded_totals = snapshot_control_totals("loaded")

    hot_keys = find_hot_keys_after_append(
        mapping_table.read(),
        "order_id",
        mapping_table.read_since(base_version),
        hot_keys,
    )
    build_models(warehouse, read_warehouse_sources(warehouse), hot_keys)
    return union_all(
        [published_totals, loaded_totals, snapshot_control_totals("rebuilt")]
    )
