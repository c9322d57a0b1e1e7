"""Publishes the models so that other sessions and applications can query them by name.

The definitions are stored in the warehouse, so a reader only needs its path. They can also be registered in a
Spark catalog database, for BI tools that use a shared metastore.
"""

from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fareline.functions.money import AMOUNT_TYPE, zero_if_null
from fareline.operators.unions import union_all
from fareline.plans.project import MODELS
from fareline.plans.staging import STAGED_MAPPING_VIEW, STAGED_ORDERS_VIEW
from fareline.sources import files
from fareline.sources.layouts import LAYOUTS
from fareline.sources.tables import quoted
from fareline.sources.warehouse import Warehouse

VIEWS = {"stg_orders": STAGED_ORDERS_VIEW, "stg_mapping": STAGED_MAPPING_VIEW}
TABLES = [
    *LAYOUTS,
    *(name for name, model in MODELS.items() if model.stored_as == "table"),
]

# The column summed for each model's control total, which tells a dashboard which version of the data it sees.
CONTROL_TOTAL_COLUMNS = {
    "stg_orders": "total_fee_display",
    "stg_mapping": "discount_amount",
    "fact_orders": "gmv_raw",
    "daily_mart": "total_gmv",
}

_DEFINITIONS = "_published"


def publish_models(warehouse: Warehouse, database: str | None = None) -> None:
    """Write a manifest of the warehouse's tables and the definitions of the views over its raw tables.

    If `database` is given, also register them there as permanent views. These are pinned to the current table
    versions and must be republished after a load; `open_published` always reads the latest versions.
    """
    spark = warehouse.spark
    manifest_dir = warehouse.path(_DEFINITIONS)
    tables = [name for name in TABLES if warehouse.table(name).exists()]
    views = {
        name: sql
        for name, sql in VIEWS.items()
        if set(MODELS[name].reads) <= set(tables)
    }
    files.publish(
        spark,
        manifest_dir,
        files.read_latest(spark, manifest_dir)[0] + 1,
        {"tables": tables, "views": views},
    )
    if database:
        qualified_names = {
            name: f"{quoted(database)}.{name}" for name in (*tables, *views)
        }
        for name in tables:
            warehouse.table(name).publish(f"{database}.{name}")
        for name, sql in views.items():
            spark.sql(
                f"CREATE OR REPLACE VIEW {qualified_names[name]} AS {Template(sql).substitute(qualified_names)}"
            )


def open_published(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Register a snapshot of the published models as temp views and return their names. Call again to refresh."""
    warehouse = Warehouse(spark, warehouse_dir)
    version, manifest = files.read_latest(spark, warehouse.path(_DEFINITIONS))
    if not version:
        raise FileNotFoundError(f"nothing has been published at {warehouse_dir}")
    for name in manifest["tables"]:
        warehouse.table(name).read().createOrReplaceTempView(name)
    for name, sql in manifest["views"].items():
        spark.sql(
            Template(sql).substitute({table: table for table in LAYOUTS})
        ).createOrReplaceTempView(name)
    return [*manifest["tables"], *manifest["views"]]


def compute_control_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the `row_count` and total `amount` of each published model, as seen by a warehouse reader."""
    open_published(spark, warehouse_dir)
    return union_all(
        spark.table(name).agg(
            lit(name).alias("model"),
            count("*").alias("row_count"),
            zero_if_null(F.sum(amount_column)).cast(AMOUNT_TYPE).alias("amount"),
        )
        for name, amount_column in CONTROL_TOTAL_COLUMNS.items()
    )
