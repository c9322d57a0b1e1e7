"""Model definitions, their data tests, and the functions that build them from the raw tables."""

from collections.abc import Callable, Mapping
from functools import partial
from graphlib import TopologicalSorter
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fareline.concurrency import run_concurrently
from fareline.ingest.folders import load_exports
from fareline.operators.checks import ColumnTest
from fareline.operators.hot_keys import find_hot_keys
from fareline.operators.unions import union_all
from fareline.plans.daily_mart import daily_mart
from fareline.plans.fact import order_fact
from fareline.plans.staging import staged_mapping, staged_orders
from fareline.sources.declared import read_raw_sources
from fareline.sources.layouts import LAYOUTS, MAPPING, ORDERS
from fareline.sources.warehouse import Warehouse


class Model(NamedTuple):
    """A model's materialisation, dependencies and build function.

    `plan` takes the DataFrames named in `reads`, or the SparkSession if there are none.
    If `joins_mapping` is set, it also takes the mapping's hot order ids.
    """

    stored_as: Literal["view", "table"]
    reads: tuple[str, ...]
    plan: Callable[..., DataFrame]
    joins_mapping: bool = False


def _build_starter_model(spark: SparkSession) -> DataFrame:
    return spark.sql("SELECT * FROM VALUES (1), (NULL) AS starter(id)")


# The two starter models are canaries: the null in the first must show up as a failing test.
MODELS = {
    "stg_orders": Model("view", (ORDERS.table,), staged_orders),
    "stg_mapping": Model("view", (MAPPING.table,), staged_mapping),
    "fact_orders": Model(
        "table", (ORDERS.table, MAPPING.table), order_fact, joins_mapping=True
    ),
    "daily_mart": Model(
        "table", (ORDERS.table, MAPPING.table), daily_mart, joins_mapping=True
    ),
    "starter_first": Model("table", (), _build_starter_model),
    "starter_second": Model("view", ("starter_first",), lambda df: df.filter("id = 1")),
}

MODEL_TESTS = (
    ColumnTest("starter_first", "id", ("unique", "not_null")),
    ColumnTest("starter_second", "id", ("unique", "not_null")),
    ColumnTest("stg_orders", "order_id", ("unique", "not_null")),
    ColumnTest("stg_orders", "created_at", ("not_null",)),
    ColumnTest("stg_mapping", "order_id", ("unique", "not_null")),
    ColumnTest("fact_orders", "order_id", ("unique", "not_null")),
    ColumnTest("fact_orders", "platform", ("not_null",)),
    ColumnTest("daily_mart", "order_date", ("not_null",)),
)


def build_model(
    warehouse: Warehouse,
    name: str,
    inputs: Mapping[str, DataFrame],
    hot: Mapping | None = None,
) -> DataFrame:
    """Build one model and register it as a temp view under its name. Table models are overwritten."""
    model = MODELS[name]
    args = [inputs[source] for source in model.reads] or [warehouse.spark]
    df = model.plan(*args, hot) if model.joins_mapping else model.plan(*args)
    if model.stored_as == "table":
        df = warehouse.table(name).replace(df).read()
    df.createOrReplaceTempView(name)
    return df


def build_models(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], hot: Mapping | None = None
) -> dict[str, DataFrame]:
    """Build all models from the two raw tables in dependency order, running independent models concurrently.

    The mapping's hot order ids are detected once and shared by all models, unless they are passed as `hot`.
    """
    hot = find_hot_keys(sources[MAPPING.table], "order_id") if hot is None else hot
    relations = dict(sources)
    sorter = TopologicalSorter(
        {name: MODELS.keys() & model.reads for name, model in MODELS.items()}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        relations |= run_concurrently(
            warehouse.spark,
            {
                name: partial(build_model, warehouse, name, relations, hot)
                for name in ready
            },
        )
        sorter.done(*ready)
    return {name: relations[name] for name in MODELS}


def describe_models(spark: SparkSession) -> DataFrame:
    """Return each model's row and column counts, read from its registered view."""
    return union_all(
        spark.table(name).agg(
            lit(name).alias("model"),
            lit(model.stored_as).alias("stored_as"),
            count("*").alias("row_count"),
            lit(len(spark.table(name).columns)).cast("bigint").alias("column_count"),
        )
        for name, model in MODELS.items()
    )


def read_warehouse_sources(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the warehouse's raw tables by name, creating any missing ones as empty tables."""
    for name, layout in LAYOUTS.items():
        warehouse.table(name).create(layout.schema)
    return read_raw_sources(warehouse.spark, warehouse.folder)


def refresh_from_exports(
    warehouse: Warehouse, exports_dir: str
) -> dict[str, DataFrame]:
    """Load both drop folders, then rebuild all models only if both loads succeed."""
    load_exports(exports_dir, warehouse)
    return build_models(warehouse, read_warehouse_sources(warehouse))
