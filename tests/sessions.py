"""SparkSession setup for the tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from fareline.operators.hot_keys import MIN_HOT_ROWS_SETTING
from fareline.session import build_session

# Exercise large-data code paths on small tables: lower the hot key threshold and disable auto broadcast joins.
LARGE_DATA_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def start_session(catalog_dir: Path) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(catalog_dir),
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries, for which the C2 JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session
