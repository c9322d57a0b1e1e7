"""SparkSession creation and configuration, including the settings required for correct results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Exported timestamps have no time zone; day, hour and week boundaries are all computed in UTC.
REQUIRED_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# These only affect performance, so values already set on the session take precedence.
TUNING_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and one generated to clean sixteen columns would exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# These can only be set when a session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes building a wide plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any unset tuning settings to an existing session."""
    for name, value in (REQUIRED_SETTINGS | TUNING_SETTINGS).items():
        if name in REQUIRED_SETTINGS or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("fareline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit.

    A streaming query started in the block keeps the overrides because it runs on a cloned session.
    """
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
