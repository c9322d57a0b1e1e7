"""Reads and writes JSON Lines, the format used to pass cleaned records to a warehouse's bulk loader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareline.sources import files


def write_json_lines(rows: DataFrame, folder: str) -> None:
    """Write one JSON object per line, including null fields. Fails if `folder` already exists."""
    rows.write.json(folder, lineSep="\n", ignoreNullFields=False)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder with an explicit schema, failing on any line that does not match it.

    Schema inference would read amounts as doubles and lose precision.
    """
    return spark.read.json(
        files.escape_glob(folder), schema=schema, lineSep="\n", mode="FAILFAST"
    )
