"""Helpers for running Python on the executors with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sized
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from fareline.llm.columns import with_struct_fields
from fareline.sources import files
from fareline.workspace import get_checkpoint_dir

# Spark's default batch size suits small rows: 10,000 documents and their tokens would exhaust a worker's memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"
# Flush an output batch once it holds this many characters and array elements.
BATCH_ITEMS = 1 << 19


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the executors and limit the Arrow batch size, unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _distribute_library(spark)


@cache
def _distribute_library(spark: SparkSession) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = files.join(
        files.make_scratch_folder(spark, get_checkpoint_dir(spark)),
        f"fareline-{id(spark):x}.zip",
    )
    files.write_new_file(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(path)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise keep their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_batch_results(
    df: DataFrame, func: Callable, schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema`. `func` receives the `inputs` as Arrow arrays and returns a struct array or tuples.

    Only the inputs are serialised to Python; all other columns stay in the JVM.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        result = pa.array(func(*arrays), arrow_type)
        _release_memory()
        return result

    return with_struct_fields(df, arrow_udf(process_batch, spark_schema)(*inputs))


def with_row_results(
    df: DataFrame, func: Callable[..., tuple], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema`. `func` receives the `inputs` of one row and returns a tuple."""

    def apply_per_row(*arrays: pa.Array) -> list[tuple]:
        return list(map(func, *(array.to_pylist() for array in arrays)))

    return with_batch_results(df, apply_per_row, schema, *inputs)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Map each partition's iterator of Arrow batches with `func`, which yields the columns of each output batch."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(list(columns), arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_to_rows(
    df: DataFrame, func: Callable[[Iterator], Iterator[tuple]], schema: str
) -> DataFrame:
    """Map each partition's Arrow batches to rows with `func`. Rows may be large, so they are batched by size."""

    def batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
        buffer, n_items = [], 0
        for row in func(batches):
            buffer.append(row)
            n_items += sum(
                len(value) if isinstance(value, Sized) else 1 for value in row
            )
            if n_items >= BATCH_ITEMS:
                yield zip(*buffer)
                buffer, n_items = [], 0
        if buffer:
            yield zip(*buffer)

    return map_batches(df, batch_rows, schema)
