"""Checkpointing and staging on shared storage, so that intermediate data survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fareline.sources import files

# Spark's default, Snappy, barely compresses IDs, phone numbers and timestamps, which make up most of a table's size.
COMPRESSION = "zstd"

_stage_parent: ContextVar[str | None] = ContextVar("stage_parent", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fareline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage. Use this for aggregates read by several downstream steps."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path on shared storage. Its contents have the same lifetime as data written by `stage`."""
    return files.join(
        files.make_scratch_folder(
            spark, _stage_parent.get() or get_checkpoint_dir(spark)
        ),
        "rows",
    )


def stage(df: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table that lasts until the application ends, and read it back.

    Unlike a checkpoint, it is compressed, has a known size and supports column pruning, which suits
    row-level data. Pass `read_with` to read it back in another session.
    """
    spark = read_with or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread staged in the block, so long-running streams do not fill the disk."""
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
        token = _stage_parent.set(staging_dir)
        try:
            yield
        finally:
            _stage_parent.reset(token)
