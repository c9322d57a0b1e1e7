"""Streams feeds from an inbox of Parquet files and replays stored feeds through that inbox."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from fareline.concurrency import run_concurrently
from fareline.operators.unions import union_all
from fareline.sources import files
from fareline.sources.declared import SCHEMAS, read_source
from fareline.streaming.base import TableStream


def read_feed_stream(
    spark: SparkSession, inbox_dir: str, feed: str, max_files: int = 10_000
) -> DataFrame:
    """Stream the declared source `feed` from `inbox_dir`, reading at most `max_files` files per trigger."""
    reader = spark.readStream.schema(SCHEMAS[feed]).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(files.escape_glob(inbox_dir))


def follow(
    stream: TableStream, inbox_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a stream on the files arriving in `inbox_dir`, which has one subdirectory per feed."""
    sources = (
        read_feed_stream(stream.spark, files.join(inbox_dir, feed), feed)
        for feed in stream.feeds
    )
    return stream.start(*sources, interval=interval)


def replay(stream: TableStream, data_dir: str, num_slices: int = 3) -> DataFrame:
    """Backfill a new stream from the feeds stored in `data_dir` and return its result.

    The export period is split into `num_slices` equal time slices. After each is written to the stream's inbox, the
    stream resumes from its checkpoint, processes it and stops. It can continue reading that inbox afterwards.
    """
    spark = stream.spark
    inbox_dir = stream.home.path("inbox")
    if files.list_names(spark, stream.home.folder):
        raise FileExistsError(
            f"a stream has already run in {stream.home.folder}; a replay would repeat its records"
        )

    stored_feeds = {feed: read_source(spark, data_dir, feed) for feed in stream.feeds}
    export_micros = unix_micros("exported_at")
    min_micros, max_micros = (
        union_all(stored_feeds.values())
        .agg(F.min(export_micros), F.max(export_micros))
        .fillna(0)
        .first()
    )
    bounds = [
        timestamp_micros(
            lit(min_micros + (max_micros + 1 - min_micros) * i // num_slices)
        )
        for i in range(num_slices + 1)
    ]
    for start, end in pairwise(bounds):
        in_slice = (col("exported_at") >= start) & (col("exported_at") < end)
        writers = {
            feed: records.filter(in_slice).write.mode("append")
            for feed, records in stored_feeds.items()
        }
        run_concurrently(
            spark,
            {
                feed: partial(writer.parquet, files.join(inbox_dir, feed))
                for feed, writer in writers.items()
            },
        )
        follow(stream, inbox_dir).awaitTermination()
    return stream.read()
