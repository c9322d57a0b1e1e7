"""Checkpointing, state store configuration and startup logic shared by all streams."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from fareline.operators.unions import union_all
from fareline.session import temporary_settings
from fareline.sources.warehouse import Warehouse
from fareline.workspace import short_lived_stages

# Late records are never dropped, so state cannot expire. RocksDB keeps it on disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class TableStream(ABC):
    """Base class for resumable streams that keep their tables and checkpoint in the warehouse folder `name`.

    `feeds` lists the declared input sources in argument order. A `stateful` stream has an aggregation in its
    plan and runs in update mode, so each batch contains the aggregates that have changed.
    """

    name: str
    feeds: tuple[str, ...] = ()
    stateful = False

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.home = Warehouse(self.spark, warehouse.path(self.name))

    @abstractmethod
    def transform(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming plan from the source streams."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Write one micro-batch to the tables. The same batch may be redelivered after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last stored batch."""

    def start(
        self,
        *sources: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Trigger a micro-batch every `interval`. If it is omitted, process the available data and stop.

        Spark fixes the number of state partitions at the first start and never adapts it, so it
        defaults to the cluster's core count rather than the session's shuffle partitions.
        """
        writer = (
            self.transform(*sources)
            .writeStream.foreachBatch(self._take)
            .option("checkpointLocation", self.home.path("checkpoint"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        if not self.stateful:
            return writer.start()
        num_partitions = str(
            state_partitions or self.spark.sparkContext.defaultParallelism
        )
        with temporary_settings(
            self.spark,
            {**STATE_STORE_SETTINGS, "spark.sql.shuffle.partitions": num_partitions},
        ):
            return writer.outputMode("update").start()

    def _take(self, batch: DataFrame, batch_no: int) -> None:
        with short_lived_stages(self.spark):
            self.store(batch, batch_no)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union the streams, wrapping each in a struct column of its name, so that they share one checkpoint."""
    return union_all(
        df.selectExpr(f"struct(*) AS {name}") for name, df in streams.items()
    )


def demultiplex_batch(batch: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a multiplexed batch."""
    return batch.filter(isnotnull(stream_name)).select(f"{stream_name}.*")
