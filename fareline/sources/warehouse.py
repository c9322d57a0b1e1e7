"""Directory-based table storage for a job or deployment."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fareline.session import configure
from fareline.sources import files
from fareline.sources.day_tables import DatePartitionedTable
from fareline.sources.layouts import ORDERS
from fareline.sources.order_tables import OrderTable
from fareline.sources.tables import VersionedTable
from fareline.workspace import get_checkpoint_dir


class Warehouse:
    """Provides access to tables by name. `folder` defaults to a new directory under the checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = configure(spark)
        self._folder = folder
        self._default_name = f"fareline-output-{uuid.uuid4().hex}"

    @property
    def folder(self) -> str:
        """The root directory. Resolved lazily, so jobs that store nothing need no checkpoint directory."""
        return self._folder or files.join(
            get_checkpoint_dir(self.spark), self._default_name
        )

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return files.join(self.folder, *parts)

    def table(self, name: str) -> VersionedTable:
        """Return the named table, whether or not it has been written yet."""
        return (OrderTable if name == ORDERS.table else VersionedTable)(
            self.spark, self.path(name)
        )

    def day_table(
        self, name: str, date_column: str, small_days: bool = False
    ) -> DatePartitionedTable:
        """Return the named table, partitioned by `date_column`."""
        return DatePartitionedTable(
            self.spark, self.path(name), date_column, small_days
        )

    @contextmanager
    def release(self, name: str) -> Iterator["Warehouse"]:
        """Yield a new warehouse for related outputs and publish it as the latest release on success."""
        release_id = uuid.uuid4().hex
        yield Warehouse(self.spark, self.path(name, release_id))
        version, _ = files.read_latest(self.spark, self.path(name, "_releases"))
        files.publish(self.spark, self.path(name, "_releases"), version + 1, release_id)

    def latest_release(self, name: str) -> "Warehouse":
        """Return the warehouse for the latest published release of `name`."""
        version, release_id = files.read_latest(
            self.spark, self.path(name, "_releases")
        )
        if not version:
            raise FileNotFoundError(f"nothing has been released at {self.path(name)}")
        return Warehouse(self.spark, self.path(name, release_id))
