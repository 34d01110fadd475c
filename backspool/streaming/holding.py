"""Storage for buffering a streaming job's rows until their interval's deadline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from backspool.sources.files import OwnedFolder, list_partitions
from backspool.sources.parquet import empty_table


class BufferTable:
    """A row buffer under ``path``, partitioned into numbered *slots* that are consumed in ascending order.

    Files are immutable. Consumed slots are skipped on read, and deleted if this process wrote them.
    """

    def __init__(self, spark: SparkSession, schema: StructType, path: str) -> None:
        self.spark = spark
        self.schema = schema
        self._path = path
        self._own = OwnedFolder.of_this_process(spark, path, "writer")

    def add(self, rows: DataFrame, slot: Column) -> None:
        rows.withColumn("held_slot", slot).write.parquet(
            self._own.path, "append", "held_slot"
        )

    def add_to(self, rows: DataFrame, slot: int) -> None:
        """Append rows to a single slot, avoiding the per-task sort of a partitioned write."""
        rows.write.parquet(f"{self._own.path}/held_slot={slot}", "append")

    def read(self, first_slot: int) -> DataFrame:
        folders = [folder for slot, folder in self._slots() if slot >= first_slot]
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def release(self, first_slot: int) -> None:
        """Delete this process's slots before ``first_slot``."""
        self._own.remove_partitions("held_slot", first_slot)

    def left_behind(self, first_slot: int) -> list[str]:
        """List the slot folders before ``first_slot`` that remain because an earlier process wrote them."""
        return [folder for slot, folder in self._slots() if slot < first_slot]

    def _slots(self) -> list[tuple[int, str]]:
        writer_paths = (
            f"{self._path}/writer={writer_id}"
            for writer_id in list_partitions(self.spark, self._path, "writer")
        )
        return [
            (slot, f"{writer_path}/held_slot={slot}")
            for writer_path in writer_paths
            for slot in list_partitions(self.spark, writer_path, "held_slot")
        ]
