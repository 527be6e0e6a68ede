"""Base class for streaming jobs: checkpointing, triggers and idempotent sinks."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cutline.files import exists
from cutline.session import SHUFFLE_PARTITIONS, default_settings, is_local
from cutline.sources.parquet import empty_table
from cutline.sources.schemas import LONG
from cutline.store.tables import write_tables

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
"""Keep state on disk in RocksDB instead of on the heap, unless the session overrides this."""

_ADAPTIVE = "spark.sql.adaptive.enabled"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in ``job_dir``.

    On restart, Spark replays the uncommitted micro-batch with the same rows and batch id. Writes
    through ``append`` and ``KeyedTable.upsert`` are idempotent, so no rows are lost or duplicated.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, stream: DataFrame, job_dir: str) -> None:
        self.spark = stream.sparkSession
        self.stream = stream
        self.job_dir = job_dir

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``stream``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.job_dir}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._write_adaptively)
        )
        settings = dict(STATE_STORE_DEFAULTS)
        if is_local(self.spark):
            # State partitions are never coalesced, and the default 200 is too many for local mode.
            settings[SHUFFLE_PARTITIONS] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with default_settings(self.spark, settings):
            return writer.start()

    def drain(self) -> DataFrame:
        """Process all input that has arrived since the last run, and return the ``result``."""
        self.start().awaitTermination()
        return self.result()

    def append(self, batch_id: int, **tables: DataFrame) -> dict[str, DataFrame]:
        """Append to the named tables, and read the new rows back.

        Each batch writes to its own partition, which is overwritten on replay.
        """
        partitions = {f"{name}/batch_id={batch_id}": df for name, df in tables.items()}
        return dict(zip(tables, write_tables(partitions, self.job_dir).values()))

    def appended(
        self, name: str, schema: StructType, before_batch_id: int | None = None
    ) -> DataFrame:
        """Read a table's appended rows, optionally only from batches before ``before_batch_id``."""
        path = f"{self.job_dir}/{name}"
        if not exists(self.spark, path):
            return empty_table(self.spark, schema)
        df = self.spark.read.schema(
            StructType(list(schema)).add("batch_id", LONG)
        ).parquet(path)
        if before_batch_id is not None:
            df = df.where(col("batch_id") < before_batch_id)
        return df.select(*schema.names)

    def _write_adaptively(self, batch: DataFrame, batch_id: int) -> None:
        """Call ``write_batch`` with the job session's adaptive query execution (AQE) setting.

        Spark disables AQE for stateful streams, including DataFrames derived from a micro-batch. It
        then ignores the hint to rebalance by date, and every task writes a file for every date.
        """
        conf = batch.sparkSession.conf
        original_aqe = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, self.spark.conf.get(_ADAPTIVE))
        try:
            self.write_batch(batch, batch_id)
        finally:
            conf.set(_ADAPTIVE, original_aqe)
