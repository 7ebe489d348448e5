"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logtally.session import override_conf
from logtally.sources import files

# The default state store keeps all state on the heap. RocksDB uses a bounded cache per executor.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


class StreamingJob(ABC):
    """A streaming query that stores its checkpoint and output tables under one directory.

    After a crash, Spark replays the unfinished batch with the same batch ID. Every
    ``write_batch`` implementation relies on this for exactly-once writes.

    Jobs that set ``large_state`` keep state in RocksDB on executor disks, unless the session
    configures a state store provider. An existing checkpoint keeps its original provider.
    """

    output_mode = "append"
    large_state = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform``'s output. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current stored output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or, if unset, ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        spark = stream_df.sparkSession
        state_conf = _ROCKSDB_STATE_CONF if self.large_state else {}
        missing_conf = {
            key: value
            for key, value in state_conf.items()
            if spark.conf.get(key, None) is None
        }
        with override_conf(spark, missing_conf):
            return (
                self.transform(stream_df)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.path("checkpoint"))
                .foreachBatch(self.write_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def path(self, *parts: str) -> str:
        """Return a path under the job's directory."""
        return files.join_path(self.folder, *parts)

    def append(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Append to a table idempotently by overwriting the batch's own partition."""
        df.write.parquet(self.path(table, f"batch={batch_id}"), mode="overwrite")

    def appended(self, table: str, schema: str) -> DataFrame:
        """Read a table written by ``append`` using ``schema``. Empty before the first batch."""
        if not files.exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table)).drop("batch")


def drain_batch(batch_df: DataFrame) -> None:
    """Send an already written batch to the no-op sink, as Spark only commits state if it runs."""
    batch_df.write.format("noop").mode("append").save()
