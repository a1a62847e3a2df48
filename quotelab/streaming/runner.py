"""Helpers for starting streaming jobs with exactly-once output, using a Parquet sink or idempotent ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotelab.scaling.workspace import cached, is_local
from quotelab.sources.tables import read_parquet

# State grows unbounded without a watermark, so keep it on disk rather than on the heap unless the session overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming ``query`` and a function to ``read`` its output at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamTarget:
    """The ``folder`` for a job's tables and checkpoints. A restarted job resumes from it; other jobs may share it.

    With a trigger ``interval`` such as ``"1 minute"`` the job keeps running; otherwise it stops once it has caught up.
    """

    folder: str
    interval: str | None = None

    def table(self, name: str) -> str:
        """Return the path of the named output table."""
        return f"{self.folder}/{name}"

    def progress(self, name: str) -> str:
        """Return the checkpoint location of the query that writes the named table."""
        return f"{self.folder}/progress/{name}"

    def append(self, stream_df: DataFrame, name: str) -> StreamJob:
        """Append a stream to a Parquet table. The sink's metadata log hides files from uncommitted batches."""
        spark = stream_df.sparkSession
        path = self.table(name)
        query = self._start(
            spark, stream_df.writeStream.format("parquet").option("path", path), name
        )
        return StreamJob(query, lambda: read_parquet(spark, path, stream_df.schema))

    def revise(
        self,
        stream_df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], object],
        read: Callable[[], DataFrame],
    ) -> StreamJob:
        """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent: a restart may replay a batch."""

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            process_cached_batch
        )
        return StreamJob(self._start(stream_df.sparkSession, writer, name), read)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _use_state_store_defaults(spark):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.progress(name))
                .start()
            )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query copies them when it starts."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and each is a RocksDB instance to open and commit in every batch.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
