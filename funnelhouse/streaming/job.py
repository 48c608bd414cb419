"""Base class for streaming jobs: storage layout, query startup and exactly-once micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from funnelhouse.sources.files import join_path
from funnelhouse.sources.folders import with_concurrent_writers
from funnelhouse.sources.versioned import VersionedTable

_POLL_SECONDS = 1


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in one directory on shared storage.

    A job created on the same directory resumes from its checkpoints. Rows can arrive months late
    and must still be included, so no job sets a watermark, and results do not depend on arrival
    order or micro-batch boundaries.

    Args:
        spark: the Spark session.
        folder: the job's root directory. Its checkpoints and tables must be kept or deleted
            together.
        interval: the processing-time trigger interval, such as ``"5 minutes"``. If omitted, the
            job processes all available data and stops.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def start(self, *inputs: DataFrame) -> list[StreamingQuery]:
        """Start the job's streaming queries in the background."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def run(self, *inputs: DataFrame) -> DataFrame:
        """Run the job to completion and return its result. If any query fails, stop them all."""
        queries = self.start(*inputs)
        try:
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        part: Column | None = None,
        sort_by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, join_path(self.folder, name), schema, key, part, sort_by
        )

    def _writer(self, stream: DataFrame, name: str) -> DataStreamWriter:
        checkpoint = join_path(self.folder, "_checkpoints", name)
        return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
            **self._trigger
        )

    def _append_files(
        self, stream: DataFrame, name: str, *partition_by: str
    ) -> StreamingQuery:
        """Append to a Parquet directory. The file sink's metadata log makes replays idempotent."""
        if partition_by:
            stream = with_concurrent_writers(stream)
        writer = self._writer(stream, name).format("parquet")
        return writer.start(
            join_path(self.folder, name), partitionBy=list(partition_by) or None
        )

    def _read_files(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(join_path(self.folder, name))

    def _for_each_batch(
        self,
        stream: DataFrame,
        reduce_batch: Callable[[DataFrame], DataFrame],
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``write_batch(reduce_batch(batch), version)`` for each micro-batch.

        Versions start at 1. The reduced batch is cached during the call, so its source files are
        read only once. On restart, Spark replays the last batch with the same rows, so
        ``write_batch`` must read its tables as of ``version - 1`` and commit ``version`` to each.
        """

        def process_batch(batch: DataFrame, version: int) -> None:
            reduced = reduce_batch(batch).persist()
            try:
                write_batch(reduced, version)
            finally:
                reduced.unpersist()

        return self._start_batches(stream, process_batch)

    def _start_batches(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        writer = self._writer(stream, "batches").outputMode("update")
        return writer.foreachBatch(
            lambda batch, batch_id: handler(batch, batch_id + 1)
        ).start()

    def _upsert_aggregates(
        self, aggregates: DataFrame, table: VersionedTable
    ) -> StreamingQuery:
        """Upsert the rows of a streaming aggregation that changed in each micro-batch."""

        def upsert_batch(updates: DataFrame, version: int) -> None:
            if version > table.version():
                table.commit(version, updates)
            else:
                # Already committed, but Spark only commits its state store if the rows are consumed.
                updates.write.format("noop").mode("append").save()

        return self._start_batches(aggregates, upsert_batch)


def collect_distinct_periods(batch: DataFrame, column: str) -> list:
    """Collect a column's distinct days, months or time buckets, for pruning table reads.

    The result is bounded by the number of calendar days, so it is safe to collect to the driver.
    """
    return [period for (period,) in batch.select(column).distinct().collect()]
