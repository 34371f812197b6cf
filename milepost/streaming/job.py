"""Base class for streaming jobs: the job folder, its checkpoint and the two trigger modes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.folders import Folder
from milepost.records.readings import BATCH_DURATION
from milepost.scratch import cached, scratch_scope
from milepost.session import default_settings, is_local
from milepost.sources.commit_log import Batch, CommitLog
from milepost.sources.keyed_table import KeyedTable
from milepost.sources.replay import Replay

BATCH_INTERVAL = f"{BATCH_DURATION.seconds} seconds"

_STREAM_SETTINGS = {
    # Allow partition coalescing for cached plans, so that small batches write few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # State can outgrow the executor heap, so keep it on local disk and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint and outputs in one folder on shared storage.

    The folder's basename is the application name. A job recreated with the same folder resumes
    from its checkpoint. Subclasses ``transform`` the stream and ``write`` each batch.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.checkpoint = Folder(spark, f"{self.folder}/checkpoint")

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one batch of the transformed stream. The batch is reprocessed after a failure."""

    def start(
        self, stream: DataFrame, interval: str = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Run in the background, triggering a batch every ``interval`` until stopped."""
        return self._launch(self.transform(stream), processingTime=interval)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self._launch(self.transform(stream), availableNow=True).awaitTermination()

    def replay(self, feed: Replay, stream: DataFrame | None = None) -> None:
        """Replay a recorded feed, or a stream derived from it, slice by slice in a single query."""
        query = self.start(
            feed.stream if stream is None else stream, interval="0 seconds"
        )
        try:
            for _ in feed:
                query.processAllAvailable()
        finally:
            query.stop()

    def skip_backlog(self, stream: DataFrame) -> None:
        """Advance a new application to the latest offset without reading the backlog.

        This is a no-op once an offset is checkpointed, so messages that arrive during downtime are
        still read. An interrupted skip is completed up to the offset it originally found.
        """
        start_marker = "backlog-skip"
        done_marker = "backlog-skip/done"
        is_new = self.checkpoint.exists(start_marker) or not self.checkpoint.find(
            "offsets/[0-9]*"
        )
        # An empty stream records no offset, so a separate completion marker is needed.
        if is_new and not (
            self.checkpoint.exists(done_marker)
            or self.checkpoint.find("commits/[0-9]*")
        ):
            self.checkpoint.create(start_marker)
            writer = stream.writeStream.foreachBatch(lambda batch, batch_id: None)
            writer = writer.option("checkpointLocation", self.checkpoint.path)
            writer.trigger(once=True).start().awaitTermination()
            self.checkpoint.create(done_marker)

    def identify(self, batch_id: int) -> Batch:
        """Return a batch identifier that is unique across applications writing to the same sink."""
        return Batch(self._application, batch_id)

    def _log(self, name: str, schema: str, file_format: str = "parquet") -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/{name}", schema, file_format)

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        day: Column | None = None,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, version, day=day
        )

    def _side_by_side(self, *writes: Callable[[], None]) -> None:
        """Run independent writes concurrently, raising any failure after all have finished.

        The writes must not read each other's output. Each has a fixed planning and commit overhead,
        which would dominate the batch duration if they ran sequentially.
        """
        targets = [inheritable_thread_target(self.spark)(write) for write in writes]
        with ThreadPoolExecutor(len(writes)) as pool:
            futures = [pool.submit(copy_context().run, target) for target in targets]
        for future in futures:
            future.result()

    @cached_property
    def _application(self) -> str:
        """An application ID tied to the checkpoint, since batch IDs restart with a new checkpoint."""
        if not self.checkpoint.find("application-*"):
            self.checkpoint.create(f"application-{uuid.uuid4().hex}")
        return self.checkpoint.find("application-*")[0].removeprefix("application-")

    def _launch(self, transformed: DataFrame, **trigger: str | bool) -> StreamingQuery:
        writer = (
            transformed.writeStream.queryName(self.folder.rpartition("/")[2])
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint.path)
            .foreachBatch(self._process)
            .trigger(**trigger)
        )
        settings = {**_STREAM_SETTINGS, **self.settings}
        if is_local(self.spark):
            # Each shuffle partition has its own state store, and 200 are too many for one machine.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        # The query takes a copy of the session's settings when it starts.
        with default_settings(self.spark, settings):
            return writer.start()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # count() materializes the batch once for all outputs and gives joins accurate size statistics.
        with cached(batch), scratch_scope():
            if batch.count():
                self.write(batch, batch_id)
