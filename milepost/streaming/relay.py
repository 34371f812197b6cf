"""Pass-through forwarding of a stream to a sink."""

from pyspark.sql import DataFrame, SparkSession

from milepost.scratch import cached, scratch_scope
from milepost.sources.streams import MessageSink
from milepost.streaming.job import StreamJob


class Relay(StreamJob):
    """Forwards every message to ``sink`` unchanged, without shuffling or parsing the payload."""

    def __init__(self, spark: SparkSession, folder: str, sink: MessageSink):
        super().__init__(spark, folder)
        self._sink = sink

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self._sink.send(batch, self.identify(batch_id))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # With one output and no join, there is no need to count the batch before writing.
        # Unlike isEmpty, take(1) stops at the first non-empty partition.
        with cached(batch), scratch_scope():
            if batch.select().take(1):
                self.write(batch, batch_id)
