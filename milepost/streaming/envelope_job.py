"""Base class for envelope consumers, with quarantine and reporting to account for every record."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from milepost.records import envelopes
from milepost.streaming.job import StreamJob


class EnvelopeJob(StreamJob):
    """A job whose ``transform`` decodes envelopes into records with a ``status``.

    Invalid records and malformed envelopes go to ``quarantine`` with the rejection reason and raw
    text. ``report`` holds the record counts per envelope.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = self._log("quarantine", envelopes.QUARANTINE_SCHEMA)
        self.report = self._log("report", envelopes.REPORT_SCHEMA)

    @abstractmethod
    def write_usable(self, records: DataFrame, batch_id: int) -> None:
        """Write a batch's valid records."""

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # Rejects are rare, so rebalance to avoid writing a small file per task.
        rejects = envelopes.get_rejected_records(batch).hint("rebalance")
        self._side_by_side(
            lambda: self.write_usable(batch.where(envelopes.is_ok()), batch_id),
            lambda: self.quarantine.append(rejects, batch_id),
            lambda: self.report.append(
                envelopes.build_envelope_report(batch), batch_id
            ),
        )
