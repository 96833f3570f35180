"""Delivery of outbox alerts to a notification service."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from viewguard.functions.predicates import present
from viewguard.streaming.job import StreamJob

log = logging.getLogger(__name__)


class AlertSender(StreamJob):
    """Calls ``send(subject, message)`` on the executors for each alert in ``outbox.read_stream()``.

    A failed call does not fail the job. Every alert gets a row in ``receipts``, with the ``error``
    if there was one. Delivery is at-least-once: a task that fails partway resends its alerts.
    """

    def __init__(
        self, spark: SparkSession, path: str, send: Callable[[str, str], object]
    ) -> None:
        super().__init__(spark, path)
        self._send = send
        self.receipts = self._output(
            "receipts", "subject STRING, message STRING, error STRING"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.select("subject", "message")

    def process(self, df: DataFrame, batch_id: int) -> None:
        send = self._send

        def try_send(alert: dict[str, str]) -> str | None:
            try:
                send(alert["subject"], alert["message"])
            except Exception as error:
                return repr(error)
            return None

        def send_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for alerts in record_batches:
                errors = pa.array(map(try_send, alerts.to_pylist()), pa.string())
                yield alerts.append_column("error", errors)

        self.receipts.append(
            batch_id, df.mapInArrow(send_partition, self.receipts.schema)
        )
        if num_failed := self.receipts.read(batch_id).filter(present("error")).count():
            log.warning("batch %d: could not deliver %d alerts", batch_id, num_failed)
