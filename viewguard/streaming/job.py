"""Base classes for streaming jobs, providing a job directory, checkpoint and idempotent writes."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from viewguard.concurrency import run_concurrently
from viewguard.functions.clock import MIN_TICK, MAX_TICK, MICROS_PER_SECOND
from viewguard.session import unless_configured
from viewguard.storage.scratch import cached, kept_on_disk, temporary_scratch
from viewguard.storage.tables import AppendLog, column_names, create_empty_df
from viewguard.storage.versions import VersionStore

log = logging.getLogger(__name__)

# Batch ID reserved for the results that a job flushes after its input has ended.
FINAL_BATCH_ID = 10**12 - 1


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs under ``path``.

    Spark may replay a micro-batch after a failure. To keep writes idempotent, outputs are keyed by
    batch ID and skipped if they already exist.
    """

    output_mode: ClassVar[str] = "append"
    uses_state_store: ClassVar[bool] = False
    # Default Spark config for this job's query, which snapshots the session config at startup.
    query_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def plan(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the stream returned by :meth:`plan`."""

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start the job; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.plan(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._run_batch)
        )
        with unless_configured(self.spark, self.query_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def finish(self) -> None:
        """Signal that the input has ended permanently and flush any pending results.

        Call this while the job is stopped. It is idempotent, and no input value can trigger it.
        """

    def _output(
        self, name: str, schema: str, file_format: str = "parquet"
    ) -> AppendLog:
        return AppendLog(self.spark, f"{self.path}/{name}", schema, file_format)

    def _append(
        self, batch_id: int, outputs: Mapping[AppendLog, DataFrame]
    ) -> list[int]:
        """Append to several outputs concurrently; return the number of rows written to each."""
        appends = (
            partial(output.append, batch_id, df) for output, df in outputs.items()
        )
        return run_concurrently(self.spark, *appends)

    def _run_batch(self, df: DataFrame, batch_id: int) -> None:
        # State is committed as partitions are read: read each once, even if the outputs exist.
        maybe_cached = cached if self.uses_state_store else nullcontext
        with maybe_cached(df) as batch_df, temporary_scratch(self.spark):
            self.process(batch_df, batch_id)


@dataclass(frozen=True)
class MicroBatch:
    """Context for one micro-batch of an :class:`ArrivalOrderedJob`.

    ``settled`` is the watermark in epoch microseconds: as of this batch, all earlier arrivals have
    been received. ``was_settled`` is the previous watermark. ``memory`` holds the state tables
    saved by the previous batch.
    """

    batch_id: int
    was_settled: int
    settled: int
    memory: Mapping[str, DataFrame]

    def settles(self, tick: Column) -> Column:
        """Return whether this batch advances the watermark past the arrival time ``tick``."""
        return (tick >= self.was_settled) & (tick < self.settled)


@dataclass(frozen=True)
class BatchResult:
    """The rows that a micro-batch appends to each output, and the state tables that it saves.

    If they derive from one expensive DataFrame, pass it as ``shared`` to compute it only once.
    """

    outputs: Mapping[AppendLog, DataFrame]
    memory: Mapping[str, DataFrame]
    shared: DataFrame | None = None


class ArrivalOrderedJob(StreamJob):
    """A job on a stream in ``arrived_at`` order that keeps small state tables across micro-batches.

    Spark's per-key state would send every row of a hot item or IP to one Python task. Storing state
    as tables lets each micro-batch use the batch operators, which split skewed keys by time.

    The watermark trails the latest arrival by ``max_disorder_seconds``. An arrival time is final
    once the watermark is strictly past it (so ties may span micro-batches) or the job is finished.
    Rows received for an already finalized time go to ``out_of_order``.
    """

    input_schema: ClassVar[str]
    memory_schemas: ClassVar[Mapping[str, str]]

    def __init__(
        self, spark: SparkSession, path: str, max_disorder_seconds: int = 0
    ) -> None:
        super().__init__(spark, path)
        self.out_of_order = self._output("out_of_order", self.input_schema)
        self._memory = VersionStore(spark, f"{path}/memory", retention=timedelta(0))
        self._max_disorder = max_disorder_seconds * MICROS_PER_SECOND

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.select(column_names(self.input_schema))

    @abstractmethod
    def advance(self, df: DataFrame, batch: MicroBatch) -> BatchResult:
        """Compute the output finalized by this micro-batch and the state for later batches."""

    def process(self, df: DataFrame, batch_id: int) -> None:
        last_batch_id = self._memory.latest()
        if last_batch_id == batch_id:
            return
        if last_batch_id not in (None, FINAL_BATCH_ID) and last_batch_id > batch_id:
            raise RuntimeError(
                f"the checkpoint in {self.path} is older than the job's memory"
            )
        prev_watermark, state = self.recall()
        tick = unix_micros("arrived_at")
        min_tick, max_tick = df.agg(F.min(tick), F.max(tick)).first()
        if max_tick is None:
            return
        if min_tick < prev_watermark:
            num_late = self.out_of_order.append(
                batch_id, df.filter(tick < prev_watermark)
            )
            log.warning(
                "batch %d: set %d rows aside that came out of order", batch_id, num_late
            )
        if max_tick >= prev_watermark:
            watermark = max(prev_watermark, max_tick - self._max_disorder)
            batch = MicroBatch(batch_id, prev_watermark, watermark, state)
            self._take(df.filter(tick >= prev_watermark), batch)

    def finish(self) -> None:
        prev_watermark, state = self.recall()
        if prev_watermark < MAX_TICK:
            with temporary_scratch(self.spark):
                batch = MicroBatch(FINAL_BATCH_ID, prev_watermark, MAX_TICK, state)
                self._take(create_empty_df(self.spark, self.input_schema), batch)

    def recall(self) -> tuple[int, dict[str, DataFrame]]:
        """Load the watermark and state tables from the last committed micro-batch."""
        version = self._memory.latest()
        schemas = self.memory_schemas.items()
        if version is None:
            return MIN_TICK, {
                name: create_empty_df(self.spark, ddl) for name, ddl in schemas
            }
        state = {
            name: self.spark.read.schema(ddl).parquet(
                f"{self._memory.location(version)}/{name}"
            )
            for name, ddl in schemas
        }
        return self._memory.notes(version)["settled"], state

    def _take(self, df: DataFrame, batch: MicroBatch) -> None:
        result = self.advance(df, batch)
        old_versions = self._memory.numbers()

        def write_result(path: str) -> dict:
            actions = [partial(self._append, batch.batch_id, result.outputs)]
            for name, schema in self.memory_schemas.items():
                state_df = result.memory[name].to(StructType.fromDDL(schema))
                actions.append(partial(state_df.write.parquet, f"{path}/{name}"))
            if result.shared is None:
                run_concurrently(self.spark, *actions)
            else:
                # Run sequentially; concurrent actions would each compute the shared DataFrame.
                with kept_on_disk(result.shared):
                    for action in actions:
                        action()
            return {"settled": batch.settled}

        # State is committed last, so a batch that fails at any point reruns from the prior state.
        self._memory.publish(batch.batch_id, write_result)
        self._memory.retire(old_versions)
