"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flockplan.session import materialize, stream_defaults
from flockplan.sources.buckets import LookupTable
from flockplan.sources.versioned import KeyedTable

# Stateful operators have one store per partition, and each would preallocate megabytes of disk regardless of size.
_NO_PREALLOCATION_CONFIG = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}
# Each restart opens new state stores. Unless unloaded, stores from finished runs stay open and leak files and threads.
_UNLOAD_ON_COMMIT_CONFIG = {
    **_NO_PREALLOCATION_CONFIG,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``, keeping the first occurrence of each ID.

    Streaming ``dropDuplicates`` has no map-side combine, so a heavily duplicated row would skew the shuffle
    onto one task. To avoid this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[id_column].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


class StreamJob(ABC):
    """Base class for streaming jobs that merge micro-batches into tables under ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Tables use that ID as their
    version and skip updates they have already applied, which gives exactly-once results.
    There is no watermark, so late data is always processed. Streaming state therefore grows without bound and
    is kept on disk unless the session configures its own state store.
    """

    input_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, such as stateful aggregations."""
        return stream

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of the prepared stream into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all micro-batches processed so far."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job on a stream with ``input_schema``. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        prepared = self.prepare(stream)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful operators must run exactly once per micro-batch, even if the table update is skipped.
            self.merge(
                batch_df if prepared is stream else materialize(batch_df), batch_id
            )

        writer = prepared.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with stream_defaults(
            stream.sparkSession,
            (
                _UNLOAD_ON_COMMIT_CONFIG
                if trigger.get("availableNow")
                else _NO_PREALLOCATION_CONFIG
            ),
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def watch(self, input_dir: str, max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
        """Stream the Parquet files arriving in ``input_dir``. A large backlog is split across micro-batches."""
        reader = self.spark.readStream.schema(self.input_schema)
        return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
            input_dir
        )

    def catch_up(self, input_dir: str) -> None:
        """Process all unprocessed files in ``input_dir``, then stop."""
        self.start(self.watch(input_dir), availableNow=True).awaitTermination()

    def backfill(self, batches: Iterable[DataFrame], input_dir: str) -> DataFrame:
        """Replay ``batches`` through ``input_dir``, stopping the query after each one, and return the result."""
        for batch_df in batches:
            batch_df.write.mode("append").parquet(input_dir)
            self.catch_up(input_dir)
        return self.result()

    def _table(
        self,
        name: str,
        schema: str,
        key_columns: Sequence[str],
        **layout: Sequence[str],
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key_columns, **layout
        )

    def _lookup(self, name: str, df: DataFrame, key_column: str) -> LookupTable:
        """Index a static input as a lookup table under the job's directory so restarts can reuse it."""
        return LookupTable(df, [key_column], f"{self.folder}/lookups/{name}")
