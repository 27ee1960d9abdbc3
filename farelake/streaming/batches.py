"""Shared streaming utilities: file sources and micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farelake.session import scratch_scope
from farelake.tables.warehouse import Warehouse

FILES_PER_BATCH = 64

# Called with the warehouse, one micro-batch and a load ID that is stable across replays.
BatchLoader = Callable[[Warehouse, DataFrame, str], object]


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    By default the query processes all available data in micro-batches and then stops. With an
    `interval` such as '1 minute', it keeps running and polls for new input at that interval.
    """

    checkpoint: str
    interval: str | None = None

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the writer with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that limits the files per micro-batch and never skips old files."""
    # By default Spark ignores files much older than the newest one; late arrivals must be loaded.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_queue(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files arriving in a directory, oldest first, using an explicit schema."""
    return create_file_stream_reader(spark, files_per_batch).load(
        source_dir, file_format, schema
    )


def start_batch_load_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    config: StreamConfig,
    loader: BatchLoader,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `loader`.

    On restart, Spark replays the last uncommitted batch with the same rows and batch ID, so an
    idempotent loader gives exactly-once semantics. The load ID includes the query ID, so
    multiple streams can write to the same table.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            loader(
                Warehouse(spark, warehouse.namespace),
                batch_df,
                f"{query_id}-{batch_id:08d}",
            )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(load_batch)
    return config.apply(writer).start()
