"""Land a message stream as a typed, date-partitioned event table, exactly once.

Two streaming queries share one decoding definition: valid events go to a parquet table
partitioned by the UTC date of their event time, and rejected records go, with their raw
payload and reason, to a quarantine table. Both use Spark's file sink, whose commit log
(``_spark_metadata``) and the checkpointed source offsets make a stopped or failed query
resume where it left off: a replayed micro-batch is never committed twice, and readers of
the table see only committed files.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.time import utc_date_of_ms
from surgewatch.sources.messages import MESSAGE_EVENT_COLUMNS, decode_messages_split
from surgewatch.sources.tables import read_parquet_stream

EVENTS_TABLE = "sequence_number string, shard_id string, arrival_ts timestamp, eoi_id string, time_ms bigint"
QUARANTINE_TABLE = "sequence_number string, shard_id string, arrival_ts timestamp, payload binary, reason string"


class IngestPaths(NamedTuple):
    events: str
    quarantine: str
    checkpoint: str


def decoded_message_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message files under ``source_path`` as a decoded stream (valid and rejected rows)."""
    return decode_messages_split(read_parquet_stream(spark, source_path, max_files_per_trigger))


def start_ingest(spark: SparkSession, source_path: str, paths: IngestPaths,
                 available_now: bool = True, processing_time: str | None = None,
                 max_files_per_trigger: int | None = None):
    """Start the two landing queries and return them (events first, then quarantine)."""
    decoded = decoded_message_stream(spark, source_path, max_files_per_trigger)
    valid = decoded.filter(F.col("reason").isNull()).select(
        *MESSAGE_EVENT_COLUMNS, utc_date_of_ms("time_ms").alias("event_date")
    )
    rejected = decoded.filter(F.col("reason").isNotNull()).select(
        "sequence_number", "shard_id", "arrival_ts", "payload", "reason"
    )

    def launch(df: DataFrame, path: str, name: str, partition_by: list[str]):
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{paths.checkpoint}/{name}")
            .outputMode("append")
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    return [
        launch(valid, paths.events, "events", ["event_date"]),
        launch(rejected, paths.quarantine, "quarantine", []),
    ]


def run_ingest(spark: SparkSession, source_path: str, paths: IngestPaths,
               max_files_per_trigger: int | None = None) -> None:
    """Process everything available now and stop; calling it again resumes from the checkpoint."""
    for query in start_ingest(spark, source_path, paths, True, None, max_files_per_trigger):
        query.awaitTermination()


def read_landed_events(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The committed events table, as readers see it; empty where no message was valid."""
    return spark.read.schema(EVENTS_TABLE).parquet(paths.events).select(*MESSAGE_EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The committed quarantine table; empty where every message was valid."""
    return spark.read.schema(QUARANTINE_TABLE).parquet(paths.quarantine)
