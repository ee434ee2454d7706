"""Message-stream input: records whose binary payload is UTF-8 event JSON.

Works on any batch or streaming DataFrame with a binary ``payload`` column, such as a
landed copy of a Kinesis or Kafka stream. Decoding is a projection, so it stays inside the
scan stage and never shuffles.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.payload import decode_event_json

MESSAGE_EVENT_COLUMNS = ["sequence_number", "shard_id", "arrival_ts", "eoi_id", "time_ms"]
QUARANTINE_COLUMNS = ["sequence_number", "shard_id", "arrival_ts", "payload", "reason"]


class Decoded(NamedTuple):
    events: DataFrame
    quarantine: DataFrame


def decode_messages(messages: DataFrame, payload_col: str = "payload") -> Decoded:
    """Split messages into typed events and quarantined records.

    ``events`` keeps one row per valid record, repeated deliveries included; ``quarantine``
    keeps the raw payload bytes and the first reason that applies (see
    :data:`surgewatch.functions.payload.QUARANTINE_REASONS`).
    """
    decoded = decode_event_json(
        messages.withColumn("_text", F.col(payload_col).cast("string")), "_text"
    ).drop("_text")
    events = decoded.filter(F.col("reason").isNull()).select(*MESSAGE_EVENT_COLUMNS)
    quarantine = decoded.filter(F.col("reason").isNotNull()).select(
        "sequence_number", "shard_id", "arrival_ts", F.col(payload_col).alias("payload"), "reason"
    )
    return Decoded(events, quarantine)


def decode_messages_split(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """One pass that keeps both outcomes: every message column plus ``eoi_id``, ``time_ms``, ``reason``.

    Used by writers that persist the valid and quarantined rows from a single scan.
    """
    return decode_event_json(
        messages.withColumn("_text", F.col(payload_col).cast("string")), "_text"
    ).drop("_text")


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Count quarantined payloads by shard and reason (repeats counted)."""
    return quarantine.groupBy("shard_id", "reason").agg(F.count(F.lit(1)).alias("message_count"))


def dedupe_deliveries(events: DataFrame, *keys: str) -> DataFrame:
    """Keep each delivered record once; redeliveries share ``keys``, by default the record's sequence number.

    Redelivered rows are identical, so any survivor is the record. The shuffle is keyed by
    near-unique numbers and cannot skew.
    """
    return events.dropDuplicates([*keys] or ["sequence_number"])
