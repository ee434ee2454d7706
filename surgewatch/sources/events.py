"""Event inputs: JSON-lines files and landed event tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.payload import decode_event_json
from surgewatch.functions.time import epoch_ms_to_timestamp


class JsonEvents(NamedTuple):
    events: DataFrame
    quarantine: DataFrame


def read_events_json(spark: SparkSession, path: str, streaming: bool = False) -> JsonEvents:
    """Read one ``{"eoiId": ..., "time": ...}`` object per line with the fixed event schema.

    Lines follow the rules for message payloads (:mod:`surgewatch.functions.payload`); all others go to
    ``quarantine`` with the raw line and the reason. ``eoiId`` text is kept exactly (case, spaces and
    Unicode). ``streaming=True`` reads the folder as a file stream with the same rules.
    """
    lines = (spark.readStream if streaming else spark.read).text(path).withColumnRenamed("value", "line")
    decoded = decode_event_json(lines, "line")
    events = decoded.filter(F.col("reason").isNull()).select("eoi_id", "time_ms")
    return JsonEvents(events, decoded.filter(F.col("reason").isNotNull()).select("line", "reason"))


def assign_event_time(events: DataFrame) -> DataFrame:
    """Give each event its event-time timestamp; rows without a time are not events and drop.

    A time that no timestamp can hold keeps its row, with a null ``event_time``.
    """
    return events.filter(F.col("time_ms").isNotNull()).select(
        "eoi_id", "time_ms", epoch_ms_to_timestamp("time_ms").alias("event_time")
    )


# Reference statement for DuckDB over the ``eoi_events`` table.
EVENTS_WITH_TIME_SQL = """
SELECT eoi_id, time_ms, epoch_ms(time_ms) AS event_time
FROM eoi_events
WHERE time_ms IS NOT NULL
"""
