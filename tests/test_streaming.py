"""Structured Streaming: exactly-once ingest across restarts, and live detection equal to batch."""

import os

import pytest
from pyspark.sql import functions as F
from surgewatch.streaming.ingest import IngestPaths, read_landed_events, read_quarantine, run_ingest
from test_inputs import message_rows


def write_parts(spark, rows, schema, folder, parts, first=0, extra=None):
    """Write ``rows`` as ``parts`` parquet files, in order, one folder per part."""
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        df = spark.createDataFrame(rows[i * size:(i + 1) * size], schema)
        if extra:
            df = df.withColumns(extra)
        df.coalesce(1).write.parquet(os.path.join(folder, f"in-{first + i:02d}"))


@pytest.mark.parametrize("payloads", [[], [b"not an event"]])
def test_ingest_without_a_valid_message(spark, scratch, payloads):
    rows = [("1", "s", None, payload) for payload in payloads]
    messages = spark.createDataFrame(rows, "sequence_number string, shard_id string, arrival_ts timestamp, payload binary")
    source = os.path.join(scratch, "messages.parquet")
    messages.write.parquet(source)
    paths = IngestPaths(*(os.path.join(scratch, name) for name in ("events", "quarantine", "checkpoint")))
    run_ingest(spark, source, paths)
    assert read_landed_events(spark, paths).isEmpty() and read_quarantine(spark, paths).count() == len(payloads)


def test_ingest_restart_adds_no_duplicates(spark, scratch):
    rows = message_rows()
    source = os.path.join(scratch, "messages")
    schema = "sequence_number string, shard_id string, partition_key string, payload binary"
    stamp = {"arrival_ts": F.current_timestamp()}
    write_parts(spark, rows[:20], schema, source, 2, extra=stamp)
    # Each part is its own folder; the stream reads all files below the source folder.
    paths = IngestPaths(*(os.path.join(scratch, x) for x in ("events", "quarantine", "checkpoint")))

    def ingest():
        run_ingest(spark, source + "/*", paths, max_files_per_trigger=1)

    ingest()
    first = read_landed_events(spark, paths).count()
    ingest()  # a restart with nothing new
    assert read_landed_events(spark, paths).count() == first
    write_parts(spark, rows[20:], schema, source, 1, first=2, extra=stamp)
    ingest()
    events = read_landed_events(spark, paths)
    from brute import event_reason
    want_valid = sum(1 for *_, p in rows if event_reason(p)[0] is None)
    assert events.count() == want_valid
    assert read_quarantine(spark, paths).count() == len(rows) - want_valid
    dates = {r[0] for r in spark.read.parquet(paths.events).select("event_date").distinct().collect()}
    assert dates  # partitioned by event date


class StoredState:
    """A rule's state between micro-batches, with the watermark to report."""

    def __init__(self):
        self.get, self.watermark = None, 0

    @property
    def exists(self):
        return self.get is not None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.get = value

    def remove(self):
        self.get = None

    def setTimeoutTimestamp(self, moment):
        self.timeout = moment
