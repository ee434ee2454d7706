"""Live detection in which rules change while events flow, without a restart.

Rule revisions arrive as a stream of their own. A revision holds the EOIs a rule watches and its whole ladder from
``published_at`` on; an empty mapping or a ladder that is not valid switches the rule off.

* An event counts for the rule that watched its EOI at the event's time.
* A pane is tried with the ladder published last before the pane's end, on its events and on earlier ones that a run
  ending in it can begin with. An open episode keeps the ladder it opened with. Levels count from the breach start.
* A revision has to arrive before the events it concerns; events that were routed earlier are not moved.

How it runs: events -> router -> one row per delivery, held until its pane closes -> detector by rule. The router's groups
are shares of the EOIs, each in several copies among which the events are dealt, so one busy EOI does not meet in one task.
Waiting events lie in Spark's own aggregation state, one row each. The detector's state holds only what a later run can
begin with, fewer events than the ladder's largest count. A task reads the times of the panes of a rule that close in one
micro-batch; limit the files per trigger to limit those.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.time import pane_end
from surgewatch.operators.watermarks import drop_late
from surgewatch.session import fresh_dir, saved_table
from surgewatch.sources.tables import read_table
from surgewatch.streaming import live, pane_state, rule_state
from surgewatch.streaming.live import EPISODE_TTL_MS, PANE_MS, end_of_input_row, prepare_events, slice_ends
from surgewatch.streaming.rule_state import ALERT_SCHEMA, ROUTED_SCHEMA, EventRouter, LadderDetector

EVENT_COLUMNS = ["eoi_id", "time_ms", "shard_id", "arrival_seq"]
REVISION_COLUMNS = ["revision_id", "threshold_id", "published_at", "mapping", "levels"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

cloudpickle.register_pickle_by_value(pane_state)
cloudpickle.register_pickle_by_value(rule_state)


def _valid_ladder() -> Column:
    """Whether ``levels`` are numbered from 0 without gaps or repeats, with counts of 1 or more and no negative duration."""
    right = F.forall("levels", lambda level: F.coalesce((level["count"] >= 1) & (level["duration_ms"] >= 0), F.lit(False)))
    numbers = F.transform(F.array_sort("levels"), lambda level: level["level"])
    return F.coalesce((F.size("levels") > 0) & right & (numbers == F.sequence(F.lit(0), F.size("levels") - 1)), F.lit(False))


def _runnable(revisions: DataFrame) -> DataFrame:
    """Revisions with ``eois``, ``counts`` and ``durations``, all empty where the rule is off."""
    mapping = F.array_distinct(F.array_compact("mapping"))
    on = _valid_ladder() & F.coalesce(F.size(mapping) > 0, F.lit(False))
    ladder = F.array_sort("levels")
    return revisions.select(
        "threshold_id",
        F.unix_millis("published_at").alias("time_ms"),
        "revision_id",
        F.when(on, mapping).otherwise(F.array().cast("array<string>")).alias("eois"),
        F.when(on, F.transform(ladder, lambda level: level["count"])).otherwise(F.array().cast("array<int>")).alias("counts"),
        F.when(on, F.transform(ladder, lambda level: level["duration_ms"])).otherwise(F.array().cast("array<bigint>")).alias("durations"),
    )


def detect_with_changes(events: DataFrame, revisions: DataFrame, pane_ms: int = PANE_MS,
                        ttl_ms: int | None = EPISODE_TTL_MS, shares: int = 8, copies: int = 4, parts: int = 64) -> DataFrame:
    """Alerts (``rule_id, level, event_count, start_ms, end_ms, duration_ms``) from two streams.

    ``events`` has ``eoi_id, time_ms, shard_id, arrival_seq``; deliveries equal in the last two count once. ``revisions``
    has ``revision_id, threshold_id, published_at, mapping, levels``. The catalogue is kept ``copies`` times, cut into
    ``shares`` by EOI; their product bounds the tasks that route events. Rules are tried in ``parts`` groups. These three
    numbers must stay as they are while a checkpoint is in use. Start the query inside :func:`keyed_state`.
    """
    changes = _runnable(revisions)
    share = lambda eoi: F.pmod(F.xxhash64(eoi), F.lit(shares)).cast("int")
    arrived = prepare_events(events.select(*EVENT_COLUMNS), pane_ms).select(
        share(F.col("eoi_id")).alias("share"),
        F.pmod(F.xxhash64("shard_id", "arrival_seq"), F.lit(copies)).cast("int").alias("copy"),
        *EVENT_COLUMNS,
        "pane_last_ts",
    )
    every_group = F.explode(F.sequence(F.lit(0), F.lit(shares * copies - 1)))
    catalogue = changes.select("*", every_group.alias("group")).withColumn("share", (F.col("group") / copies).cast("int"))
    catalogue = catalogue.select(
        "share", (F.col("group") % copies).alias("copy"), "threshold_id", "time_ms", "revision_id",
        F.filter("eois", lambda eoi: share(eoi) == F.col("share")).alias("eois"),
    )
    routed = arrived.unionByName(catalogue, allowMissingColumns=True).groupBy("share", "copy").transformWithStateInPandas(
        EventRouter(pane_ms), ROUTED_SCHEMA, "append", "eventTime", eventTimeColumnName="pane_last_ts"
    )
    closed = routed.groupBy("threshold_id", "time_ms", "shard_id", "arrival_seq", "pane_last_ts").agg(F.count("*").alias("deliveries"))
    both = closed.select("threshold_id", "time_ms").unionByName(changes.drop("eois"), allowMissingColumns=True)
    part = F.pmod(F.xxhash64("threshold_id"), F.lit(parts)).cast("int")
    return both.withColumn("part", part).groupBy("part").transformWithStateInPandas(LadderDetector(pane_ms, ttl_ms), ALERT_SCHEMA, "append", "none")


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which state with several variables needs."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def replay_with_changes(events: DataFrame, revisions: DataFrame, slices: int | None = None, pane_ms: int = PANE_MS,
                        ttl_ms: int | None = EPISODE_TTL_MS) -> DataFrame:
    """Feed stored events and revisions to one running query, slice by slice of event time; return its alerts.

    There are two slices, or more where one would have over ``live.SLICE_EVENTS`` events, so that the waiting events stay few.

    The revisions published up to a slice's end arrive one slice ahead of its events. An end-of-input event comes with the
    last slice and closes the remaining panes.
    """
    spark = events.sparkSession
    base = fresh_dir(spark, "live-changes")
    events, revisions = events.select(*EVENT_COLUMNS).where("time_ms is not null"), revisions.select(*REVISION_COLUMNS)
    first, last, number = events.agg(F.min("time_ms"), F.max("time_ms"), F.count("*")).first()
    slices = slices or max(2, -(-number // live.SLICE_EVENTS))
    if first is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    streams = []
    for table, name in ((events, "events"), (revisions, "revisions")):
        table.limit(0).write.parquet(f"{base}/{name}/start")
        streams.append(spark.readStream.schema(table.schema).parquet(f"{base}/{name}/*"))
    writer = detect_with_changes(*streams, pane_ms=pane_ms, ttl_ms=ttl_ms).writeStream.format("parquet").outputMode("append")
    with keyed_state(spark):
        query = writer.option("path", f"{base}/alerts").option("checkpointLocation", f"{base}/checkpoint").start()
    try:
        bounds = [first, *slice_ends(events, slices), last + 1]
        slices = len(bounds) - 1
        published = F.unix_millis("published_at")
        revisions.where(published < bounds[1]).write.parquet(f"{base}/revisions/0")
        query.processAllAvailable()
        for number in range(1, slices + 1):
            arrived = events.where((F.col("time_ms") >= bounds[number - 1]) & (F.col("time_ms") < bounds[number]))
            if number < slices:
                revisions.where((published >= bounds[number]) & (published < bounds[number + 1])).write.parquet(f"{base}/revisions/{number}")
            else:
                arrived = arrived.unionByName(end_of_input_row(spark, events, last + 10 * pane_ms))
            arrived.write.parquet(f"{base}/events/{number}")
            query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{base}/alerts")


def live_rule_changes(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of the live job over the event history, with every rule revision taking effect when it was published.

    Events that came after their pane had closed are left out, as the live job drops them.
    """
    kept = saved_table(drop_late(read_table(spark, root, "eoi_events"), PANE_MS).select(*EVENT_COLUMNS), "events-in-time")
    return replay_with_changes(kept, read_table(spark, root, "rule_revisions"))


def late_alert_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What late events change: alerts to ``add`` to those of the live job, and alerts to ``withdraw``.

    An alert whose end or start moved gives one row of each kind. Without late events there are no rows.
    """
    live = live_rule_changes(spark, root)
    complete = replay_with_changes(read_table(spark, root, "eoi_events"), read_table(spark, root, "rule_revisions"))
    added = complete.exceptAll(live).select(F.lit("add").alias("action"), "*")
    return added.unionByName(live.exceptAll(complete).select(F.lit("withdraw").alias("action"), "*"))
