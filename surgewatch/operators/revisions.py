"""What published rule revisions would have done over the event history, and what they miss.

A revision holds the EOIs a rule watches and its whole ladder from ``published_at`` on. ``events`` have ``eoi_id`` and
``time_ms``, each delivery once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.time import MS_PER_DAY
from surgewatch.operators.as_of import latest_mark
from surgewatch.operators.detect import cell_counts, event_cells
from surgewatch.operators.episodes import episodes_from_cells, packed_cells
from surgewatch.operators.rules import Rules, eoi_index, flatten_rules
from surgewatch.session import saved_table

_SPACE = r"\p{IsWhite_Space}+"


def _runnable(revisions: DataFrame, name: str) -> Rules:
    """Valid rules, known by the column ``name``; a ladder with a null anywhere is not valid."""
    broken = F.exists("levels", lambda level: level.isNull() | level["level"].isNull() | level["count"].isNull() | level["duration_ms"].isNull())
    whole = revisions.where(~broken).select(F.col(name).cast("string").alias("threshold_id"), F.array_compact("mapping").alias("mapping"), "levels")
    return flatten_rules(whole)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The last published revision of each rule."""
    last = F.max_by(F.struct("mapping", "levels"), F.struct("published_at", "revision_id"))
    return revisions.groupBy("threshold_id").agg(last.alias("last")).select("threshold_id", "last.*")


def _per_eoi(events: DataFrame) -> DataFrame:
    return events.groupBy("eoi_id").agg(F.count("*").alias("event_count"))


def backtest(events: DataFrame, revisions: DataFrame, ttl_ms: int, delivery_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per revision: the events it matches and the alerts it gives if it holds for the whole history alone.

    Columns: ``revision_id, rule_id, matched_events, episodes, alerts, highest_level, alerts_change``; the last is the
    difference to the rule's preceding revision. A revision that cannot run has no alerts. Where ``events`` still hold
    repeated deliveries, ``delivery_cols`` name the columns that tell them.

    An EOI's times are packed before they go to the revisions that watch it, so an event takes a few bytes for each.
    """
    rules = _runnable(revisions, "revision_id")
    packed = saved_table(packed_cells(event_cells(events, MS_PER_DAY, delivery_cols, key="eoi_id"), "eoi_id"), "eoi-times")
    found = episodes_from_cells(packed.join(rules.mapping, "eoi_id"), rules.levels, ttl_ms).groupBy(F.col("threshold_id").cast("long").alias("revision_id")).agg(
        F.count_if(F.col("level") == 0).alias("episodes"), F.count("*").alias("alerts"), F.max("level").alias("highest_level")
    )
    watched = revisions.select("revision_id", F.explode(F.array_distinct("mapping")).alias("eoi_id"))
    per_eoi = packed.groupBy("eoi_id").agg(F.sum("events").alias("event_count"))
    matched = watched.join(per_eoi, "eoi_id").groupBy("revision_id").agg(F.sum("event_count").alias("matched_events"))
    edits = Window.partitionBy("threshold_id").orderBy("published_at", "revision_id")
    every = revisions.select("revision_id", "threshold_id", "published_at").join(matched, "revision_id", "left").join(found, "revision_id", "left")
    every = every.fillna(0, ["matched_events", "episodes", "alerts"])
    change = F.col("alerts") - F.lag("alerts").over(edits)
    return every.select(
        "revision_id", F.col("threshold_id").alias("rule_id"), "matched_events", "episodes", "alerts", "highest_level", change.alias("alerts_change")
    )


def _plain(eoi: str) -> Column:
    """An EOI without white space around it, in capitals."""
    return F.upper(F.regexp_replace(eoi, rf"^{_SPACE}|{_SPACE}\z", ""))


def mapping_near_misses(events: DataFrame, revisions: DataFrame) -> DataFrame:
    """Watched EOIs and the EOIs of events that no rule watches, where only case or surrounding white space differ.

    Columns: ``rule_id, mapped_eoi_id, event_eoi_id, event_count``. Rules count whether or not they can run.
    """
    watched = latest_revisions(revisions).select("threshold_id", F.explode(F.array_distinct("mapping")).alias("mapped_eoi_id"))
    watched = watched.where("mapped_eoi_id is not null")
    lost = _per_eoi(events).join(watched, F.col("eoi_id") == F.col("mapped_eoi_id"), "left_anti").withColumn("plain", _plain("eoi_id"))
    return watched.withColumn("plain", _plain("mapped_eoi_id")).join(lost, "plain").select(
        F.col("threshold_id").alias("rule_id"), "mapped_eoi_id", F.col("eoi_id").alias("event_eoi_id"), "event_count"
    )


def _counts_over_time(mapped: DataFrame) -> DataFrame:
    """For each time of a rule's events, how many come ``before`` it and how many up to it (``mark``).

    Events are counted where their cells lie, so they are sent once.
    """
    cells = event_cells(mapped)
    inside = Window.partitionBy("threshold_id", "cell_ms").orderBy("time_ms")
    here = cells.groupBy("threshold_id", "cell_ms", "time_ms").agg(F.count("*").alias("events")).withColumn("so_far", F.sum("events").over(inside))
    earlier = cell_counts(cells).select("threshold_id", "cell_ms", F.col("before").alias("earlier"))
    mark = F.col("earlier") + F.col("so_far")
    return here.join(earlier, ["threshold_id", "cell_ms"]).select("threshold_id", "time_ms", (mark - F.col("events")).alias("before"), mark.alias("mark"))


def level_peak_counts(events: DataFrame, revisions: DataFrame) -> DataFrame:
    """For each level of each rule, the most events within its duration and when that was first.

    Columns: ``rule_id, level, required_count, peak_count, peak_start_ms``. An EOI counts for the greatest rule id.
    """
    rules = _runnable(latest_revisions(revisions), "threshold_id")
    mapped = events.join(eoi_index(rules.mapping), "eoi_id").select("threshold_id", "time_ms")
    times = saved_table(_counts_over_time(mapped), "rule-times")
    ends = times.join(rules.levels.select("threshold_id", "level", "duration_ms"), "threshold_id").select(
        "threshold_id", "level", "before", F.col("time_ms").alias("start_ms"), (F.col("time_ms") + F.col("duration_ms")).alias("time_ms")
    )
    held = latest_mark(ends, times.select("threshold_id", "time_ms", "mark"), "threshold_id")
    most = F.max(F.struct((F.col("mark") - F.col("before")).alias("events"), (-F.col("start_ms")).alias("start"))).alias("most")
    peaks = held.groupBy("threshold_id", "level").agg(most)
    return rules.levels.join(peaks, ["threshold_id", "level"], "left").select(
        F.col("threshold_id").alias("rule_id"),
        "level",
        F.col("count").alias("required_count"),
        F.coalesce("most.events", F.lit(0)).cast("long").alias("peak_count"),
        (-F.col("most.start")).alias("peak_start_ms"),
    )
