"""Tumbling panes per rule, and the events a run carries over to the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.time import pane_start
from surgewatch.operators.detect import first_events_from, rank_cells
from surgewatch.session import saved_table

_KEY = "threshold_id"


def rule_panes(mapped: DataFrame, pane_ms: int) -> DataFrame:
    """Each rule's non-empty epoch-aligned panes: start, end, event count, first and last time.

    Panes only schedule evaluation; a burst may span several of them, so detection never
    counts per pane. The aggregate combines map-side, so a hot rule does not skew it.
    """
    panes = mapped.filter(F.col("time_ms").isNotNull()).withColumn("pane_start_ms", pane_start("time_ms", pane_ms))
    return panes.groupBy(_KEY, "pane_start_ms").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("time_ms").alias("first_ms"),
        F.max("time_ms").alias("last_ms"),
    ).withColumn("pane_end_ms", F.col("pane_start_ms") + F.lit(pane_ms)).select(
        _KEY, "pane_start_ms", "pane_end_ms", "event_count", "first_ms", "last_ms"
    )


def retained_events(cells: DataFrame, counts: DataFrame, levels: DataFrame, breaches: DataFrame, pane_ms: int) -> DataFrame:
    """The events a rule keeps for its next evaluation: ``threshold_id, time_ms, cutoff_ms``.

    With an open episode these are the first events from the breach start, as many as the rule's largest level counts.
    Otherwise they are those that could still start a level-0 run: at or after ``last pane end - D0``, and at most
    ``N0 - 1``, as a longer tail would have fired. So a rule keeps no more events than its ladder asks for, however long
    its history or its episode. Feeding them, plus the events of later panes, to the next run gives the same breaches as
    one run over everything.

    ``cells`` and ``counts`` come from :func:`surgewatch.operators.detect.event_cells` and ``cell_counts``. Only cells that
    hold a kept event are ranked.
    """
    breaches = saved_table(breaches, "breaches")
    last = counts.groupBy(_KEY).agg(F.max("last_ms").alias("_last"), F.sum("events").alias("_total"))
    level0 = F.col("level") == 0
    ladder = levels.groupBy(_KEY).agg(
        F.max("count").alias("_most"), F.max(F.when(level0, F.col("count"))).alias("_n0"), F.max(F.when(level0, F.col("duration_ms"))).alias("_d0")
    )
    start = first_events_from(cells, counts, breaches.filter(level0).select(_KEY, F.col("breach_start_ms").alias("from_ms")))
    start = start.select(_KEY, F.col("rank").alias("_from"), F.col("time_ms").alias("_bs"))
    kept = saved_table(last.join(ladder, _KEY).join(start, _KEY, "left").select(
        _KEY,
        F.coalesce("_from", F.col("_total") - F.col("_n0") + 1).alias("_from"),
        F.coalesce(F.col("_from") + F.col("_most"), "_total").alias("_to"),
        F.coalesce("_bs", pane_start("_last", pane_ms) + F.lit(pane_ms) - F.col("_d0")).alias("cutoff_ms"),
    ), "kept-ranks")
    holding = (F.col("before") < F.col("_to")) & (F.col("before") + F.col("events") > F.col("_from")) & (F.col("last_ms") >= F.col("cutoff_ms"))
    ranked = rank_cells(cells, counts.join(kept, _KEY).filter(holding).select(*counts.columns))
    inside = (F.col("rank") >= F.col("_from")) & (F.col("rank") < F.col("_to")) & (F.col("time_ms") >= F.col("cutoff_ms"))
    return ranked.join(kept, _KEY).filter(inside).select(_KEY, "time_ms", "cutoff_ms")
