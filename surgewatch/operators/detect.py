"""Breach detection: the first burst of each rule and how far up its ladder it escalated.

For one rule let ``t[0..m-1]`` be the times of its events in ascending order, all watched
EOIs pooled and equal times kept. Level ``k`` is ``(N_k, D_k)``; both bounds are inclusive.

* Level 0 fires at the smallest ``i`` with ``t[i + N_0 - 1] - t[i] <= D_0``: start ``t[i]``,
  end ``t[i + N_0 - 1]``. That start is the episode's breach start.
* Level ``k > 0`` is measured from a fixed anchor ``a`` and does not slide: it fires when
  ``t[a + N_k - 1] - t[a] <= D_k``. Nothing fires before level 0, levels may be skipped, each
  fires once, and once a level has fired no lower level is tried again.
* The reported count is the level's ``N_k`` and ``duration = end - start``.

Two anchors are offered. ``anchor="breach_start"`` (default) measures every level from the
breach start; a level's fire time is the later of its own end and level 0's end, and a level
is dropped when a higher one fires earlier. The result does not depend on any pane length.
``anchor="buffer"`` reproduces a live job that evaluates tumbling panes of ``pane_ms``: in
the pane where level 0 fires, higher levels are measured from the oldest event still
buffered, which can be older than the breach start; later panes use the breach start.

How it runs at scale. A per-rule window ordered by time would put all of a rule's events
in one task, and one EOI may carry a large share of all rows. Instead events lie in (rule,
time bucket) cells. An event's rank within its rule is its place in the cell plus the number
of the rule's events in earlier cells, taken from a small table of counts. A run of ``N``
events is then an equi-join of rank ``r`` to rank ``r + N - 1`` on ``(rule, rank)``, which
hashes evenly whatever the skew, and escalations are single-row look-ups of rank
``a + N_k - 1``. No Python runs and no range join is needed.

The ladder from the breach start ranks few events. The counts already tell where a rule's
first level-0 run can lie and which cell holds a given rank; only the events of those cells
are sorted and joined (:func:`ladder_from_cells`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.time import pane_start
from surgewatch.session import materialize, saved_table

DEFAULT_BUCKET_MS = 3_600_000
DEFAULT_PANE_MS = 600_000

BREACH_COLUMNS = ["breached", "threshold_id", "level", "event_count", "start_ms", "end_ms",
                  "duration_ms", "breach_start_ms"]

_KEY = "threshold_id"


def rank_rule_events(
    mapped: DataFrame,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    delivery_cols: list[str] | None = None,
) -> DataFrame:
    """Rank each rule's events by time: ``threshold_id, time_ms, rank`` (rank from 0).

    ``mapped`` holds one row per event with its ``threshold_id``. When ``delivery_cols`` is
    given (e.g. ``["shard_id", "arrival_seq"]``), rows equal in them are redeliveries of one
    event and count once; distinct events with equal times all count. The (rule, bucket)
    shuffle is shared by the de-duplication, the bucket counts and the in-bucket ranking.
    """
    cells = event_cells(mapped, bucket_ms, delivery_cols)
    return rank_cells(cells, cell_counts(cells))


def event_cells(
    mapped: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS, delivery_cols: list[str] | None = None, key: str = _KEY
) -> DataFrame:
    """Each event once, with the start of its time bucket: ``threshold_id`` (or another ``key``), ``time_ms, cell_ms``."""
    delivery_cols = list(delivery_cols or [])
    cells = (
        mapped.filter(F.col("time_ms").isNotNull())
        .select(key, "time_ms", *delivery_cols)
        .withColumn("cell_ms", pane_start("time_ms", bucket_ms))
        .repartition(key, "cell_ms")
    )
    if delivery_cols:
        cells = cells.dropDuplicates([key, "cell_ms", *delivery_cols])
    return cells.select(key, "time_ms", "cell_ms")


def cell_counts(cells: DataFrame) -> DataFrame:
    """Per cell: ``threshold_id, cell_ms``, its ``events``, their ``span_ms`` and ``last_ms``, and the rule's events ``before`` it."""
    span = F.max("time_ms") - F.min("time_ms")
    counts = cells.groupBy(_KEY, "cell_ms").agg(
        F.count(F.lit(1)).alias("events"), span.alias("span_ms"), F.max("time_ms").alias("last_ms")
    )
    along = Window.partitionBy(_KEY).orderBy("cell_ms").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("events").over(along), F.lit(0)))


def rank_cells(cells: DataFrame, counts: DataFrame) -> DataFrame:
    """The events of the cells in ``counts``, ranked within their rule's whole history."""
    inside = Window.partitionBy(_KEY, "cell_ms").orderBy("time_ms")
    return cells.join(counts.select(_KEY, "cell_ms", "before"), [_KEY, "cell_ms"]).select(
        _KEY, "time_ms", (F.col("before") + F.row_number().over(inside) - 1).alias("rank")
    )


def deciding_cells(counts: DataFrame, levels: DataFrame, bucket_ms: int) -> DataFrame:
    """The cells that can hold part of a rule's first level-0 run, judged by their counts.

    * A run no longer than a bucket lies in one cell or two adjacent ones, so cells that hold fewer than ``N_0`` events
      together with their neighbour are left out.
    * ``n`` events make ``(n - 1) div (N_0 - 1)`` runs end to end. If their span is at most that many times ``D_0``, one
      of the runs fits. Cells after the first such cell are left out.
    """
    level0 = levels.filter(F.col("level") == 0).select(_KEY, F.col("count").alias("_n0"), F.col("duration_ms").alias("_d0"))
    in_turn = Window.partitionBy(_KEY).orderBy("cell_ms")
    runs = F.floor((F.col("events") - 1) / F.greatest(F.col("_n0") - 1, F.lit(1)))
    certain = (F.col("events") >= F.col("_n0")) & (F.col("span_ms") <= runs * F.col("_d0"))
    adjacent = F.lead("cell_ms").over(in_turn) == F.col("cell_ms") + bucket_ms
    near = F.col("events") + F.when(adjacent, F.lead("events").over(in_turn)).otherwise(0)
    judged = counts.join(level0, _KEY).select(
        *counts.columns, ((F.col("_d0") > bucket_ms) | (near >= F.col("_n0"))).alias("_begins"),
        F.coalesce(F.max(certain).over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("_decided"),
    )
    entered = F.coalesce(F.lag("_begins").over(in_turn), F.lit(False))
    return judged.withColumn("_entered", entered).filter((F.col("_begins") | F.col("_entered")) & ~F.col("_decided")).select(*counts.columns)


def cells_of_ranks(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The cells that hold the ranks in ``wanted`` (``threshold_id, rank``, a few for each rule)."""
    inside = (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("events"))
    return counts.join(wanted, _KEY).filter(inside).select(*counts.columns).distinct()


def first_events_from(cells: DataFrame, counts: DataFrame, moments: DataFrame) -> DataFrame:
    """Each rule's first event at or after ``from_ms``: ``threshold_id, rank, time_ms``.

    ``moments`` has one row ``threshold_id, from_ms`` for each rule; null asks for the rule's first event. One cell per
    rule is ranked.
    """
    reached = F.col("from_ms").isNull() | (F.col("last_ms") >= F.col("from_ms"))
    holding = counts.join(moments, _KEY).filter(reached).groupBy(_KEY).agg(F.min("cell_ms").alias("cell_ms"))
    ranked = rank_cells(cells, counts.join(holding, [_KEY, "cell_ms"])).join(moments, _KEY)
    from_then = ranked.filter(F.col("from_ms").isNull() | (F.col("time_ms") >= F.col("from_ms")))
    first = from_then.groupBy(_KEY).agg(F.min(F.struct("rank", "time_ms")).alias("_first"))
    return first.select(_KEY, "_first.rank", "_first.time_ms")


def first_breach_from_cells(cells: DataFrame, counts: DataFrame, levels: DataFrame, bucket_ms: int) -> DataFrame:
    """As :func:`first_breach`, ranking only the events of :func:`deciding_cells`."""
    return first_breach(rank_cells(cells, deciding_cells(counts, levels, bucket_ms)), levels)


def ladder_from_cells(cells: DataFrame, counts: DataFrame, levels: DataFrame, bucket_ms: int) -> DataFrame:
    """The breach-start ladder of each rule's first episode, ranking only the events that decide it."""
    first = materialize(first_breach_from_cells(cells, counts, levels, bucket_ms), at_once=False)
    higher = levels.filter(F.col("level") > 0).select(_KEY, F.col("count").alias("_count_k"))
    wanted = first.join(higher, _KEY).select(_KEY, (F.col("start_rank") + F.col("_count_k") - 1).alias("rank"))
    return ladder_from_first(first, levels, rank_cells(cells, cells_of_ranks(counts, wanted)))


def _ends(ranked: DataFrame) -> DataFrame:
    return ranked.select(_KEY, F.col("rank").alias("_end_rank"), F.col("time_ms").alias("_end_ms"))


def level0_runs(ranked: DataFrame, levels: DataFrame) -> DataFrame:
    """Every start of a level-0 run: ``threshold_id, start_rank, start_ms, end_ms, count, duration_ms``.

    A run from rank ``i`` uses only events at or after ``i``, so the same rows hold for any
    later cut of a rule's history.
    """
    l0 = levels.filter(F.col("level") == 0).select(_KEY, "count", "duration_ms")
    starts = ranked.join(l0, _KEY).select(
        _KEY, F.col("rank").alias("start_rank"), F.col("time_ms").alias("start_ms"),
        (F.col("rank") + F.col("count") - 1).alias("_end_rank"), "count", "duration_ms",
    )
    return starts.join(_ends(ranked), [_KEY, "_end_rank"]).filter(
        F.col("_end_ms") - F.col("start_ms") <= F.col("duration_ms")
    ).select(_KEY, "start_rank", "start_ms", F.col("_end_ms").alias("end_ms"), "count", "duration_ms")


def earliest_run(runs: DataFrame) -> DataFrame:
    """Per rule, the run with the smallest start index (the smallest (start, end) pair)."""
    first = runs.groupBy(_KEY).agg(
        F.min(F.struct("start_ms", "end_ms", "start_rank", "count", "duration_ms")).alias("_f")
    )
    return first.select(_KEY, "_f.start_rank", "_f.start_ms", "_f.end_ms", "_f.count", "_f.duration_ms")


def first_breach(ranked: DataFrame, levels: DataFrame) -> DataFrame:
    """Earliest level-0 run per rule: ``threshold_id, start_rank, start_ms, end_ms, count, duration_ms``.

    ``levels`` are flat, validated ladders. Rules that never reach level 0 have no row.
    """
    return earliest_run(level0_runs(ranked, levels))


def level_ends(anchors: DataFrame, levels: DataFrame, ranked: DataFrame, rank_col: str, ms_col: str) -> DataFrame:
    """For each anchor row and level above 0, the time of the ``N_k``-th event from the anchor.

    Keeps only levels whose run fits in ``D_k``; adds ``level``, ``count``, ``_end_rank``, ``_end_ms``.
    """
    higher = levels.filter(F.col("level") > 0).select(_KEY, "level", F.col("count").alias("_count_k"),
                                                      F.col("duration_ms").alias("_dur_k"))
    targets = anchors.join(higher, _KEY).withColumn("_end_rank", F.col(rank_col) + F.col("_count_k") - 1)
    hits = targets.join(_ends(ranked), [_KEY, "_end_rank"]).filter(
        F.col("_end_ms") - F.col(ms_col) <= F.col("_dur_k")
    )
    return hits


def _mask_lower(rows: DataFrame, fire_col: str) -> DataFrame:
    """Drop a level when a higher level of the same rule fires strictly earlier."""
    higher = Window.partitionBy(_KEY).orderBy("level").rowsBetween(1, Window.unboundedFollowing)
    return rows.withColumn("_next_fire", F.min(fire_col).over(higher)).filter(
        F.col("_next_fire").isNull() | (F.col("_next_fire") >= F.col(fire_col))
    )


def breach_rows(df: DataFrame, *more: str) -> DataFrame:
    """The columns of a breach, and ``more`` behind them."""
    return df.select(
        F.lit(True).alias("breached"), _KEY, F.col("level").cast("int"),
        F.col("event_count").cast("int"), "start_ms", "end_ms",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"), "breach_start_ms", *more,
    )


def breach_ladder(ranked: DataFrame, levels: DataFrame) -> DataFrame:
    """All breaches of each rule's first episode (level 0 and the escalations that fire), measured from the breach start.

    Columns: ``breached, threshold_id, level, event_count, start_ms, end_ms, duration_ms,
    breach_start_ms``. ``ranked`` comes from :func:`rank_rule_events`.
    """
    return ladder_from_first(first_breach(ranked, levels), levels, ranked)


def ladder_from_first(first: DataFrame, levels: DataFrame, ranked: DataFrame) -> DataFrame:
    """The breach-start ladder of the episodes opened by the level-0 runs in ``first``."""
    level0 = first.select(
        _KEY, F.lit(0).alias("level"), F.col("count").alias("event_count"), "start_ms", "end_ms",
        F.col("start_ms").alias("breach_start_ms"), F.col("end_ms").alias("_fire"),
    )
    anchors = first.select(_KEY, "start_rank", "start_ms", F.col("end_ms").alias("_end0"))
    higher = level_ends(anchors, levels, ranked, "start_rank", "start_ms").select(
        _KEY, "level", F.col("_count_k").alias("event_count"), "start_ms", F.col("_end_ms").alias("end_ms"),
        F.col("start_ms").alias("breach_start_ms"), F.greatest("_end_ms", "_end0").alias("_fire"),
    )
    return breach_rows(_mask_lower(level0.unionByName(higher), "_fire"))


def buffer_ladder_from_cells(cells: DataFrame, counts: DataFrame, levels: DataFrame, bucket_ms: int, pane_ms: int) -> DataFrame:
    """The ladder as a job evaluates it that looks at its buffer after each tumbling pane.

    The panes' counts say which panes lie next to the opening one and which ranks it holds. Events are ranked only in the
    cells that can decide the first breach, that hold the oldest buffered event, or that hold a rank asked for.
    """
    panes = cell_counts(cells.withColumn("cell_ms", pane_start("time_ms", pane_ms)))
    in_turn = Window.partitionBy(_KEY).orderBy("cell_ms")
    panes = panes.select(
        _KEY, F.col("cell_ms").alias("_op"), F.lag("cell_ms").over(in_turn).alias("_prev"), F.lead("cell_ms").over(in_turn).alias("_next"),
        (F.col("before") + F.col("events") - 1).alias("_last_rank"),
    )
    first = first_breach_from_cells(cells, counts, levels, bucket_ms).withColumn("_op", pane_start("end_ms", pane_ms))
    # After an idle pane the buffer keeps events from (pane end - D0); the oldest is the head.
    kept_from = F.col("_prev") + F.lit(pane_ms) - F.col("duration_ms")
    first = saved_table(first.join(panes, [_KEY, "_op"]).withColumn("from_ms", kept_from), "first-breaches")
    heads = first_events_from(cells, counts, first.select(_KEY, "from_ms")).select(
        _KEY, F.col("rank").alias("_head_rank"), F.col("time_ms").alias("_head_ms")
    )
    state = saved_table(first.join(heads, _KEY), "opening-panes")
    higher = levels.filter(F.col("level") > 0).select(_KEY, F.col("count").alias("_count_k"))
    anchors = F.array("_head_rank", "start_rank")
    wanted = state.join(higher, _KEY).select(_KEY, F.explode(F.transform(anchors, lambda rank: rank + F.col("_count_k") - 1)).alias("rank"))
    ranked = saved_table(rank_cells(cells, cells_of_ranks(counts, wanted)), "ranked-ends")

    # Opening pane: levels measured from the head, with only the events the pane has seen.
    opening = level_ends(state, levels, ranked, "_head_rank", "_head_ms").filter(
        F.col("_end_rank") <= F.col("_last_rank")
    )
    opening_rows = opening.select(
        _KEY, "level", F.col("_count_k").alias("event_count"), F.col("_head_ms").alias("start_ms"),
        F.col("_end_ms").alias("end_ms"), F.col("start_ms").alias("breach_start_ms"), F.col("_op").alias("_fire"),
    )
    reached = opening.groupBy(_KEY).agg(F.max("level").alias("_m"))

    # Later panes: levels above the highest one reached, measured from the breach start.
    later_state = state.filter(F.col("_next").isNotNull()).join(reached, _KEY, "left").withColumn(
        "_m", F.coalesce("_m", F.lit(0))
    )
    later = level_ends(later_state, levels, ranked, "start_rank", "start_ms").filter(F.col("level") > F.col("_m"))
    later_rows = later.select(
        _KEY, "level", F.col("_count_k").alias("event_count"), "start_ms", F.col("_end_ms").alias("end_ms"),
        F.col("start_ms").alias("breach_start_ms"),
        F.greatest(F.col("_next"), pane_start("_end_ms", pane_ms)).alias("_fire"),
    )
    level0 = first.select(
        _KEY, F.lit(0).alias("level"), F.col("count").alias("event_count"), "start_ms", "end_ms",
        F.col("start_ms").alias("breach_start_ms"), F.col("_op").alias("_fire"),
    )
    return breach_rows(_mask_lower(level0.unionByName(opening_rows).unionByName(later_rows), "_fire"))


def level_progress(cells: DataFrame, counts: DataFrame, levels: DataFrame, breaches: DataFrame) -> DataFrame:
    """For every level that did not fire: how far the rule got (``breached = false`` rows).

    With the rule's events as the buffer (from the breach start once there is one) and ``n``
    of them: ``event_count = n``, ``end_ms`` is the last time, and ``start_ms`` is the anchor
    for higher levels or ``t[max(0, n - N_0 + 1)]`` for level 0. Levels above 0 of a rule that
    never reached level 0 are still gated and carry ``-1`` in every measure.

    Totals and last times come from the cells' counts. Events are ranked in one cell per rule: that of the breach start,
    or that of the event to report.
    """
    breaches = saved_table(breaches, "breaches")
    stats = counts.groupBy(_KEY).agg(F.sum("events").alias("_total"), F.max("last_ms").alias("_last_ms"))
    l0 = levels.filter(F.col("level") == 0).select(_KEY, F.col("count").alias("_n0"))
    # The breach start is the earliest event at its time, so its rank is the smallest there.
    start = first_events_from(cells, counts, breaches.filter(F.col("level") == 0).select(_KEY, F.col("start_ms").alias("from_ms")))
    start = start.select(_KEY, F.col("rank").alias("_start_rank"), F.col("time_ms").alias("start_ms"))
    base = stats.join(l0, _KEY).join(start, _KEY, "left").withColumn(
        "_n", F.when(F.col("_start_rank").isNull(), F.col("_total")).otherwise(F.col("_total") - F.col("_start_rank"))
    ).withColumn(
        "_probe_rank", F.when(F.col("_start_rank").isNull(), F.greatest(F.lit(0), F.col("_total") - F.col("_n0") + 1))
    )
    base = saved_table(base, "progress")
    wanted = base.filter(F.col("_probe_rank").isNotNull()).select(_KEY, F.col("_probe_rank").alias("rank"))
    probe = rank_cells(cells, cells_of_ranks(counts, wanted)).select(
        _KEY, F.col("rank").alias("_probe_rank"), F.col("time_ms").alias("_probe_ms")
    )
    base = base.join(probe, [_KEY, "_probe_rank"], "left")

    missing = levels.select(_KEY, "level").join(breaches.select(_KEY, "level"), [_KEY, "level"], "left_anti")
    rows = missing.join(base, _KEY)
    breached_rule = F.col("start_ms").isNotNull()
    gated = (~breached_rule) & (F.col("level") > 0)
    level_start = F.when(breached_rule, F.col("start_ms")).when(F.col("level") == 0, F.col("_probe_ms"))
    neg = F.lit(-1)
    return rows.select(
        F.lit(False).alias("breached"), _KEY, F.col("level").cast("int"),
        F.when(gated, neg).otherwise(F.col("_n")).cast("long").alias("event_count"),
        F.when(gated, neg.cast("long")).otherwise(level_start).alias("start_ms"),
        F.when(gated, neg.cast("long")).otherwise(F.col("_last_ms")).alias("end_ms"),
        F.when(gated, neg.cast("long")).otherwise(F.col("_last_ms") - level_start).alias("duration_ms"),
        F.when(breached_rule, F.col("start_ms")).otherwise(neg.cast("long")).alias("breach_start_ms"),
    )


def alert_records(breaches: DataFrame) -> DataFrame:
    """The alert of each breach: ``breached, threshold_id, level, event_count, start_ms, end_ms, duration_ms``."""
    return breaches.filter(F.col("breached")).select(*BREACH_COLUMNS[:-1])


def control_records(breaches: DataFrame) -> DataFrame:
    """The control change each breach emits: ``threshold_id, breach_start_ms, breach_level``."""
    return breaches.filter(F.col("breached")).select(
        _KEY, "breach_start_ms", F.col("level").alias("breach_level")
    )
