"""Detection in successive runs, each over one stretch of time, with what a rule still needs carried from run to run.

A run reads only the events of its own stretch. What earlier events can still decide lies in the folder that the run
before it wrote:

* ``events``: the events each rule keeps (:func:`surgewatch.operators.panes.retained_events`), never more than its
  ladder counts;
* ``breaches``: every breach so far, with the end of the run that found it in ``found_until_ms``.

The breaches after the last run equal those of one run over the whole history. A rule that has seen as many events since
its breach start as its largest level counts can't escalate further, so its new events are dropped before any shuffle.

Defined cases: an event without a time is ignored. An event that lands after the run of its stretch is in no run. Redelivered
events count once, as they have equal times and so fall in one stretch. When a rule is edited, its breaches so far
stay, and the new ladder sees the events kept under the old one. A stretch without events carries everything on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.operators import detect, enrich, panes
from surgewatch.operators import rules as rules_ops
from surgewatch.plans.alerting import DELIVERY_COLUMNS
from surgewatch.session import fresh_dir, saved_table

_KEY = "threshold_id"


def settled_rules(carried: DataFrame, breaches: DataFrame, levels: DataFrame) -> DataFrame:
    """Rules with an open episode that no further event can change."""
    most = levels.groupBy(_KEY).agg(F.max("count").alias("_most"))
    held = carried.join(breaches.filter("level = 0").select(_KEY), _KEY, "left_semi").groupBy(_KEY).agg(F.count("*").alias("_held"))
    return held.join(most, _KEY).filter("_held >= _most").select(_KEY)


def detect_stretch(
    events: DataFrame,
    rules: rules_ops.Rules,
    since_ms: int,
    until_ms: int,
    into: str,
    before: str | None = None,
    controls: DataFrame | None = None,
    pane_ms: int = detect.DEFAULT_PANE_MS,
    bucket_ms: int = detect.DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Detect over the events from ``since_ms`` to before ``until_ms``, and return the breaches found in this run.

    ``before`` is the folder of the run that ended at ``since_ms``; ``into`` is a new folder for this one. A run that
    failed is repeated with another ``into``. Both times must be multiples of ``pane_ms``.
    """
    if since_ms % pane_ms or until_ms % pane_ms or since_ms >= until_ms:
        raise ValueError("a run must cover whole panes")
    spark = events.sparkSession
    index = rules_ops.eoi_index(rules.mapping)
    if controls is not None:
        index = enrich.suppress_open_episodes(index, controls)
    levels = rules.levels.join(index.select(_KEY).distinct(), _KEY, "left_semi")
    watched = index
    if before:
        carried, known = spark.read.parquet(f"{before}/events"), spark.read.parquet(f"{before}/breaches")
        watched = index.join(settled_rules(carried, known, levels), _KEY, "left_anti")

    delivery = [name for name in DELIVERY_COLUMNS if name in events.columns]
    stretch = events.filter((F.col("time_ms") >= since_ms) & (F.col("time_ms") < until_ms)).select("eoi_id", "time_ms", *delivery)
    cells = detect.event_cells(enrich.map_events(stretch, watched), bucket_ms, delivery)
    if before:
        cells = cells.unionByName(detect.event_cells(carried, bucket_ms))
    cells = saved_table(cells, "stretch-cells")
    counts = saved_table(detect.cell_counts(cells), "stretch-counts")

    found = detect.ladder_from_cells(cells, counts, levels, bucket_ms).withColumn("found_until_ms", F.lit(until_ms).cast("long"))
    if before:
        found = known.unionByName(found.join(known, [_KEY, "level"], "left_anti"))
    found.write.parquet(f"{into}/breaches")
    breaches = spark.read.schema(found.schema).parquet(f"{into}/breaches")
    kept = panes.retained_events(cells, counts, levels, breaches, pane_ms)
    kept.select(_KEY, "time_ms").write.parquet(f"{into}/events")
    return breaches.filter(F.col("found_until_ms") == until_ms)


def detect_in_stretches(events: DataFrame, rules: rules_ops.Rules, length_ms: int, **options) -> DataFrame:
    """Replay a history in runs of ``length_ms``; all breaches, each with the end of the run that found it."""
    spark = events.sparkSession
    rules = rules._replace(mapping=saved_table(rules.mapping, "rule-mapping"), levels=saved_table(rules.levels, "rule-levels"))
    first, last = events.agg(F.min("time_ms"), F.max("time_ms")).first()
    first, last = first or 0, last or 0
    before = None
    for since in range(first - first % length_ms, last + 1, length_ms):
        into = fresh_dir(spark, "stretch")
        detect_stretch(events, rules, since, since + length_ms, into, before, **options)
        before = into
    return spark.read.parquet(f"{before}/breaches")
