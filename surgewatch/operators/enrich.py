"""Attach rules and controls to events, and keep only what detection needs.

The EOI index and the control table are rule-catalogue sized. Spark's planner broadcasts
them when their estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a shuffle join above it, so the size check travels with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.schemas import CONTROL_NOT_PRESENT, UNDEFINED_RULE


def enrich_with_rule(events: DataFrame, index: DataFrame) -> DataFrame:
    """Left-join each event to the rule watching its EOI; unwatched events get ``"undefined"``."""
    return events.join(index, "eoi_id", "left").withColumn(
        "threshold_id", F.coalesce(F.col("threshold_id"), F.lit(UNDEFINED_RULE))
    )


def drop_unmapped(enriched: DataFrame) -> DataFrame:
    """Ignore events no rule watches; do it before any shuffle by rule."""
    return enriched.filter(F.col("threshold_id") != UNDEFINED_RULE)


def map_events(events: DataFrame, index: DataFrame) -> DataFrame:
    """Enrich and drop unmapped in one inner join (what detection uses)."""
    return events.join(index, "eoi_id")


def enrich_with_control(enriched: DataFrame, controls: DataFrame) -> DataFrame:
    """Left-join the rule's current control; a rule without one gets ``(-1, -1)``."""
    _, no_start, no_level = CONTROL_NOT_PRESENT
    return (
        enriched.join(controls.select("threshold_id", "breach_start_ms", "breach_level"), "threshold_id", "left")
        .withColumn("breach_start_ms", F.coalesce(F.col("breach_start_ms"), F.lit(no_start).cast("long")))
        .withColumn("breach_level", F.coalesce(F.col("breach_level"), F.lit(no_level).cast("int")))
    )


def breached_controls(controls: DataFrame) -> DataFrame:
    """Controls of rules whose episode is open (``breach_level > -1``)."""
    return controls.filter(F.col("breach_level") > -1)


def suppress_open_episodes(df: DataFrame, controls: DataFrame) -> DataFrame:
    """Drop rows of rules that already have an open episode; it is not resumed or re-alerted."""
    return df.join(breached_controls(controls).select("threshold_id"), "threshold_id", "left_anti")
