"""Noisiest event sources per day, from a mergeable frequent-items sketch.

``approx_top_k`` keeps a bounded frequent-items sketch per day in each task, ships only the
sketches through the shuffle and merges them, so the cost does not depend on how many
distinct EOIs a day has or on one EOI holding a large share of the rows. With
``max_items_tracked`` items the sketch's a-priori error is about ``3.5 / (4/3 *
max_items_tracked)`` of the day's rows (under 0.03% at the default of 10,000), well inside
the 0.1% this report is meant to deliver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.time import utc_date_of_ms


def top_talkers(events: DataFrame, k: int = 20, max_items_tracked: int = 10_000) -> DataFrame:
    """Per UTC day of ``time_ms``: up to ``k`` rows (day, rank, eoi_id, est_count), rank 1 = noisiest.

    Every row with a time counts, repeats included and whether a rule watches it or not.
    Ties in the estimate are ranked by ``eoi_id`` so the report is deterministic.
    """
    daily = (
        events.filter(F.col("time_ms").isNotNull())
        .select(utc_date_of_ms("time_ms").alias("day"), "eoi_id")
        .groupBy("day")
        .agg(F.expr(f"approx_top_k(eoi_id, {int(k)}, {int(max_items_tracked)})").alias("_top"))
    )
    items = daily.select("day", F.explode("_top").alias("_t")).select(
        "day", F.col("_t.item").alias("eoi_id"), F.col("_t.count").cast("double").alias("est_count")
    )
    # At most k rows per day reach this window, so it is cheap whatever the input size.
    order = Window.partitionBy("day").orderBy(F.col("est_count").desc(), F.col("eoi_id"))
    return items.select("day", F.row_number().over(order).cast("int").alias("rank"), "eoi_id", "est_count")
