"""Event-time watermarks per source shard, and the late events they imply.

The live job releases punctuated watermarks: the first is ``t0 - P`` where ``t0`` is the
shard's first arrival, and each later one is ``P`` higher, released when the largest time
seen is ``P`` past the previous watermark, at most one per arrival. Every arrival advances
time, whether a rule watches it or not. For arrival ``i`` (from 1) with running maximum
``M_i`` let ``c_i = floor((M_i - t0) / P) + 1``; the watermark after it is

    W_i = t0 + (i + min_{j <= i}(c_j - j) - 2) * P

An arrival is late, and dropped by the live job, when the last millisecond of its pane is at
or below the watermark released before it, ``W_(i-1)``.

Both running quantities (``M_i`` and the running minimum) are prefix scans over a shard's
arrival order. A window over the whole shard would put every row of a shard into one task,
so the scan runs in two levels: arrivals are cut into chunks of at most ``chunk_size``
consecutive sequence numbers, each chunk is scanned in its own task, and a small table of
per-chunk carries (row offset, maximum time before the chunk, minimum of ``c_j - j`` before
the chunk) stitches the chunks together. Task size stays bounded however hot a shard is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.time import pane_end

DEFAULT_PANE_MS = 600_000
DEFAULT_CHUNK = 1 << 20

_BEFORE = (Window.unboundedPreceding, -1)
_UPTO = (Window.unboundedPreceding, Window.currentRow)


def _whole_panes(span, P):
    """floor(span / P) in exact integer arithmetic (span >= 0)."""
    return ((span - F.pmod(span, P)) / P).cast("long")


def arrival_watermarks(
    events: DataFrame,
    pane_ms: int = DEFAULT_PANE_MS,
    shard_col: str = "shard_id",
    seq_col: str = "arrival_seq",
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Every arrival with its index and the watermarks just before and after it.

    Returns the input columns plus ``arrival_index`` (from 1 within the shard),
    ``watermark_ms`` (``W_i``) and ``prev_watermark_ms`` (``W_(i-1)``, NULL for the first
    arrival). Rows with a NULL ``time_ms`` are not arrivals and are left out. Rows with equal
    sequence numbers are redeliveries and count as consecutive arrivals.
    """
    P = F.lit(pane_ms)
    arrivals = events.filter(F.col("time_ms").isNotNull()).withColumn(
        "_chunk", F.floor(F.col(seq_col) / F.lit(chunk_size))
    )
    keys = [shard_col, "_chunk"]

    # Level 1: per-chunk summaries and their carries along the shard.
    chunk_stats = arrivals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("time_ms").alias("_max_t"),
        F.min_by("time_ms", F.col(seq_col)).alias("_first_t"),
    )
    along = Window.partitionBy(shard_col).orderBy("_chunk")
    carries = chunk_stats.select(
        *keys,
        F.coalesce(F.sum("_n").over(along.rowsBetween(*_BEFORE)), F.lit(0)).alias("_offset"),
        F.max("_max_t").over(along.rowsBetween(*_BEFORE)).alias("_max_before"),
        F.first("_first_t").over(along.rowsBetween(*_UPTO)).alias("_t0"),
    )

    # Level 2: scan inside each chunk, continuing from the carries.
    inside = Window.partitionBy(*keys).orderBy(seq_col)
    scanned = (
        arrivals.join(carries, keys)
        .withColumn("arrival_index", F.col("_offset") + F.row_number().over(inside))
        .withColumn(
            "_m",
            F.greatest(F.col("_max_before"), F.max("time_ms").over(inside.rowsBetween(*_UPTO))),
        )
        .withColumn("_d", _whole_panes(F.col("_m") - F.col("_t0"), P) + 1 - F.col("arrival_index"))
        .withColumn("_dmin_upto", F.min("_d").over(inside.rowsBetween(*_UPTO)))
        .withColumn("_dmin_before", F.min("_d").over(inside.rowsBetween(*_BEFORE)))
    )

    # The running minimum of c_j - j also needs a carry from earlier chunks.
    chunk_dmin = scanned.groupBy(*keys).agg(F.min("_d").alias("_chunk_dmin"))
    dmin_carry = chunk_dmin.select(
        *keys, F.min("_chunk_dmin").over(along.rowsBetween(*_BEFORE)).alias("_dmin_carry")
    )
    i = F.col("arrival_index")
    t0 = F.col("_t0")
    upto = F.least(F.col("_dmin_carry"), F.col("_dmin_upto"))
    before = F.least(F.col("_dmin_carry"), F.col("_dmin_before"))
    return (
        scanned.join(dmin_carry, keys)
        .withColumn("watermark_ms", t0 + (i + upto - 2) * P)
        .withColumn("prev_watermark_ms", F.when(i > 1, t0 + (i - 1 + before - 2) * P))
        .drop("_chunk", "_n", "_offset", "_max_before", "_t0", "_m", "_d", "_dmin_upto",
              "_dmin_before", "_dmin_carry")
    )


def shard_watermarks(events: DataFrame, pane_ms: int = DEFAULT_PANE_MS, chunk_size: int = DEFAULT_CHUNK,
                     shard_col: str = "shard_id", seq_col: str = "arrival_seq") -> DataFrame:
    """One row per shard and distinct watermark: the value and the first arrival after which it holds."""
    marks = arrival_watermarks(events, pane_ms, shard_col, seq_col, chunk_size)
    return marks.groupBy(shard_col, "watermark_ms").agg(F.min(seq_col).alias("first_arrival_seq"))


def late_events(events: DataFrame, pane_ms: int = DEFAULT_PANE_MS, chunk_size: int = DEFAULT_CHUNK,
                shard_col: str = "shard_id", seq_col: str = "arrival_seq") -> DataFrame:
    """The side output of late rows: arrivals whose pane had closed when they arrived."""
    marks = arrival_watermarks(events, pane_ms, shard_col, seq_col, chunk_size)
    end = pane_end("time_ms", pane_ms)
    return (
        marks.withColumn("pane_end_ms", end)
        .filter(F.col("pane_end_ms") - 1 <= F.col("prev_watermark_ms"))
        .select("eoi_id", "time_ms", shard_col, seq_col, "pane_end_ms",
                F.col("prev_watermark_ms").alias("watermark_ms"))
    )


def drop_late(events: DataFrame, pane_ms: int = DEFAULT_PANE_MS, chunk_size: int = DEFAULT_CHUNK,
              shard_col: str = "shard_id", seq_col: str = "arrival_seq") -> DataFrame:
    """The events the live job keeps: every arrival that is not late."""
    marks = arrival_watermarks(events, pane_ms, shard_col, seq_col, chunk_size)
    end = pane_end("time_ms", pane_ms)
    keep = F.col("prev_watermark_ms").isNull() | (end - 1 > F.col("prev_watermark_ms"))
    return marks.filter(keep).drop("arrival_index", "watermark_ms", "prev_watermark_ms")


# Reference statement of the watermark rule for DuckDB over the ``eoi_events`` table
# (10-minute panes), used to check the distributed scan.
_ARRIVAL_WATERMARKS_SQL = """
WITH a AS (
  SELECT eoi_id, shard_id, arrival_seq, time_ms,
         row_number() OVER w AS i,
         max(time_ms) OVER w AS m,
         first_value(time_ms) OVER w AS t0
  FROM eoi_events
  WHERE time_ms IS NOT NULL
  WINDOW w AS (PARTITION BY shard_id ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), b AS (
  SELECT *, (m - t0) // 600000 + 1 - i AS d FROM a
), c AS (
  SELECT *,
         t0 + (i + min(d) OVER (PARTITION BY shard_id ORDER BY i
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2) * 600000 AS w
  FROM b
), arrivals AS (
  SELECT *, lag(w) OVER (PARTITION BY shard_id ORDER BY i) AS w_prev FROM c
)
"""

SHARD_WATERMARKS_SQL = _ARRIVAL_WATERMARKS_SQL + """
SELECT shard_id, CAST(w AS BIGINT) AS watermark_ms, min(arrival_seq) AS first_arrival_seq
FROM arrivals
GROUP BY shard_id, w
"""

LATE_EVENTS_SQL = _ARRIVAL_WATERMARKS_SQL + """
SELECT eoi_id, time_ms, shard_id, arrival_seq,
       CAST(time_ms - (time_ms % 600000) + 600000 AS BIGINT) AS pane_end_ms,
       CAST(w_prev AS BIGINT) AS watermark_ms
FROM arrivals
WHERE w_prev IS NOT NULL AND time_ms - (time_ms % 600000) + 600000 - 1 <= w_prev
"""
