"""Cutting a table into ranges of an ordered column, so that order-dependent work stays distributed."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 10_000


def with_ranges(rows: DataFrame, column: str, rows_per_range: int, name: str = "range_no") -> DataFrame:
    """Add ``name``, the number of the range of ``column`` that a row falls in, from 0.

    Ranges ascend with the column and hold about ``rows_per_range`` rows; equal values share one. Null comes
    last, in a range of its own.
    """
    ranges = min(MAX_RANGES, -(-rows.count() // rows_per_range))
    shares = [number / ranges for number in range(1, ranges)]
    cuts = sorted(set(rows.approxQuantile(column, shares, 1 / (8 * ranges)))) if shares else []
    last = F.when(F.col(column).isNull(), len(cuts) + 1)
    if not cuts:
        return rows.withColumn(name, F.coalesce(last, F.lit(0)))
    splits = [float("-inf"), *cuts, float("inf")]
    found = Bucketizer(splits=splits, inputCol=column, outputCol=name, handleInvalid="keep").transform(rows)
    return found.withColumn(name, F.coalesce(last, F.col(name).cast("int")))
