"""Stored intermediate tables, and group minima for groups of any size without bringing a group's rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.session import fresh_dir

PARTS = 64


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as a table below the shared checkpoint folder and read again.

    It survives lost executors. Later steps read only the columns they need, and Spark knows the table's size when it
    chooses between joins.
    """
    path = fresh_dir(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_group_minimum(rows: DataFrame, keys: list[str], value: str, name: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``, the smallest ``value`` among the rows with equal ``keys``.

    A group's rows stay dealt over ``parts`` parts by a hash of the value. Only one row per part meets the
    group's minimum, which then goes back to the parts. ``rows`` is read twice and should be stored.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(value), F.lit(parts)))
    by_part = dealt.groupBy(*keys, "_part").agg(F.min(value).alias(name))
    whole = by_part.groupBy(*keys).agg(F.min(name).alias(name))
    return dealt.join(by_part.drop(name).join(whole, keys), [*keys, "_part"]).drop("_part")
