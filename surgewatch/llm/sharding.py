"""A reproducible shuffle of a corpus into shards whose row counts differ by at most one.

Rows are numbered by ascending id. A keyed Feistel network permutes the numbers: the number is split into
two digits, and each digit in turn is shifted by a hash of the other. The network covers slightly more
numbers than there are rows; a result beyond the last row is permuted again until it falls on one. The
permuted number modulo the shard count is the shard, and the quotient the slot in it. Both can be
computed for any row number without the table.

Defined cases: a null text has size 1 and the checksum of no bytes; null ids come last; rows with equal
ids are numbered by size and checksum; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgewatch.llm.ordering import with_ranges

SHARDS = 16
KEYS = (11, 23, 37, 53)
ROWS_PER_RANGE = 20_000
# The network covers fewer than sqrt(rows) numbers too many. Up to 4,096 rows a walk must end within 64 steps;
# beyond, each step leaves the rows with a chance below 1 in 64.
STEPS = 64


def permuted(number: Column, rows: int, keys: tuple[int, ...] = KEYS) -> Column:
    """The place of ``number`` in a permutation of 0 to ``rows - 1`` that ``keys`` fix."""
    low = isqrt(max(rows - 1, 0)) + 1
    high = -(-rows // low) or 1

    def mix(pair: Column, key: Column) -> Column:
        first = F.pmod(pair["first"] + F.pmod(F.xxhash64(key, pair["second"]), F.lit(high)), F.lit(high))
        second = F.pmod(pair["second"] + F.pmod(F.xxhash64(-key, first), F.lit(low)), F.lit(low))
        return F.struct(first.alias("first"), second.alias("second"))

    def step(value: Column) -> Column:
        pair = F.struct(F.floor(value / low).cast("long").alias("first"), (value % low).cast("long").alias("second"))
        return F.aggregate(F.array(*map(F.lit, keys)), pair, mix, lambda pair: pair["first"] * low + pair["second"])

    return F.aggregate(
        F.sequence(F.lit(2), F.lit(STEPS)),
        step(number.cast("long")),
        lambda value, _: F.when(value < rows, value).otherwise(step(value)),
        lambda value: F.when(value < rows, value).otherwise(F.raise_error(F.lit("a walk left the rows for good"))),
    )


def numbered_rows(rows: DataFrame, order: list[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``row_number`` from 0 in ascending order, without bringing all rows together."""
    ranged = with_ranges(rows, order[0], rows_per_range)
    ranges = ranged.groupBy("range_no").agg(F.count("*").alias("held"))
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("range_no", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("range_no").orderBy(*order)) - 1
    counted = ranged.withColumn("within", within).join(starts, "range_no")
    return counted.withColumn("row_number", F.col("start") + F.col("within")).drop("range_no", "start", "within")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``law`` is ``rows``: shards have equal row counts. Slots run from 0 without gaps. Another number of
    shards deals all rows anew, so ``grown_shard`` is null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    place = permuted(F.col("row_number"), docs.count())
    placed = numbered_rows(sized, ["doc_id", "size", "text_crc32"]).withColumn("place", place)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document."""
    return shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
