"""For each row, the latest mark at or before its time, without bringing a key's rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_MS = 3_600_000


def latest_mark(rows: DataFrame, marks: DataFrame, key: str, cell_ms: int = CELL_MS) -> DataFrame:
    """Add ``mark`` to ``rows``: of the ``marks`` with the row's key, that with the greatest ``time_ms`` up to the row's.

    ``rows`` has ``key`` and ``time_ms``; ``marks`` has them and ``mark``, which is never null. Rows without such a mark
    get null. Rows and marks meet in cells of one key and ``cell_ms``; a cell's last mark is carried over to later cells,
    of which a key has few.
    """
    cell = F.floor(F.col("time_ms") / cell_ms).alias("cell")
    others = [F.col(f"`{name}`") for name in rows.columns if name not in (key, "time_ms")]
    given = F.struct(F.lit(True).alias("_asked"), *others).alias("given")  # key and time are sent once
    asked = rows.select(key, "time_ms", cell, given, F.lit(None).cast(marks.schema["mark"].dataType).alias("mark"))
    known = marks.select(key, "time_ms", cell, F.lit(None).cast(asked.schema["given"].dataType).alias("given"), "mark")
    inside = Window.partitionBy(key, "cell").orderBy("time_ms", F.col("given").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = known.unionByName(asked).withColumn("here", F.last("mark", ignorenulls=True).over(inside))

    cells = asked.select(key, "cell", "time_ms", "mark").union(known.select(key, "cell", "time_ms", "mark"))
    last = F.max_by("mark", F.when(F.col("mark").isNotNull(), F.col("time_ms")))
    earlier = Window.partitionBy(key).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    carried = cells.groupBy(key, "cell").agg(last.alias("last")).select(key, "cell", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = both.where("given is not null").join(carried, [key, "cell"])
    columns = [name if name in (key, "time_ms") else f"given.`{name}`" for name in rows.columns]
    return found.select(*columns, F.coalesce("here", "carried").alias("mark"))
