"""Persist ledger changes to parquet tables or to a JDBC database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from surgewatch.operators.ledger import LedgerChanges


def append_ledger_parquet(changes: LedgerChanges, control_path: str, level_path: str) -> None:
    """Append new episode rows, then their level rows (episodes first, as readers join on them)."""
    changes.episodes.write.mode("append").parquet(control_path)
    changes.levels.write.mode("append").parquet(level_path)


def append_ledger_jdbc(changes: LedgerChanges, url: str, properties: dict,
                       control_table: str = "threshold_control",
                       level_table: str = "threshold_control_level") -> None:
    """Append new ledger rows to JDBC tables; Spark opens one connection per task."""
    changes.episodes.write.jdbc(url, control_table, mode="append", properties=properties)
    changes.levels.write.jdbc(url, level_table, mode="append", properties=properties)


def ledger_tables_jdbc(spark, url: str, properties: dict,
                       control_table: str = "threshold_control",
                       level_table: str = "threshold_control_level") -> tuple[DataFrame, DataFrame]:
    """Read the ledger tables back from a JDBC database."""
    return (spark.read.jdbc(url, control_table, properties=properties),
            spark.read.jdbc(url, level_table, properties=properties))
