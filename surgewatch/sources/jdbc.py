"""Rule store and ledger in a relational database, read through Spark's JDBC source.

Only the tables are read; assembly, validation and the current-control aggregate run in
Spark (:mod:`surgewatch.operators.rules`), with filters pushed to the database where the
JDBC source can. Each table is read in one task; they are as large as the rule catalogue.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class RuleStore(NamedTuple):
    mapping: DataFrame
    levels: DataFrame
    control: DataFrame
    control_level: DataFrame


def read_rule_store(spark: SparkSession, url: str, properties: dict,
                    tables: dict | None = None) -> RuleStore:
    """Read the four rule and ledger tables; ``tables`` maps logical names to table names."""
    names = {
        "mapping": "threshold_mapping",
        "levels": "threshold_level",
        "control": "threshold_control",
        "control_level": "threshold_control_level",
        **(tables or {}),
    }
    return RuleStore(**{k: spark.read.jdbc(url, v, properties=properties) for k, v in names.items()})
