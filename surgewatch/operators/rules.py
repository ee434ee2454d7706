"""Rules and controls: assemble, validate, index by EOI, and read the episode ledger.

A rule watches a set of EOIs and has a ladder of levels ``(level, count, duration_ms)``. A
valid ladder numbers its levels ``0..n-1`` with ``count >= 1`` and ``duration_ms >= 0``;
anything else is rejected with a reason instead of being guessed at. A rule with no
watched EOI can never fire and is rejected as well.

The ledger holds one row per breach episode (``threshold_control``) and one per level an
episode reached (``threshold_control_level``). A rule's current control is the highest
level of its newest in-progress episode.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.schemas import CONTROLS_DOCUMENT, RULES_DOCUMENT

IN_PROGRESS = "inprgrs"


class Rules(NamedTuple):
    rules: DataFrame     # threshold_id, mapping array<string>, levels array<struct<level,count,duration_ms>>
    levels: DataFrame    # threshold_id, level, count, duration_ms   (valid rules only)
    mapping: DataFrame   # threshold_id, eoi_id                      (valid rules only)
    rejected: DataFrame  # threshold_id, reason


def _ladder_check(levels: DataFrame) -> DataFrame:
    """Per rule: NULL when its ladder is valid, else the first problem found.

    Levels are unique per rule here, so ``min = 0`` and ``max = n - 1`` mean exactly ``0..n-1``.
    """
    stats = levels.groupBy("threshold_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("level").alias("_min"),
        F.max("level").alias("_max"),
        F.min("count").alias("_min_count"),
        F.min("duration_ms").alias("_min_duration"),
    )
    problem = (
        F.when((F.col("_min") != 0) | (F.col("_max") != F.col("_n") - 1), F.lit("level_gap"))
        .when(F.col("_min_count") < 1, F.lit("bad_count"))
        .when(F.col("_min_duration") < 0, F.lit("bad_duration"))
    )
    return stats.select("threshold_id", problem.alias("reason"))


def assemble_rules(mapping: DataFrame, levels: DataFrame, catalogue: DataFrame | None = None) -> Rules:
    """Nest flat mapping and level rows into validated rules, levels ascending.

    ``mapping`` has ``threshold_id, eoi_id``; ``levels`` has ``threshold_id, level, count,
    duration_ms``. Both are small rule-catalogue tables; every step is a grouped aggregate.
    ``catalogue`` has the ``threshold_id`` of every rule; without it, rules that have neither
    mapping nor levels are unknown here and cannot be reported as rejected.
    """
    mapping = mapping.select("threshold_id", "eoi_id").dropDuplicates()
    levels = levels.select(
        "threshold_id", F.col("level").cast("int"), F.col("count").cast("int"),
        F.col("duration_ms").cast("long"),
    ).dropDuplicates(["threshold_id", "level"])

    has_mapping = mapping.select("threshold_id").distinct().withColumn("_mapped", F.lit(True))
    ladder = _ladder_check(levels).withColumn("_leveled", F.lit(True))
    ids = has_mapping.join(ladder, "threshold_id", "full_outer")
    if catalogue is not None:
        ids = ids.join(catalogue.select("threshold_id").distinct(), "threshold_id", "full_outer")
    verdict = ids.select(
        "threshold_id",
        F.when(F.col("_mapped").isNull(), F.lit("no_mapping"))
        .when(F.col("_leveled").isNull(), F.lit("no_levels"))
        .otherwise(F.col("reason"))
        .alias("reason"),
    )
    rejected = verdict.filter(F.col("reason").isNotNull())
    valid_ids = verdict.filter(F.col("reason").isNull()).select("threshold_id")

    valid_levels = levels.join(valid_ids, "threshold_id", "left_semi")
    valid_mapping = mapping.join(valid_ids, "threshold_id", "left_semi")
    nested_levels = valid_levels.groupBy("threshold_id").agg(
        F.sort_array(F.collect_list(F.struct("level", "count", "duration_ms"))).alias("levels")
    )
    nested_mapping = valid_mapping.groupBy("threshold_id").agg(
        F.sort_array(F.collect_list("eoi_id")).alias("mapping")
    )
    rules = nested_mapping.join(nested_levels, "threshold_id").select("threshold_id", "mapping", "levels")
    return Rules(rules, valid_levels, valid_mapping, rejected)


def flatten_rules(rules: DataFrame) -> Rules:
    """Validate nested rules (as read from documents) and return all four views of them."""
    mapping = rules.select("threshold_id", F.explode("mapping").alias("eoi_id"))
    levels = rules.select("threshold_id", F.explode("levels").alias("_l")).select(
        "threshold_id", "_l.level", "_l.count", "_l.duration_ms"
    )
    return assemble_rules(mapping, levels)


def eoi_index(mapping: DataFrame) -> DataFrame:
    """EOI -> rule, exactly one rule per EOI; where two rules watch an EOI the greatest id wins.

    Matching is on the exact EOI text: case and white space are significant.
    """
    return mapping.groupBy("eoi_id").agg(F.max("threshold_id").alias("threshold_id"))


def _normalized_status(col: str = "status"):
    return F.lower(F.trim(F.col(col)))


def open_controls(control: DataFrame, control_level: DataFrame) -> DataFrame:
    """Current control per rule: highest level of its newest in-progress episode.

    Statuses are compared after trimming and lower-casing. An episode without level rows
    has reached no level and is not a control; level rows naming no episode are ignored.
    """
    highest = control_level.groupBy("control_id").agg(F.max("breach_level").alias("breach_level"))
    episodes = control.filter(_normalized_status() == IN_PROGRESS).select(
        "control_id", "threshold_id", "breach_start_ms"
    )
    joined = episodes.join(highest, "control_id")
    newest = joined.groupBy("threshold_id").agg(
        F.max_by(F.struct("breach_start_ms", "breach_level"), F.col("control_id")).alias("_c")
    )
    return newest.select(
        "threshold_id", "_c.breach_start_ms", F.col("_c.breach_level").cast("int").alias("breach_level")
    )


def control_history(control: DataFrame, control_level: DataFrame) -> DataFrame:
    """Every level reached by in-progress episodes: control_id, threshold_id, breach_start_ms, breach_level."""
    episodes = control.filter(_normalized_status() == IN_PROGRESS).select(
        "control_id", "threshold_id", "breach_start_ms"
    )
    return control_level.select("control_id", "breach_level").join(episodes, "control_id").select(
        "control_id", "threshold_id", "breach_start_ms", F.col("breach_level").cast("int").alias("breach_level")
    )


def _latest_per_id(items: DataFrame, payload: str) -> DataFrame:
    """Keep, per id, the entry from the newest document and, within it, the last position."""
    order = F.struct("published_at", "doc_id", "pos")
    return items.groupBy("id").agg(F.max_by(F.col(payload), order).alias(payload))


def rules_from_documents(documents: DataFrame) -> DataFrame:
    """Nested rules from published ``thresholds`` documents; the last definition of an id wins."""
    docs = documents.filter(F.col("kind") == "thresholds").select(
        "doc_id", "published_at", F.from_json("body", RULES_DOCUMENT).alias("_doc")
    )
    items = docs.select("doc_id", "published_at", F.posexplode("_doc.thresholds").alias("pos", "_t")).select(
        "doc_id", "published_at", "pos", F.col("_t.threshold.id").alias("id"), F.col("_t.threshold").alias("rule")
    ).filter(F.col("id").isNotNull())
    latest = _latest_per_id(items, "rule")
    return latest.select(
        F.col("id").alias("threshold_id"),
        F.coalesce(F.col("rule.mapping"), F.array().cast("array<string>")).alias("mapping"),
        F.transform(
            F.coalesce(F.col("rule.levels"), F.array().cast("array<struct<level:int,count:int,duration:bigint>>")),
            lambda lv: F.struct(lv["level"].alias("level"), lv["count"].alias("count"),
                                lv["duration"].alias("duration_ms")),
        ).alias("levels"),
    )


def controls_from_documents(documents: DataFrame) -> DataFrame:
    """Controls from published ``thresholdcontrols`` documents; the last entry of an id wins.

    ``breach_level = -1`` (with ``breach_start_ms = -1``) means the rule is not breached.
    """
    docs = documents.filter(F.col("kind") == "thresholdcontrols").select(
        "doc_id", "published_at", F.from_json("body", CONTROLS_DOCUMENT).alias("_doc")
    )
    items = docs.select(
        "doc_id", "published_at", F.posexplode("_doc.thresholdcontrols").alias("pos", "_c")
    ).select(
        "doc_id", "published_at", "pos", F.col("_c.thresholdcontrol.id").alias("id"),
        F.col("_c.thresholdcontrol").alias("control"),
    ).filter(F.col("id").isNotNull())
    latest = _latest_per_id(items, "control")
    return latest.select(
        F.col("id").alias("threshold_id"),
        F.col("control.breachStart").alias("breach_start_ms"),
        F.col("control.breachLevel").alias("breach_level"),
    )
