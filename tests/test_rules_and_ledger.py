"""Rule documents, ledger controls, ledger writes and the wire formats of the outputs."""

import datetime
import json
import os

from surgewatch.operators import rules as rules_ops
from surgewatch.plans import jobs
from surgewatch.sources.tables import read_table


def document(item, *entries):
    """A published document of ``item`` entries, laid out over several lines."""
    return json.dumps({f"{item}s": [{item: entry} for entry in entries]}, indent=1)


def rule(name, eois, *steps):
    """A rule entry; ``steps`` are (level, count, duration)."""
    return {"id": name, "mapping": eois, "levels": [dict(zip(("level", "count", "duration"), step, strict=True)) for step in steps]}


def control(name, start, level):
    return {"id": name, "breachStart": start, "breachLevel": level}


def documents(spark):
    """Made up for the test: pumps is defined twice in one document, gates again a day later, lamps watches nothing."""
    monday = document(
        "threshold",
        rule("pumps", ["north-pump:dry"], (0, 40, 900)),
        rule("gates", ["gate-a:stuck", "gate-b:stuck", "gate-c:stuck"], (0, 7, 50)),
        rule("lamps", [], (0, 2, 10), (1, 3, 10)),
        rule("pumps", ["north-pump:dry", "south-pump:dry"], (1, 90, 1000), (0, 30, 800), (3, 500, 7000), (2, 200, 3000)),
    )
    tuesday = document("threshold", rule("gates", ["gate-b:stuck"], (0, 5, 60), (1, 6, 61)))
    held = document("thresholdcontrol", control("gates", 120, 0), control("gates", 345, 1), control("lamps", -1, -1), control("pumps", 77, 3))
    rows = [
        (11, "thresholds", datetime.datetime(2025, 3, 3, 8), monday),
        (12, "thresholds", datetime.datetime(2025, 3, 4, 8), tuesday),
        (13, "thresholdcontrols", datetime.datetime(2025, 3, 3, 9), held),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, kind string, published_at timestamp, body string")


PUMPS = [(0, 30, 800), (1, 90, 1000), (2, 200, 3000), (3, 500, 7000)]


def ladders(rules):
    return {row.threshold_id: [tuple(level) for level in row.levels] for row in rules.rules.collect()}


def test_last_definition_of_a_rule_wins(spark):
    nested = rules_ops.rules_from_documents(documents(spark))
    assert {row.threshold_id: len(row.mapping) for row in nested.collect()} == {"pumps": 2, "gates": 1, "lamps": 0}
    valid = rules_ops.flatten_rules(nested)
    assert ladders(valid) == {"pumps": PUMPS, "gates": [(0, 5, 60), (1, 6, 61)]}
    assert [tuple(row) for row in valid.rejected.collect()] == [("lamps", "no_mapping")]


def test_last_control_of_a_rule_wins(spark):
    found = rules_ops.controls_from_documents(documents(spark)).collect()
    assert {tuple(row) for row in found} == {("gates", 345, 1), ("lamps", -1, -1), ("pumps", 77, 3)}


def test_rules_without_mapping_and_levels_are_rejected(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    known, mapped, leveled = (
        {r.threshold_id for r in read_table(spark, root, name).select("threshold_id").collect()}
        for name in ("threshold", "threshold_mapping", "threshold_level")
    )
    bare = known - mapped - leveled
    reasons = {r.threshold_id: r.reason for r in jobs.rejected_rules(spark, root).collect()}
    assert bare and all(reasons.get(rule) == "no_mapping" for rule in bare)


def ledger_of(spark, *held):
    """Both ledger tables from ``(episode, rule, start, status, levels reached)``."""
    now = datetime.datetime(2025, 3, 9)
    episodes = [(*episode, now) for *episode, _ in held]
    levels = [(number, level, now) for number, *_, reached in held for level in reached]
    return (
        spark.createDataFrame(episodes, "control_id bigint, threshold_id string, breach_start_ms bigint, status string, created_at timestamp"),
        spark.createDataFrame(levels, "control_id bigint, breach_level int, created_at timestamp"),
    )


def test_open_controls_are_the_newest_open_episodes(spark):
    tables = ledger_of(
        spark,
        (20, "gates", 50, " InPrgrs", [0, 1, 2]),
        (21, "gates", 90, "inprgrs", [0]),
        (22, "gates", 95, "closed", [0, 1]),
        (23, "lamps", 10, "inprgrs", []),  # has reached no level
        (24, "pumps", 60, "CLOSED", [0]),
    )
    assert [tuple(row) for row in rules_ops.open_controls(*tables).collect()] == [("gates", 90, 0)]
    history = sorted(tuple(row) for row in rules_ops.control_history(*tables).collect())
    assert history == [(20, "gates", 50, 0), (20, "gates", 50, 1), (20, "gates", 50, 2), (21, "gates", 90, 0)]
