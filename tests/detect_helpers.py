"""Build small rule and event tables and run the batch detector on them."""

from __future__ import annotations

from surgewatch.operators import rules as rules_ops
from surgewatch.plans.alerting import detect_breaches


def rule_tables(spark, rules):
    """``rules`` = {rule_id: (eois, [(level, count, duration_ms)])} -> Rules."""
    mapping = [(rid, eoi) for rid, (eois, _) in rules.items() for eoi in eois]
    levels = [(rid, lv, n, d) for rid, (_, ladder) in rules.items() for lv, n, d in ladder]
    m = spark.createDataFrame(mapping, "threshold_id string, eoi_id string")
    lv = spark.createDataFrame(levels, "threshold_id string, level int, count int, duration_ms bigint")
    return rules_ops.assemble_rules(m, lv)


def run_detect(spark, rules, events, anchor="breach_start", pane_ms=3000, **kwargs):
    """``events`` = [(eoi_id, time_ms)]; returns {(rule, level, count, start, end)}."""
    ev = spark.createDataFrame(events, "eoi_id string, time_ms bigint")
    run = detect_breaches(ev, rule_tables(spark, rules), None, anchor=anchor, pane_ms=pane_ms,
                          delivery_cols=None, **kwargs)
    rows = run.alerts.collect()
    for r in rows:
        assert r.duration_ms == r.end_ms - r.start_ms
        assert r.breached is True
    return {(r.threshold_id, r.level, r.event_count, r.start_ms, r.end_ms) for r in rows}
