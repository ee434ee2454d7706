"""The batch alerting job: events and rule tables in, breaches and control changes out.

Steps: validate and assemble rules -> EOI index -> map events to rules (broadcast when the
index is small) -> drop rules with an open episode -> count each rule's events by time bucket
-> rank those that can decide -> first breach -> escalations -> ladder -> alerts and
controls. Every step is a DataFrame operation, so filters and column pruning reach the parquet scans and the only wide operations are
keyed by rule and time bucket or by (rule, rank).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from surgewatch.operators import detect, enrich, rules as rules_ops
from surgewatch.operators.watermarks import drop_late as drop_late_events
from surgewatch.session import materialize as _materialize
from surgewatch.sources.tables import read_table

DELIVERY_COLUMNS = ("shard_id", "arrival_seq")


class AlertTables(NamedTuple):
    events: DataFrame
    mapping: DataFrame
    levels: DataFrame
    control: DataFrame
    control_level: DataFrame


class AlertRun(NamedTuple):
    breaches: DataFrame   # breach rows with breach_start_ms
    alerts: DataFrame     # the alert stream (P3 shape)
    controls: DataFrame   # control changes, one per breach
    rules: rules_ops.Rules
    cells: DataFrame      # each rule's events, by time bucket
    counts: DataFrame     # events per bucket
    ranked: DataFrame     # computed only when read


def load_alert_tables(spark: SparkSession, root: str) -> AlertTables:
    """The five tables the job reads, from ``<root>/<name>.parquet``."""
    return AlertTables(
        events=read_table(spark, root, "eoi_events"),
        mapping=read_table(spark, root, "threshold_mapping"),
        levels=read_table(spark, root, "threshold_level"),
        control=read_table(spark, root, "threshold_control"),
        control_level=read_table(spark, root, "threshold_control_level"),
    )


def detect_breaches(
    events: DataFrame,
    rules: rules_ops.Rules,
    controls: DataFrame | None = None,
    anchor: str = "breach_start",
    pane_ms: int = detect.DEFAULT_PANE_MS,
    bucket_ms: int = detect.DEFAULT_BUCKET_MS,
    delivery_cols: tuple[str, ...] | None = DELIVERY_COLUMNS,
    drop_late: bool = False,
    materialize: str | None = "persist",
) -> AlertRun:
    """Run detection over ``events`` (``eoi_id, time_ms`` and, optionally, delivery columns).

    ``controls`` are the rules' current controls (e.g. from :func:`rules.open_controls`);
    rules with an open episode are skipped, as the live job stays silent for them.
    ``delivery_cols`` names the columns that identify a delivery, so redeliveries count
    once; pass ``None`` for inputs without them. ``drop_late`` removes the arrivals the live
    job would drop as late (it needs ``shard_id`` and ``arrival_seq``).

    ``materialize`` says how the rule-sized tables and the ranked events, each read by
    several joins, are computed once (see :func:`surgewatch.session.materialize`).
    """
    if anchor not in ("breach_start", "buffer"):
        raise ValueError(f"unknown anchor {anchor!r}; use 'breach_start' or 'buffer'")
    index = rules_ops.eoi_index(rules.mapping)
    if controls is not None:
        index = enrich.suppress_open_episodes(index, controls)
    index = _materialize(index, materialize)
    levels = _materialize(rules.levels.join(index.select("threshold_id").distinct(), "threshold_id", "left_semi"),
                          materialize)
    present = [c for c in (delivery_cols or ()) if c in events.columns]
    source = events
    if drop_late:
        source = drop_late_events(events, pane_ms)
    mapped = enrich.map_events(source.select("eoi_id", "time_ms", *present), index)
    cells = _materialize(detect.event_cells(mapped, bucket_ms, present), materialize, at_once=False)
    counts = _materialize(detect.cell_counts(cells), materialize, at_once=False)
    ranked = _materialize(detect.rank_cells(cells, counts), materialize, at_once=False)
    if anchor == "breach_start":
        breaches = detect.ladder_from_cells(cells, counts, levels, bucket_ms)
    else:
        breaches = detect.buffer_ladder_from_cells(cells, counts, levels, bucket_ms, pane_ms)
    return AlertRun(breaches, detect.alert_records(breaches), detect.control_records(breaches), rules, cells, counts, ranked)


def run_from_tables(tables: AlertTables, anchor: str = "breach_start", suppress: bool = True, **kwargs) -> AlertRun:
    """Assemble rules and controls from the relational tables, then detect."""
    rules = rules_ops.assemble_rules(tables.mapping, tables.levels)
    controls = rules_ops.open_controls(tables.control, tables.control_level) if suppress else None
    return detect_breaches(tables.events, rules, controls, anchor=anchor, **kwargs)
