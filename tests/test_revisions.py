"""Rule revisions over an event history, held against plain loops over all events."""

import datetime
import random
import re

import brute

from surgewatch.operators import revisions
from surgewatch.operators.as_of import latest_mark

LEVELS = "array<struct<level: int, count: int, duration_ms: bigint>>"


def built(spark):
    """Made-up revisions: edits, equal publication times, shared EOIs, broken ladders, nulls and near misses."""
    rng = random.Random(3)
    eois = ["a", "A", " a", "b", "B ", "straße", "STRASSE", "c", "d", " "]
    events, now = [], 0
    for _ in range(700):
        now += rng.choice([0, 0, 40, 300, 900, 9_000])
        events.append((rng.choice(eois), now))
    rows = []
    for number in range(60):
        ladder = [(level, rng.randint(1, 5) + 3 * level, rng.choice([0, 500, 2_000, 20_000])) for level in range(rng.randint(1, 3))]
        ladder = rng.choice([ladder] * 5 + [[(1, 2, 5)], [(0, 0, 5)], [], [(0, None, 5)], [None, *ladder]])
        mapping = rng.choices(["a", "b", "straße", "c", "d", "unheard", None], k=rng.randint(0, 4))
        rows.append((number, f"r{rng.randint(0, 14)}", datetime.datetime(2025, 3, 1 + rng.randint(0, 5)), mapping, ladder))
    table = spark.createDataFrame(rows, f"revision_id bigint, threshold_id string, published_at timestamp, mapping array<string>, levels {LEVELS}")
    return events, rows, spark.createDataFrame(events, "eoi_id string, time_ms bigint"), table


def runs(mapping, levels):
    whole = levels and all(level and None not in level for level in levels)
    return whole and set(mapping) - {None} and [level for level, *_ in levels] == [*range(len(levels))] and all(n > 0 for _, n, _ in levels)


def latest(rows):
    last = {}
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        last[row[1]] = row
    return last


def test_near_misses_equal_comparing_all_texts(spark):
    events, rows, event_table, table = built(spark)
    watched = {(rule, eoi) for rule, (*_, mapping, _) in latest(rows).items() for eoi in mapping if eoi is not None}
    lost = {eoi for eoi, _ in events} - {eoi for _, eoi in watched}
    want = {
        (rule, eoi, other, sum(eoi == other for eoi, _ in events))
        for rule, eoi in watched
        for other in lost
        if eoi.strip().upper() == other.strip().upper()
    }
    got = revisions.mapping_near_misses(event_table, table).collect()
    assert len(got) == len(want) > 3 and set(map(tuple, got)) == want


def test_peak_counts_equal_counting_from_every_event(spark):
    events, rows, event_table, table = built(spark)
    able = {rule: row for rule, row in latest(rows).items() if runs(row[3], row[4])}
    owner = {eoi: rule for rule in sorted(able) for eoi in able[rule][3]}
    want = []
    for rule, (*_, levels) in able.items():
        times = [time for eoi, time in events if owner.get(eoi) == rule]
        for level, count, duration in levels:
            peaks = [(sum(start <= time <= start + duration for time in times), -start) for start in times]
            most, start = max(peaks, default=(0, None))
            want.append((rule, level, count, most, start if start is None else -start))
    assert sorted(map(tuple, revisions.level_peak_counts(event_table, table).collect())) == sorted(want)


def test_latest_mark_crosses_cells(spark):
    rows = spark.createDataFrame([("k", time) for time in (-25, 0, 5, 31, 99)] + [("other", 5)], "key string, time_ms bigint")
    marks = spark.createDataFrame([("k", 0, 1), ("k", 5, 2), ("k", 30, 3)], "key string, time_ms bigint, mark int")
    found = {(row.key, row.time_ms): row.mark for row in latest_mark(rows, marks, "key", 10).collect()}
    assert found == {("k", -25): None, ("k", 0): 1, ("k", 5): 2, ("k", 31): 3, ("k", 99): 3, ("other", 5): None}


def test_peak_counts_send_events_once(spark, monkeypatch):
    """Events are counted by time in the cells they were dealt to, without another shuffle by time."""
    plans = []

    def kept(table, label):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return table

    monkeypatch.setattr(revisions, "saved_table", kept)
    events = spark.createDataFrame([("a", 1000), ("a", 1000), ("a", 1500), ("a", 9000)], "eoi_id string, time_ms long")
    table = spark.sql(
        "select 1L revision_id, 'r' threshold_id, timestamp'2025-03-01' published_at, array('a') mapping,"
        " array(named_struct('level', 0, 'count', 2, 'duration_ms', 600L)) levels"
    )
    assert [tuple(row) for row in revisions.level_peak_counts(events, table).collect()] == [("r", 0, 2, 3, 1000)]
    assert len(plans) == 1 and "hashpartitioning(threshold_id" in plans[0]
    assert not re.search(r"hashpartitioning\(threshold_id#\d+, time_ms#", plans[0])
