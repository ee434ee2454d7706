"""Rules that change while one live query runs."""

import datetime
import os
import random

import brute
import pandas as pd
from surgewatch.streaming.rule_changes import replay_with_changes

REVISIONS = "revision_id bigint, threshold_id string, published_at timestamp, mapping array<string>, levels array<struct<level: int, count: int, duration_ms: bigint>>"
EVENTS = "eoi_id string, time_ms bigint, shard_id string, arrival_seq bigint"
ALERT = ["rule_id", "level", "event_count", "start_ms", "end_ms"]


def tables(spark, events, revisions):
    rows = [(number, rule, datetime.datetime.fromtimestamp(since / 1000, datetime.timezone.utc), mapping, ladder)
            for number, (since, rule, mapping, ladder) in enumerate(revisions)]
    deliveries = [(eoi, time, "s", number) for number, (eoi, time) in enumerate(events)]
    return spark.createDataFrame(deliveries + deliveries[:3], EVENTS), spark.createDataFrame(rows, REVISIONS)


def alerts(found):
    return sorted(tuple(row[name] for name in ALERT) for row in found.collect())


def test_edits_apply_while_the_query_runs(spark):
    """Edited rules beside two that stay as they are, one of them busy with many events at one time."""
    pair, triple = [(0, 2, 1000)], [(0, 3, 1000)]
    revisions = [
        (0, "edited", ["a"], triple), (40_000, "edited", ["a"], pair),
        (0, "open", ["b"], [(0, 2, 1000), (1, 3, 5000)]), (40_000, "open", ["b"], [(0, 2, 1000), (1, 3, 90_000)]),
        (40_000, "new", ["c"], pair),
        (0, "off", ["d"], pair), (40_000, "off", [], pair),
        (0, "broken", ["e"], pair), (40_000, "broken", ["e"], [(1, 2, 1000)]),
        (0, "x-old", ["f"], pair), (0, "a-next", ["f"], pair), (40_000, "x-old", ["g"], pair),
    ]
    events = [("b", 10_000), ("b", 10_100), *((eoi, start + step) for start in (20_000, 60_000) for eoi in "acf" for step in (0, 100))]
    events += [("b", 16_000), *((eoi, 60_000 + step) for eoi in "de" for step in (0, 100))]
    want = [
        ("edited", 0, 2, 60_000, 60_100),
        ("open", 0, 2, 10_000, 10_100),  # the open episode keeps its ladder: no level 1
        ("new", 0, 2, 60_000, 60_100),
        ("x-old", 0, 2, 20_000, 20_100),  # the greatest id, until the rule turns to another EOI
        ("a-next", 0, 2, 60_000, 60_100),
    ]
    rng = random.Random(8)
    ladders = {"busy": [(0, 4, 300), (1, 9, 2000), (2, 15, 4000)], "calm": [(0, 2, 500), (1, 3, 900)]}
    times = {"busy": [rng.randint(0, 80_000) for _ in range(900)] + [37_000] * 600, "calm": [rng.randint(0, 80_000) for _ in range(90)]}
    for rule, ladder in ladders.items():
        revisions.append((0, rule, [rule, None], ladder))
        events += [(rule, time) for time in times[rule]]
        want += [(rule, *breach) for _, *breach in brute.episodes_breach_start(times[rule], ladder, 7000)]
    found = replay_with_changes(*tables(spark, events, revisions), pane_ms=3000, ttl_ms=7000)
    assert len(want) > 20 and alerts(found) == sorted(want)


class CountedState:
    """A value in the state store that counts how often it is asked."""

    def __init__(self):
        self.value, self.calls = None, 0

    def exists(self):
        self.calls += 1
        return self.value is not None

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value
