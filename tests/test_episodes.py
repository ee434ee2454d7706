"""Repeated episodes: histories read in small batches, and what is written on the way."""

import os
import random

import brute
import pytest

from surgewatch.operators.detect import rank_rule_events
from surgewatch.operators.episodes import episodes
from surgewatch.session import checkpoint_root

RECORDS = "spark.sql.execution.arrow.maxRecordsPerBatch"
DAY_MS = 86_400_000


@pytest.fixture
def small_batches(spark):
    before = spark.conf.get(RECORDS)
    spark.conf.set(RECORDS, "2")
    yield
    spark.conf.set(RECORDS, before)


def tables(spark, times, ladders):
    events = spark.createDataFrame([(rule, time) for rule in times for time in times[rule]], "threshold_id string, time_ms bigint")
    levels = [(rule, *level) for rule, ladder in ladders.items() for level in ladder]
    return rank_rule_events(events), spark.createDataFrame(levels, "threshold_id string, level int, count int, duration_ms bigint")


def test_a_history_in_many_batches_gives_the_same_episodes(spark, small_batches):
    rng = random.Random(5)
    times, ladders = {}, {}
    for number in range(25):
        now, times[f"r{number:02}"] = rng.randint(0, 3) * DAY_MS, []
        for _ in range(rng.randint(0, 150)):
            now += rng.choice([0, 1_000, 600_000, 20_000_000, DAY_MS])
            times[f"r{number:02}"].append(now)
        ladders[f"r{number:02}"] = [(level, rng.randint(1, 4) + 4 * level, rng.choice([0, 900_000, DAY_MS, 9 * DAY_MS])) for level in range(rng.randint(1, 4))]
    got = {(row.threshold_id, row.episode, row.level, row.event_count, row.start_ms, row.end_ms) for row in episodes(*tables(spark, times, ladders), DAY_MS).collect()}
    want = {(rule, *breach) for rule in times for breach in brute.episodes_breach_start(times[rule], ladders[rule], DAY_MS)}
    assert got == want and max(episode for _, episode, *_ in got) > 5


def test_episodes_that_could_start_at_each_event_are_not_written(spark):
    """A busy rule could open an episode at each of its events; only those that it does open leave the tasks."""
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    times = {"busy": range(0, 3 * DAY_MS, 60_000)}
    found = episodes(*tables(spark, times, {"busy": [(0, 2, 60_000), (1, 10, DAY_MS)]}), DAY_MS).collect()
    assert sorted((row.episode, row.level) for row in found) == [(1, 0), (1, 1), (2, 0), (2, 1), (3, 0), (3, 1)]
    assert (set(os.listdir(folder)) if os.path.isdir(folder) else set()) == before
