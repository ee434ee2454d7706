"""Repeated episodes: a rule re-arms once its episode has expired.

An episode expires ``ttl_ms`` after the latest end among its breaches so far. A level that would fire at or after that
moment does not. The first event from then on starts a new, empty buffer, and detection starts over from there.

Where an episode starts depends on the one before it, so each rule is followed from its first event to its last. That walk
only looks a few events up for each episode. The work on every event is done before, in cells of one rule and stretch of
time: a cell's times are packed into one row, at four bytes each. Rules are dealt over the tasks, and a task reads their cells in turn. It
keeps the events from the latest undecided start on, never a rule's whole history.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.time import MS_PER_DAY
from surgewatch.operators.detect import breach_rows, event_cells

_KEY = "threshold_id"
_FOUND = "threshold_id string, episode int, level int, event_count int, start_ms bigint, end_ms bigint"
_FOUND_TYPES = [("threshold_id", pa.string()), *((name, pa.int32()) for name in ("episode", "level", "event_count")), ("start_ms", pa.int64()), ("end_ms", pa.int64())]


def packed_cells(cells: DataFrame, key: str = _KEY) -> DataFrame:
    """One row for each cell of :func:`surgewatch.operators.detect.event_cells`: its ``events`` and their ``offsets`` from ``cell_ms``."""
    offset = (F.col("time_ms") - F.col("cell_ms")).cast("int")
    return cells.groupBy(key, "cell_ms").agg(F.count("*").alias("events"), F.collect_list(offset).alias("offsets"))


class _Rule(NamedTuple):
    """A rule on the way through its history."""

    name: str
    ladder: list[tuple[int, int, int]] | None
    times: np.ndarray  # of events that can still count
    since_ms: int  # no episode starts before
    episode: int


def episode_breaches(times: np.ndarray, first: int, ladder: list[tuple[int, int, int]], ttl_ms: int) -> tuple[list[tuple], int]:
    """``(level, count, end)`` of each breach in the episode that opens at ``times[first]``, and when it expires."""
    start, opened = int(times[first]), int(times[first + ladder[0][1] - 1])
    fired = [(opened, 0, ladder[0][1], opened)]
    for level, count, duration_ms in ladder[1:]:
        last = first + count - 1
        if last < len(times) and times[last] - start <= duration_ms:
            fired.append((max(int(times[last]), opened), level, count, int(times[last])))
    breaches, latest, top = [], opened, 0
    for fire, level, count, end in sorted(fired):
        if level < top:
            continue  # a higher level fired before
        if fire > latest and fire - latest >= ttl_ms:
            break
        breaches.append((level, count, end))
        latest, top = fire, level
    return breaches, latest + ttl_ms


def follow_rule(rule: _Rule, ttl_ms: int, known_ms: int | None = None) -> tuple[list[tuple], _Rule]:
    """The episodes that the rule's sorted times decide, and the rule with what later events can still add to.

    All events before ``known_ms`` are there; None means that no more events follow.
    """
    _, count, duration_ms = rule.ladder[0]
    times, since, episode, found = rule.times, rule.since_ms, rule.episode, []
    runs = max(len(times) - count + 1, 0)
    spans = (times[len(times) - runs:] - times[:runs]).view(np.uint64)  # any bigint is a time, so a span may need the sign bit
    starts = np.flatnonzero(spans <= duration_ms)
    opening = times[starts]
    while True:
        at = bisect_left(opening, since)
        if at == len(starts):
            kept = max(runs, bisect_left(times, since))
            break
        start = int(opening[at])
        breaches, expiry = episode_breaches(times, int(starts[at]), rule.ladder, ttl_ms)
        if known_ms is not None and expiry > known_ms:
            kept = int(starts[at])
            break
        found += [(rule.name, episode, level, count, start, end) for level, count, end in breaches]
        since, episode = max(expiry, start + 1), episode + 1
    return found, rule._replace(times=times[kept:], since_ms=since, episode=episode)


def _as_batch(found: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([row[at] for row in found], kind) for at, (_, kind) in enumerate(_FOUND_TYPES)]
    return pa.RecordBatch.from_arrays(columns, schema=pa.schema(_FOUND_TYPES))


def _follow_rules(ttl_ms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Follow the rules of a task. Each has a row with its ladder, then its cells in order of time."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rule = _Rule("", None, np.empty(0, np.int64), 0, 1)
        for batch in batches:
            found = []
            names, ladders, cells = batch["threshold_id"].to_pylist(), batch["ladder"], batch["cell_ms"].fill_null(0).to_numpy()
            sizes = batch["offsets"].value_lengths().fill_null(0).to_numpy()
            times = np.repeat(cells, sizes) + batch["offsets"].flatten().to_numpy()
            ends = np.cumsum(sizes)
            changes = [row for row in range(1, len(names)) if names[row] != names[row - 1]]
            for row, until in zip([0, *changes], [*changes, len(names)]):
                if names[row] != rule.name or ladders[row].is_valid:
                    if rule.ladder:
                        found += follow_rule(rule, ttl_ms)[0]
                    ladder = [(level["level"], level["count"], level["duration_ms"]) for level in ladders[row].as_py() or []]
                    rule = _Rule(names[row], ladder, times[:0], np.iinfo(np.int64).min, 1)
                added = times[ends[row] - sizes[row]:ends[until - 1]]
                rule = rule._replace(times=np.sort(np.concatenate([rule.times, added])) if rule.ladder else times[:0])
            if rule.ladder and len(rule.times):
                # More events of the last cell may follow in the next batch.
                known = int(cells[-1])
                whole = bisect_left(rule.times, known)
                more, left = follow_rule(rule._replace(times=rule.times[:whole]), ttl_ms, known)
                found += more
                rule = left._replace(times=np.concatenate([left.times, rule.times[whole:]]))
            yield _as_batch(found)
        if rule.ladder:
            yield _as_batch(follow_rule(rule, ttl_ms)[0])

    return follow


def episodes_from_cells(packed: DataFrame, levels: DataFrame, ttl_ms: int) -> DataFrame:
    """As :func:`episodes`, from :func:`packed_cells`. A rule may have several rows for a cell, each with other events."""
    if ttl_ms < 0:
        raise ValueError("ttl_ms must be >= 0")
    ladder = F.sort_array(F.collect_list(F.struct("level", "count", "duration_ms"))).alias("ladder")
    ladders = levels.groupBy(_KEY).agg(ladder)
    cells = packed.where("cell_ms is not null").select(_KEY, "cell_ms", "offsets")
    rows = cells.unionByName(ladders, allowMissingColumns=True).repartition(_KEY).sortWithinPartitions(_KEY, F.asc_nulls_first("cell_ms"))
    found = rows.mapInArrow(_follow_rules(ttl_ms), _FOUND)
    return breach_rows(found.withColumn("breach_start_ms", F.col("start_ms")), "episode")


def episodes(events: DataFrame, levels: DataFrame, ttl_ms: int) -> DataFrame:
    """Every episode of every rule: the breach columns plus ``episode`` (from 1).

    ``events`` has one row ``threshold_id, time_ms`` for each event of a rule, and ``levels`` are flat, validated ladders.
    """
    return episodes_from_cells(packed_cells(event_cells(events, MS_PER_DAY)), levels, ttl_ms)
