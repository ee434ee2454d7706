"""Enrichment of events, tumbling panes and carried-over events, held against loops over all events."""

import random
from collections import defaultdict

import brute
from detect_helpers import rule_tables
from surgewatch.operators import enrich, panes
from surgewatch.operators.detect import breach_ladder, cell_counts, event_cells, rank_cells
from surgewatch.operators.rules import eoi_index
from surgewatch.session import saved_table

EVENT = "eoi_id string, time_ms bigint"
RULES = {
    "doors": (["d1", "d2"], [(0, 3, 400), (1, 6, 5_000)]),
    "fans": (["f1", "d2"], [(0, 4, 900)]),  # wins d2, as its id is greater
    "quiet": (["q"], [(0, 50, 10)]),
}
OWNER = {"d1": "doors", "d2": "fans", "f1": "fans", "q": "quiet"}


def made_up_events(count=400):
    rng = random.Random(8)
    events, now = [], -3_000
    for _ in range(count):
        now += rng.choice([0, 20, 150, 700, 2_500])
        events.append((rng.choice(["d1", "d2", "f1", "q", "Q", "d1 ", "other"]), now))
    return events + [("d1", None), ("other", None)]


def test_events_get_their_rule_and_control(spark):
    events = made_up_events()
    index = eoi_index(rule_tables(spark, RULES).mapping)
    controls = spark.createDataFrame([("fans", 70, 2), ("doors", -1, -1)], "threshold_id string, breach_start_ms bigint, breach_level int")
    held = {"fans": (70, 2)}

    named = enrich.enrich_with_rule(spark.createDataFrame(events, EVENT), index)
    found = [(row.eoi_id, row.time_ms, row.threshold_id) for row in named.collect()]
    assert sorted(found, key=str) == sorted(((*event, OWNER.get(event[0], "undefined")) for event in events), key=str)

    mapped = enrich.drop_unmapped(named)
    watched = [(*event, OWNER[event[0]]) for event in events if event[0] in OWNER]
    assert sorted(((row.eoi_id, row.time_ms, row.threshold_id) for row in mapped.collect()), key=str) == sorted(watched, key=str)

    controlled = enrich.enrich_with_control(mapped, controls).collect()
    found = [(row.eoi_id, row.time_ms, row.threshold_id, row.breach_start_ms, row.breach_level) for row in controlled]
    assert sorted(found, key=str) == sorted(((*row, *held.get(row[2], (-1, -1))) for row in watched), key=str)

    idle = enrich.suppress_open_episodes(mapped, controls)
    assert {row.threshold_id for row in idle.collect()} == {"doors", "quiet"}


def test_panes_count_every_event_once(spark):
    events = made_up_events()
    want = defaultdict(list)
    for eoi, time in events:
        if eoi in OWNER and time is not None:
            want[OWNER[eoi], time // 1_000 * 1_000].append(time)
    mapped = enrich.map_events(spark.createDataFrame(events, EVENT), eoi_index(rule_tables(spark, RULES).mapping))
    found = sorted(map(tuple, panes.rule_panes(mapped, 1_000).collect()))
    assert found == sorted((rule, start, start + 1_000, len(times), min(times), max(times)) for (rule, start), times in want.items())


def test_carried_over_events_continue_the_search(spark):
    """The first breach is the same whether a history is searched whole or in two parts with a carry-over."""
    events = [event for event in made_up_events() if event[1] is not None]
    rules = rule_tables(spark, RULES)
    index = eoi_index(rules.mapping)
    for cut in (0, 5_000, 60_000):
        early = enrich.map_events(spark.createDataFrame([event for event in events if event[1] < cut], EVENT), index)
        cells = saved_table(event_cells(early))
        counts = saved_table(cell_counts(cells))
        breaches = breach_ladder(rank_cells(cells, counts), rules.levels)
        kept = panes.retained_events(cells, counts, rules.levels, breaches, 1_000).collect()
        for rule, (_, levels) in RULES.items():
            times = sorted(time for eoi, time in events if OWNER.get(eoi) == rule)
            carried = sorted(row.time_ms for row in kept if row.threshold_id == rule)
            whole = brute.first_run(times, *levels[0][1:])
            again = brute.first_run(carried + [time for time in times if time >= cut], *levels[0][1:])
            assert (whole and whole[1:]) == (again and again[1:])
            seen = [time for time in times if time < cut]
            if seen and (not whole or whole[2] >= cut):  # idle: only what a run can still start with is kept
                tail = seen[max(0, len(seen) - levels[0][1] + 1) :]
                assert carried == [time for time in tail if time >= brute.pane_end(seen[-1], 1_000) - levels[0][2]]
            elif seen:  # open: no more than the largest level counts
                most = max(count for _, count, _ in levels)
                assert carried == [time for time in seen if time >= whole[1]][:most]
