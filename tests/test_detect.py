"""Breach detection on small scenarios and on edge cases."""

import random

import pytest

import brute
from detect_helpers import run_detect

T0 = 1741003200000

TWO_RULES = {
    "web": (["w1", "w2"], [(0, 3, 2000), (1, 6, 6000), (2, 9, 12000)]),
    "db": (["d1"], [(0, 2, 500), (1, 5, 2000)]),
}


def web(*offsets):
    """Events of the two web sources in turn."""
    return [(f"w{1 + place % 2}", T0 + offset) for place, offset in enumerate(offsets)]


STEADY = web(*range(0, 6000, 500))
STEADY_LADDER = {("web", 0, 3, T0, T0 + 1000), ("web", 1, 6, T0, T0 + 2500), ("web", 2, 9, T0, T0 + 4000)}

SCENARIOS = {
    "every level": (STEADY, STEADY_LADDER),
    "out of order": (STEADY[1::2] + STEADY[-2::-2], STEADY_LADDER),
    "level 1 skipped": (
        web(0, 500, 1000, 7000, 7300, 7600, 7900, 8200, 8500),
        {("web", 0, 3, T0, T0 + 1000), ("web", 2, 9, T0, T0 + 8500)},
    ),
    "two rules": (
        [*web(0, 700, 1400), ("d1", T0 + 40000), ("d1", T0 + 40300)],
        {("web", 0, 3, T0, T0 + 1400), ("db", 0, 2, T0 + 40000, T0 + 40300)},
    ),
    "too slow": (web(*range(0, 30000, 1500)), set()),
    "watched by no rule": ([("x1", T0 + offset) for offset in range(0, 900, 100)], set()),
}


def scenario_tables():
    """Every scenario as its own copy of the two rules, so one detection run covers them all."""
    rules, events = {}, []
    for name, (burst, _) in SCENARIOS.items():
        for rid, (eois, ladder) in TWO_RULES.items():
            rules[f"{name}/{rid}"] = ([f"{name}/{e}" for e in eois], ladder)
        events += [(f"{name}/{eoi}", t) for eoi, t in burst]
    return rules, events


@pytest.mark.parametrize("anchor", ["breach_start", "buffer"])
def test_scenarios(spark, anchor):
    rules, events = scenario_tables()
    got = run_detect(spark, rules, events, anchor=anchor, pane_ms=3000)
    for name, (_, expected) in SCENARIOS.items():
        mine = {(rid.split("/", 1)[1], *rest) for rid, *rest in got if rid.startswith(name + "/")}
        assert mine == expected, name


BASE = 3_000_000
EDGE_CASES = [
    ("incl", [(0, 2, 5000)], [0, 5000], {(0, 2, 0, 5000)}, None),
    ("excl", [(0, 2, 5000)], [0, 5001], set(), None),
    ("tie", [(0, 3, 0)], [1000, 1000, 1000], {(0, 3, 1000, 1000)}, None),
    ("one", [(0, 1, 1)], [700, 900], {(0, 1, 700, 700)}, None),
    ("gate", [(0, 3, 1000), (1, 4, 10000)], [0, 2000, 4000, 6000], set(), None),
    ("noslide", [(0, 2, 1000), (1, 4, 3000)], [0, 500, 10000, 10100, 10200, 10300], {(0, 2, 0, 500)}, None),
    ("mask", [(0, 2, 1000), (1, 5, 20000), (2, 3, 5000)], [0, 500, 1000, 4000, 7000],
     {(0, 2, 0, 500), (2, 3, 0, 1000)}, None),
    ("anchor", [(0, 3, 2000), (1, 4, 10000)], [1000, 6000, 6500, 7000],
     {(0, 3, 6000, 7000)}, {(0, 3, 6000, 7000), (1, 4, 1000, 7000)}),
    ("miss", [(0, 3, 2000), (1, 4, 3000)], [1000, 6000, 6500, 7000, 7500],
     {(0, 3, 6000, 7000), (1, 4, 6000, 7500)}, {(0, 3, 6000, 7000)}),
    ("retry", [(0, 3, 2000), (1, 4, 3000)], [1000, 6000, 6500, 7000, 7500, 30000],
     {(0, 3, 6000, 7000), (1, 4, 6000, 7500)}, None),
]


@pytest.mark.parametrize("anchor", ["breach_start", "buffer"])
def test_edge_cases(spark, anchor):
    rules = {name: ([name], ladder) for name, ladder, _, _, _ in EDGE_CASES}
    events = [(name, BASE + t) for name, _, times, _, _ in EDGE_CASES for t in times]
    got = run_detect(spark, rules, events, anchor, 3000)
    for name, ladder, times, expected, expected_buffer in EDGE_CASES:
        want = expected if anchor == "breach_start" or expected_buffer is None else expected_buffer
        want = {(lv, n, BASE + s, BASE + e) for lv, n, s, e in want}
        assert {(lv, n, s, e) for rid, lv, n, s, e in got if rid == name} == want, name
        if anchor == "buffer":
            # The plain-Python replay of the live job agrees with the buffer mode.
            assert brute.ladder_oldest_event([BASE + t for t in times], ladder, 3000) == want, name


def random_cases(seed, n_rules):
    rng = random.Random(seed)
    rules, events, ladders, per_rule = {}, [], {}, {}
    for r in range(n_rules):
        rid = f"R{r:03d}"
        n_levels = rng.randint(1, 4)
        ladder = [(lv, rng.randint(1, 6), rng.choice([0, 500, 1000, 3000, 8000])) for lv in range(n_levels)]
        eois = [f"E{r}-{k}" for k in range(rng.randint(1, 3))]
        rules[rid] = (eois, ladder)
        ladders[rid] = ladder
        times = []
        t = rng.randint(0, 20000)
        for _ in range(rng.randint(0, 25)):
            t += rng.choice([0, 0, 100, 250, 700, 1500, 4000])
            times.append(t)
            events.append((rng.choice(eois), t))
        per_rule[rid] = times
    # Unwatched noise, including near-miss spellings of watched EOIs.
    events += [("E0-0 ", 100), ("e0-0", 200), ("noise", 300)]
    rng.shuffle(events)
    return rules, events, ladders, per_rule


@pytest.mark.parametrize("anchor", ["breach_start", "buffer"])
def test_random_against_brute_force(spark, anchor):
    rules, events, ladders, per_rule = random_cases(7, 150)
    want = set()
    want_buffer = set()
    for rid, times in per_rule.items():
        want |= {(rid, *b) for b in brute.ladder_breach_start(times, ladders[rid])}
        want_buffer |= {(rid, *b) for b in brute.ladder_oldest_event(times, ladders[rid], 3000)}
    # A small time bucket splits each rule over many cells, exercising the two-level ranking.
    got = run_detect(spark, rules, events, anchor, 3000, bucket_ms=700)
    assert got == (want if anchor == "breach_start" else want_buffer)


def test_only_deciding_cells_are_ranked(spark):
    """A busy rule is settled by its first crowded cell, a quiet one has no cell to rank."""
    from surgewatch.operators import detect

    times = {"busy": [*range(0, 9_000, 900), *range(10_000, 60_000, 7)], "quiet": [*range(0, 60_000, 400)], "long": [*range(0, 60_000, 2500)]}
    ladders = {"busy": [(0, 5, 100), (1, 4000, 40_000)], "quiet": [(0, 9, 1000)], "long": [(0, 6, 12_500), (1, 8, 20_000)]}
    levels = spark.createDataFrame([(rule, *level) for rule in ladders for level in ladders[rule]], "threshold_id string, level int, count int, duration_ms bigint")
    events = spark.createDataFrame([(rule, time) for rule in times for time in times[rule]], "threshold_id string, time_ms bigint")
    cells = detect.event_cells(events, 1000)
    counts = detect.cell_counts(cells)
    deciding = {(row.threshold_id, row.cell_ms) for row in detect.deciding_cells(counts, levels, 1000).collect()}
    assert {cell for rule, cell in deciding if rule == "busy"} <= {9000, 10_000} and "quiet" not in {rule for rule, _ in deciding}
    got = {(row.threshold_id, row.level, row.event_count, row.start_ms, row.end_ms) for row in detect.ladder_from_cells(cells, counts, levels, 1000).collect()}
    assert got == {(rule, *breach) for rule in times for breach in brute.ladder_breach_start(times[rule], ladders[rule])}
    assert {(rule, level) for rule, level, *_ in got} == {("busy", 0), ("busy", 1), ("long", 0), ("long", 1)}


def test_repeated_episodes_against_brute_force(spark):
    from detect_helpers import rule_tables
    from surgewatch.operators.detect import rank_rule_events
    from surgewatch.operators.episodes import episodes
    from surgewatch.operators.enrich import map_events
    from surgewatch.operators.rules import eoi_index

    rules, events, ladders, per_rule = random_cases(11, 60)
    # Stretch every rule over a longer time so several episodes fit.
    events = events + [(eois[0], t + 40_000) for rid, (eois, _) in rules.items() for t in per_rule[rid]]
    for rid, (eois, _) in rules.items():
        per_rule[rid] = per_rule[rid] + [t + 40_000 for t in per_rule[rid]]
    r = rule_tables(spark, rules)
    ev = spark.createDataFrame(events, "eoi_id string, time_ms bigint")
    ranked = rank_rule_events(map_events(ev, eoi_index(r.mapping)), 5000)
    got = {(x.threshold_id, x.episode, x.level, x.event_count, x.start_ms, x.end_ms)
           for x in episodes(ranked, r.levels, ttl_ms=3000).collect()}
    want = {(rid, *b) for rid, times in per_rule.items() for b in brute.episodes_breach_start(times, ladders[rid], 3000)}
    assert got == want


def test_rules_validation_suppression_and_redelivery(spark):
    from detect_helpers import rule_tables
    from surgewatch.plans.alerting import detect_breaches

    rules = {
        "A": (["a"], [(0, 2, 100)]),
        "B": (["b"], [(0, 2, 100), (2, 3, 100)]),      # gap in the ladder: rejected
        "C": (["c"], [(0, 0, 100)]),                   # count 0: rejected
        "D": (["d"], [(0, 2, -1)]),                    # negative duration: rejected
        "E": (["shared"], [(0, 1, 0)]),                # loses "shared" to F (greatest id wins)
        "F": (["shared", "f"], [(0, 3, 100)]),
        "G": (["g"], [(0, 2, 100)]),                   # has an open episode: suppressed
    }
    r = rule_tables(spark, rules)
    rejected = {(x.threshold_id, x.reason) for x in r.rejected.collect()}
    assert rejected == {("B", "level_gap"), ("C", "bad_count"), ("D", "bad_duration")}
    events = spark.createDataFrame(
        [("a", 1000, "s1", 1), ("a", 1000, "s1", 1),      # one event delivered twice
         ("shared", 5000, "s1", 2), ("shared", 5010, "s2", 1), ("f", 5020, "s2", 2),
         ("g", 100, "s1", 3), ("g", 150, "s1", 4),
         ("A", 1000, "s3", 1), ("a ", 1001, "s3", 2)],    # near-miss EOI spellings never match
        "eoi_id string, time_ms bigint, shard_id string, arrival_seq bigint",
    )
    controls = spark.createDataFrame([("G", 50, 0)], "threshold_id string, breach_start_ms bigint, breach_level int")
    run = detect_breaches(events, r, controls, delivery_cols=("shard_id", "arrival_seq"))
    got = {(x.threshold_id, x.level, x.event_count, x.start_ms, x.end_ms) for x in run.alerts.collect()}
    assert got == {("F", 0, 3, 5000, 5020)}
    assert {tuple(x) for x in run.controls.collect()} == {("F", 5000, 0)}


def test_successive_runs_find_what_one_run_finds(spark):
    """Every rule of the random histories, cut into runs that carry their open ends over."""
    from detect_helpers import rule_tables
    from surgewatch.plans.incremental import detect_in_stretches

    length_ms = 21_000
    rules, events, ladders, per_rule = random_cases(5, 120)
    events = [event for event in events if event[1] < 63_000]
    rows = [(eoi, time, "s", place) for place, (eoi, time) in enumerate(events)]
    rows += rows[::9]  # delivered twice
    table = spark.createDataFrame([*rows, ("E0-0", None, "s", -1)], "eoi_id string, time_ms bigint, shard_id string, arrival_seq bigint")
    found = detect_in_stretches(table, rule_tables(spark, rules), length_ms, pane_ms=3000, bucket_ms=1500).collect()
    want = {(rid, *b) for rid, times in per_rule.items() for b in brute.ladder_breach_start([t for t in times if t < 63_000], ladders[rid])}
    assert {(row.threshold_id, row.level, row.event_count, row.start_ms, row.end_ms) for row in found} == want
    assert len(found) == len(want)
    # A breach is found by the run in which its last event lies, or by that of level 0 if its own run was shorter.
    opened = {row.threshold_id: row.end_ms for row in found if row.level == 0}
    assert all(row.found_until_ms - length_ms <= max(row.end_ms, opened[row.threshold_id]) < row.found_until_ms for row in found)


def test_level_progress(spark):
    from detect_helpers import rule_tables
    from surgewatch.operators.detect import level_progress
    from surgewatch.plans.alerting import detect_breaches

    rules = {
        "P": (["p"], [(0, 3, 1000), (1, 5, 2000)]),   # level 0 fires, level 1 does not
        "Q": (["q"], [(0, 4, 100), (1, 6, 1000)]),    # nothing fires
    }
    r = rule_tables(spark, rules)
    events = spark.createDataFrame(
        [("p", t) for t in (0, 400, 800, 5000)] + [("q", t) for t in (0, 500, 1000)],
        "eoi_id string, time_ms bigint",
    )
    run = detect_breaches(events, r, None, delivery_cols=None)
    got = {tuple(x) for x in level_progress(run.cells, run.counts, r.levels, run.breaches).collect()}
    assert got == {
        (False, "P", 1, 4, 0, 5000, 5000, 0),
        (False, "Q", 0, 3, 0, 1000, 1000, -1),
        (False, "Q", 1, -1, -1, -1, -1, -1),
    }
