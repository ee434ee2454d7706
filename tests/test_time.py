"""Watermarks per shard, late events, and the daily top-talkers report."""

import collections
import os
import random

import pyarrow.parquet as pq

import brute
from surgewatch.operators.talkers import top_talkers
from surgewatch.operators.watermarks import arrival_watermarks, late_events, shard_watermarks

P = 600_000
SCHEMA = "eoi_id string, time_ms bigint, shard_id string, arrival_seq bigint"


def arrivals(seed, shards=3, n=400):
    """Shuffled-ish arrivals per shard with bursts, late rows, repeats and null times."""
    rng = random.Random(seed)
    rows = []
    for s in range(shards):
        t = 1_740_960_000_000 + rng.randint(0, P)
        for seq in range(1, n + 1):
            t += rng.choice([0, 1000, 30_000, 200_000, 900_000])
            when = t - rng.choice([0, 0, 0, 0, 700_000, 3 * P, 40 * P]) if seq > 1 else t
            if rng.random() < 0.03:
                when = None
            row = (f"e{rng.randint(0, 5)}", when, f"shard-{s}", seq)
            rows.append(row)
            if rng.random() < 0.05:
                rows.append(row)  # a redelivery: same shard and sequence number
    return rows


def expected(rows):
    by_shard = collections.defaultdict(list)
    for eoi, t, shard, seq in rows:
        if t is not None:
            by_shard[shard].append((seq, t, eoi))
    marks, late = collections.Counter(), collections.Counter()
    for shard, items in by_shard.items():
        items.sort(key=lambda x: x[0])
        replay = brute.watermarks([(seq, t) for seq, t, _ in items], P)
        for (seq, t, eoi), (_, _, before, after) in zip(items, replay):
            marks[(shard, seq, after, before)] += 1
            end = brute.pane_end(t, P)
            if before is not None and end - 1 <= before:
                late[(eoi, t, shard, seq, end, before)] += 1
    return marks, late


def test_watermarks_and_late_events_against_replay(spark):
    rows = arrivals(5)
    df = spark.createDataFrame(rows, SCHEMA)
    marks, late = expected(rows)
    for chunk in (1 << 20, 37):  # one chunk per shard, and many chunks per shard
        got = collections.Counter(
            (r.shard_id, r.arrival_seq, r.watermark_ms, r.prev_watermark_ms)
            for r in arrival_watermarks(df, P, chunk_size=chunk).collect()
        )
        assert got == marks
        got_late = collections.Counter(tuple(r) for r in late_events(df, P, chunk_size=chunk).collect())
        assert got_late == late
    assert sum(late.values()) > 0


def test_watermark_steps(spark):
    rows = arrivals(9)
    report = shard_watermarks(spark.createDataFrame(rows, SCHEMA), P, chunk_size=50).collect()
    first_time = {}
    for eoi, t, shard, seq in sorted(rows, key=lambda r: (r[2], r[3])):
        if t is not None and shard not in first_time:
            first_time[shard] = t
    by_shard = collections.defaultdict(list)
    for r in report:
        by_shard[r.shard_id].append((r.first_arrival_seq, r.watermark_ms))
    for shard, items in by_shard.items():
        items.sort()
        values = [w for _, w in items]
        assert values[0] == first_time[shard] - P
        assert all(b - a == P for a, b in zip(values, values[1:]))


def test_watermarks_real_tables(spark, data_dir):
    path = os.path.join(data_dir, "odd", "eoi_events.parquet")
    t = pq.read_table(path).to_pandas()
    rows = list(zip(t.eoi_id, [None if v != v else int(v) for v in t.time_ms], t.shard_id, t.arrival_seq))
    marks, late = expected(rows)
    df = spark.read.parquet(path)
    got = collections.Counter(tuple(r) for r in late_events(df, P, chunk_size=4096).collect())
    assert got == late


def test_top_talkers_tolerance(spark, data_dir):
    for sf in ("odd", "sf0.01"):
        path = os.path.join(data_dir, sf, "eoi_events.parquet")
        t = pq.read_table(path, columns=["eoi_id", "time_ms"]).to_pandas().dropna(subset=["time_ms"])
        t["day"] = (t.time_ms.astype("int64") // 86_400_000)
        report = top_talkers(spark.read.parquet(path), 20, 10_000).collect()
        by_day = collections.defaultdict(list)
        for r in report:
            by_day[(r.day.toordinal() - 719163)].append(r)
        for day, g in t.groupby("day"):
            exact = g.eoi_id.value_counts()
            n = len(g)
            rows = sorted(by_day[day], key=lambda r: r.rank)
            assert [r.rank for r in rows] == list(range(1, min(20, len(exact)) + 1))
            assert all(a.est_count >= b.est_count for a, b in zip(rows, rows[1:]))
            for r in rows:
                assert abs(r.est_count - exact[r.eoi_id]) <= 0.001 * n
            c20 = exact.iloc[min(19, len(exact) - 1)]
            must = set(exact[exact >= c20 + 0.002 * n].index)
            assert must <= {r.eoi_id for r in rows}


def test_top_talkers_small(spark):
    # Three days of made-up counts; day 2 has fewer than k EOIs.
    day = 86_400_000
    rows = [("hot", 10)] * 50 + [("warm", 20)] * 30 + [("cold", 30)] * 5
    rows += [("only", day + 5)] * 3 + [(f"e{i}", 2 * day + i) for i in range(30)] + [("x", None)]
    got = top_talkers(spark.createDataFrame(rows, "eoi_id string, time_ms bigint"), 3).collect()
    first = [(r.rank, r.eoi_id, r.est_count) for r in got if r.day.toordinal() - 719163 == 0]
    assert first == [(1, "hot", 50.0), (2, "warm", 30.0), (3, "cold", 5.0)]
    assert [(r.rank, r.eoi_id) for r in got if r.day.toordinal() - 719163 == 1] == [(1, "only")]
    assert len([r for r in got if r.day.toordinal() - 719163 == 2]) == 3
