"""Event inputs: message payload decoding, JSON lines, event time, de-duplication."""

import collections
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute
from surgewatch.sources.events import assign_event_time, read_events_json
from surgewatch.sources.messages import decode_messages, decode_messages_split, dedupe_deliveries, quarantine_report

# Payloads made up for the test: every valid layout and every kind of breakage.
PAYLOADS = [
    b'{"eoiId": "a-1:x","time": 1740960000000}',
    b'  {"eoiId": "a-1:x","time": 1740960000001}\n',
    b'{\n  "time" : 1740960000002,\n  "eoiId" : "a-1:x"\n}',
    b'{"eoiId":"A-1:X","time":1740960000003,"host":"h1","attrs":{"sev":"crit"}}',
    b'{"eoiId": " a-1:x", "time": 5, "detail": "' + b"x" * 4000 + b'"}',
    b'{"eoiId": "\\u00e9t\\u00e9:\\u76e3","time": 7}',
    '{"eoiId": "sensör:暑","time": -9223372036854775808}'.encode("utf-8"),
    b'',
    b'   \n\t',
    b'\xff\xfe{"eoiId": "a","time": 1}',
    b'{"eoiId": "a\xc3","time": 1}',
    b'heartbeat',
    b'{"eoiId": "a-1:x","ti',
    b'[{"eoiId": "a","time": 1}]',
    b'{"eoiId": "a","time": 1} trailing',
    b'{"eoiId": "a","time": 1}{"eoiId": "b","time": 2}',
    b'{"eoiId": "a","time": 1}]',
    b'{"eoiId": "a","time": 1, "x": NaN}',
    b"{'eoiId': 'a','time': 1}",
    b'{"time": 1740960000000}',
    b'{"eoiId": null,"time": 1}',
    b'{"eoiId": 17,"time": 1}',
    b'{"eoiid": "a","time": 1}',
    b'{"eoiId": "a"}',
    b'{"eoiId": "a","time": null}',
    b'{"eoiId": "a","time": "1740960000000"}',
    b'{"eoiId": "a","time": 1.0}',
    b'{"eoiId": "a","time": 1e3}',
    b'{"eoiId": "a","time": 9223372036854775808}',
    b'{"eoiId": "a","time": true}',
    b'{"eoiId": "a","time": 1,"x": 1,"x": 2,"y": {"z": 1,"z": 2}}',
    b'{"eoiId": "a","time": 1,"x": ' + b"9" * 1200 + b"}",
    b'{"eoiId": "a","time": 1,"x": ' + b"[" * 1100 + b"]" * 1100 + b"}",
    b'{"eoiId": "a","time": 1},{"eoiId": "b","time": 2}',
    b'"eoiId"',
    b"17",
    b"null",
]


def message_rows():
    rows = []
    for i, p in enumerate(PAYLOADS):
        shard = f"shard-{i % 3}"
        rows.append((f"{i:039d}", shard, "k", p))
        if i % 4 == 0:
            rows.append((f"{i:039d}", shard, "k", p))  # a redelivery of the same record
    return rows


def messages_df(spark, rows):
    return spark.createDataFrame(
        [(s, sh, k, p) for s, sh, k, p in rows],
        "sequence_number string, shard_id string, partition_key string, payload binary",
    ).withColumn("arrival_ts", F.current_timestamp())


def test_decode_matches_python_json(spark):
    rows = message_rows()
    got = collections.Counter(
        (r.sequence_number, r.reason, r.eoi_id, r.time_ms)
        for r in decode_messages_split(messages_df(spark, rows)).collect()
    )
    want = collections.Counter((s, *brute.event_reason(p)) for s, _, _, p in rows)
    assert got == want
    reasons = {reason for reason, _, _ in (brute.event_reason(p) for p in PAYLOADS)}
    assert reasons == {None, "empty", "not_utf8", "not_json", "bad_eoi_id", "bad_time"}


def test_split_report_and_dedupe(spark):
    rows = message_rows()
    decoded = decode_messages(messages_df(spark, rows))
    valid = decoded.events.collect()
    quarantined = decoded.quarantine.collect()
    assert len(valid) + len(quarantined) == len(rows)
    assert all(q.payload is not None and q.reason for q in quarantined)
    report = {(r.shard_id, r.reason): r.message_count for r in quarantine_report(decoded.quarantine).collect()}
    want = collections.Counter((sh, brute.event_reason(p)[0]) for _, sh, _, p in rows if brute.event_reason(p)[0])
    assert report == dict(want)
    once = dedupe_deliveries(decoded.events)
    assert once.count() == len({r.sequence_number for r in valid})


def test_decode_real_tables(spark, data_dir):
    for sf in ("odd", "sf0.01"):
        path = os.path.join(data_dir, sf, "event_messages.parquet")
        m = pq.read_table(path).to_pandas()
        want = collections.Counter((s, *brute.event_reason(p)) for s, p in zip(m.sequence_number, m.payload))
        got = collections.Counter(
            (r.sequence_number, r.reason, r.eoi_id, r.time_ms)
            for r in decode_messages_split(spark.read.parquet(path)).select(
                "sequence_number", "reason", "eoi_id", "time_ms").collect()
        )
        assert got == want, sf


def test_json_lines_reader(spark, scratch):
    # Lines made up for the test, including lines that do not fit the schema.
    lines = [
        '{"eoiId": "a-1:x", "time": 1}',
        '{"eoiId": " A-1:x ", "time": 2}',
        '{"eoiId": "sensör:暑", "time": 3}',
        '{"eoiId": "a-1:x", "time": 1}',
        '{"eoiId": "b", "time": null}',
        '{"time": 4}',
        'not json at all',
        '{"eoiId": "c", "time": "x"}',
        '{"eoiId": 17, "time": 1}',
        '{"eoiId": {"a": 1}, "time": 1}',
        '{"eoiId": "a", "time": 1} and more',
        "{'eoiId': 'a', 'time': 1}",
        '[{"eoiId": "a", "time": 1}, {"eoiId": "b", "time": 2}]',
    ]
    path = os.path.join(scratch, "events")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = read_events_json(spark, path)
    rows = collections.Counter((r.eoi_id, r.time_ms) for r in got.events.collect())
    assert rows == collections.Counter({("a-1:x", 1): 2, (" A-1:x ", 2): 1, ("sensör:暑", 3): 1})
    assert {r.line for r in got.quarantine.collect()} == set(lines[4:])


def test_assign_event_time(spark):
    df = spark.createDataFrame([("a", 0), ("b", None), ("c", 1740960000123), ("c", 1740960000123)],
                               "eoi_id string, time_ms bigint")
    rows = assign_event_time(df).selectExpr("eoi_id", "time_ms", "unix_micros(event_time) AS us").collect()
    assert sorted((r.eoi_id, r.time_ms, r.us) for r in rows) == [
        ("a", 0, 0), ("c", 1740960000123, 1740960000123000), ("c", 1740960000123, 1740960000123000)]
