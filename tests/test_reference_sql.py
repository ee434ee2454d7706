"""Each job against an independent DuckDB statement of what it returns, on the given tables."""

import datetime
import os

import duckdb
import pytest

from surgewatch.operators.watermarks import LATE_EVENTS_SQL, SHARD_WATERMARKS_SQL
from surgewatch.plans import jobs
from surgewatch.sources.events import EVENTS_WITH_TIME_SQL
from surgewatch.sources.tables import TABLES

CASES = [
    ("breach_ladder", jobs.breach_ladder_report, jobs.BREACH_LADDER_SQL),
    ("breach_records", jobs.alert_rows, jobs.BREACH_RECORDS_SQL),
    ("control_records", jobs.control_rows, jobs.CONTROL_RECORDS_SQL),
    ("first_breach", jobs.first_breaches, jobs.FIRST_BREACH_SQL),
    ("rules_eoi_index", jobs.eoi_rule_index, jobs.RULES_EOI_INDEX_SQL),
    ("rules_rejected", jobs.rejected_rules, jobs.RULES_REJECTED_SQL),
    ("controls_open", jobs.current_controls, jobs.CONTROLS_OPEN_SQL),
    ("controls_history", jobs.in_progress_levels, jobs.CONTROLS_HISTORY_SQL),
    ("stream_watermark", jobs.shard_watermark_report, SHARD_WATERMARKS_SQL),
    ("late_events", jobs.late_arrivals, LATE_EVENTS_SQL),
    ("events_assign_time", jobs.events_with_event_time, EVENTS_WITH_TIME_SQL),
]


def _norm(rows):
    return sorted((tuple(str(v) if v is not None else None for v in r) for r in rows),
                  key=lambda t: tuple((x is None, x or "") for x in t))


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_jobs_match_reference_sql(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    for name, job, sql in CASES:
        df = job(spark, root)
        got = [tuple(r) for r in df.collect()]
        want = con.execute(sql).fetchall()
        if name == "events_assign_time":
            got = [(a, b, int(c.timestamp() * 1000)) for a, b, c in got]
            want = [(a, b, int(c.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000))
                    for a, b, c in want]
        assert _norm(got) == _norm(want), name
