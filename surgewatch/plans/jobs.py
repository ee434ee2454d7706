"""Named jobs over a folder of alerting tables: ``job(spark, root) -> DataFrame``.

Each job reads the parquet tables it needs from ``root`` (``<root>/<table>.parquet``) and
returns a DataFrame; nothing is collected. Jobs that write (sinks, streams) write below a
fresh folder under the session's shared checkpoint root and return what they read back.
Settings use the production values of the live job: 10-minute panes and watermark delay,
one-hour ranking buckets and a one-day episode time-to-live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.time import MS_PER_DAY
from surgewatch.operators import detect, enrich, ledger, panes, revisions
from surgewatch.operators import rules as rules_ops
from surgewatch.operators.episodes import episodes_from_cells, packed_cells
from surgewatch.operators.talkers import top_talkers
from surgewatch.operators.watermarks import late_events, shard_watermarks
from surgewatch.plans.alerting import DELIVERY_COLUMNS, load_alert_tables, run_from_tables
from surgewatch.plans.incremental import detect_in_stretches
from surgewatch.session import fresh_dir
from surgewatch.sinks import files as sinks
from surgewatch.sources.events import assign_event_time
from surgewatch.sources.messages import decode_messages, dedupe_deliveries, quarantine_report
from surgewatch.sources.tables import read_table
from surgewatch.streaming.ingest import IngestPaths, read_landed_events, run_ingest

PANE_MS = 600_000
EPISODE_TTL_MS = 86_400_000
WEEK_MS = 7 * 86_400_000


# ---------------------------------------------------------------- event inputs

def events_with_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Landed events with their event-time timestamp (rows without a time dropped)."""
    return assign_event_time(read_table(spark, root, "eoi_events"))


def decoded_message_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid message payloads decoded into typed events, repeated deliveries kept.

    The others are written to a quarantine table below the shared checkpoint folder.
    """
    decoded = decode_messages(read_table(spark, root, "event_messages"))
    decoded.quarantine.write.parquet(fresh_dir(spark, "message-quarantine"))
    return decoded.events


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected message records with their raw payload and reason."""
    return decode_messages(read_table(spark, root, "event_messages")).quarantine


def message_quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable payloads counted by shard and reason."""
    return quarantine_report(message_quarantine(spark, root))


def decoded_events_once(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events with each delivered record kept once."""
    return dedupe_deliveries(decode_messages(read_table(spark, root, "event_messages")).events)


def landed_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the message stream into a date-partitioned event table and read the table back."""
    base = fresh_dir(spark, "ingest")
    paths = IngestPaths(f"{base}/events", f"{base}/quarantine", f"{base}/checkpoint")
    run_ingest(spark, f"{root.rstrip('/')}/event_messages.parquet", paths)
    return read_landed_events(spark, paths)


# ---------------------------------------------------------------- time and lateness

def shard_watermark_report(spark: SparkSession, root: str) -> DataFrame:
    """Per shard, each watermark the live job releases and the arrival that released it."""
    return shard_watermarks(read_table(spark, root, "eoi_events"), PANE_MS)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals the live job drops because their pane had already closed."""
    return late_events(read_table(spark, root, "eoi_events"), PANE_MS)


def top_talkers_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily top 20 noisiest EOIs."""
    return top_talkers(read_table(spark, root, "eoi_events"), 20)


# ---------------------------------------------------------------- rules and controls

def _rules(spark: SparkSession, root: str) -> rules_ops.Rules:
    t = load_alert_tables(spark, root)
    return rules_ops.assemble_rules(t.mapping, t.levels)


def assembled_rules(spark: SparkSession, root: str) -> DataFrame:
    """Valid rules with their watched EOIs and ladder, levels ascending."""
    return _rules(spark, root).rules


def rejected_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules that cannot run, with the reason (no mapping, no levels, broken ladder)."""
    t = load_alert_tables(spark, root)
    return rules_ops.assemble_rules(t.mapping, t.levels, read_table(spark, root, "threshold")).rejected


def eoi_rule_index(spark: SparkSession, root: str) -> DataFrame:
    """EOI -> the one rule that watches it."""
    return rules_ops.eoi_index(_rules(spark, root).mapping)


def current_controls(spark: SparkSession, root: str) -> DataFrame:
    """Each rule's current control from the ledger (newest in-progress episode, highest level)."""
    t = load_alert_tables(spark, root)
    return rules_ops.open_controls(t.control, t.control_level)


def in_progress_levels(spark: SparkSession, root: str) -> DataFrame:
    """Every level reached by in-progress episodes, as the ledger records them."""
    t = load_alert_tables(spark, root)
    return rules_ops.control_history(t.control, t.control_level)


def published_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules from the published rule documents; the last definition of an id wins."""
    return rules_ops.rules_from_documents(read_table(spark, root, "config_documents"))


def published_valid_rules(spark: SparkSession, root: str) -> DataFrame:
    """Published rules that pass validation, flattened and re-nested."""
    return rules_ops.flatten_rules(published_rules(spark, root)).rules


def published_controls(spark: SparkSession, root: str) -> DataFrame:
    """Controls from the published control documents; the last entry of an id wins."""
    return rules_ops.controls_from_documents(read_table(spark, root, "config_documents"))


# ---------------------------------------------------------------- enrichment

def _index(spark: SparkSession, root: str) -> DataFrame:
    return rules_ops.eoi_index(_rules(spark, root).mapping)


def events_with_rule(spark: SparkSession, root: str) -> DataFrame:
    """Every landed event with the rule watching it, or ``"undefined"``."""
    events = read_table(spark, root, "eoi_events").select("eoi_id", "time_ms", *DELIVERY_COLUMNS)
    return enrich.enrich_with_rule(events, _index(spark, root))


def mapped_events(spark: SparkSession, root: str) -> DataFrame:
    """Only the events some rule watches."""
    return enrich.drop_unmapped(events_with_rule(spark, root))


def events_with_control(spark: SparkSession, root: str) -> DataFrame:
    """Watched events with their rule's current control, ``(-1, -1)`` where there is none."""
    return enrich.enrich_with_control(mapped_events(spark, root), current_controls(spark, root))


def events_of_idle_rules(spark: SparkSession, root: str) -> DataFrame:
    """Watched events of rules without an open episode: the input detection evaluates."""
    return enrich.suppress_open_episodes(mapped_events(spark, root), current_controls(spark, root))


def events_in_time_order(spark: SparkSession, root: str) -> DataFrame:
    """Each rule's events with their rank in time order (redeliveries once, equal times kept)."""
    return run_from_tables(load_alert_tables(spark, root), suppress=False).ranked


def rule_pane_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each rule's non-empty 10-minute panes with counts and first and last times."""
    once = mapped_events(spark, root).dropDuplicates(list(DELIVERY_COLUMNS))
    return panes.rule_panes(once, PANE_MS)


# ---------------------------------------------------------------- detection

def breach_ladder_report(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of each rule's first episode, escalations measured from the breach start."""
    return run_from_tables(load_alert_tables(spark, root)).breaches


def buffer_anchor_ladder(spark: SparkSession, root: str) -> DataFrame:
    """The ladder as the live job evaluates it with 10-minute panes (oldest buffered anchor)."""
    return run_from_tables(load_alert_tables(spark, root), anchor="buffer", pane_ms=PANE_MS).breaches


def first_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Each rule's earliest level-0 run."""
    opened = run_from_tables(load_alert_tables(spark, root)).breaches.filter("level = 0")
    return opened.select("threshold_id", "start_ms", "end_ms", "event_count", "duration_ms")


def escalation_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Every higher level whose run from the breach start fits its duration, before masking."""
    run = run_from_tables(load_alert_tables(spark, root))
    first = detect.first_breach(run.ranked, run.rules.levels)
    hits = detect.level_ends(first, run.rules.levels, run.ranked, "start_rank", "start_ms")
    return hits.select(
        "threshold_id", "level", F.col("_count_k").alias("event_count"), "start_ms",
        F.col("_end_ms").alias("end_ms"), (F.col("_end_ms") - F.col("start_ms")).alias("duration_ms"),
    )


def alert_rows(spark: SparkSession, root: str) -> DataFrame:
    """The alert stream: one row per breach."""
    return run_from_tables(load_alert_tables(spark, root)).alerts


def control_rows(spark: SparkSession, root: str) -> DataFrame:
    """The control change each breach emits."""
    return run_from_tables(load_alert_tables(spark, root)).controls


def unbreached_level_progress(spark: SparkSession, root: str) -> DataFrame:
    """For levels that did not fire, how far each rule got."""
    run = run_from_tables(load_alert_tables(spark, root))
    return detect.level_progress(run.cells, run.counts, run.rules.levels, run.breaches)


def carried_over_events(spark: SparkSession, root: str) -> DataFrame:
    """The events each rule keeps for its next run."""
    run = run_from_tables(load_alert_tables(spark, root))
    return panes.retained_events(run.cells, run.counts, run.rules.levels, run.breaches, PANE_MS)


def weekly_runs(spark: SparkSession, root: str) -> DataFrame:
    """The breach ladder, found by one run a week that reads only that week's events and what the run before it kept."""
    tables = load_alert_tables(spark, root)
    rules = rules_ops.assemble_rules(tables.mapping, tables.levels)
    controls = rules_ops.open_controls(tables.control, tables.control_level)
    return detect_in_stretches(tables.events, rules, WEEK_MS, controls=controls, pane_ms=PANE_MS)


def repeated_episodes(spark: SparkSession, root: str) -> DataFrame:
    """All episodes per rule when an episode closes one day after its last breach."""
    # The events are read once, in cells of a day, so they are not kept for other steps.
    run = run_from_tables(load_alert_tables(spark, root), bucket_ms=MS_PER_DAY, materialize=None)
    return episodes_from_cells(packed_cells(run.cells), run.rules.levels, EPISODE_TTL_MS)


# ---------------------------------------------------------------- published rule revisions

def _revisions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Events, each delivery once, and all published revisions."""
    events = read_table(spark, root, "eoi_events").where("time_ms is not null")
    return dedupe_deliveries(events, *DELIVERY_COLUMNS), read_table(spark, root, "rule_revisions")


def revision_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What every published rule revision would have alerted over the whole history, and the change by each edit."""
    events, published = read_table(spark, root, "eoi_events"), read_table(spark, root, "rule_revisions")
    return revisions.backtest(events, published, EPISODE_TTL_MS, DELIVERY_COLUMNS)


def misspelt_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Watched EOIs whose events are lost by letter case or surrounding white space only."""
    return revisions.mapping_near_misses(*_revisions(spark, root))


def peak_counts(spark: SparkSession, root: str) -> DataFrame:
    """The most events each rule saw within the window of each of its levels."""
    return revisions.level_peak_counts(*_revisions(spark, root))


# ---------------------------------------------------------------- outputs

def alerts_json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the alerts as JSON lines and read them back with the wire schema."""
    path = fresh_dir(spark, "alerts-json")
    sinks.write_alerts_json(alert_rows(spark, root), path)
    return spark.read.schema(sinks.ALERT_WIRE_SCHEMA).json(path)


def controls_json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the control changes as JSON lines and read them back with the wire schema."""
    path = fresh_dir(spark, "controls-json")
    sinks.write_controls_json(control_rows(spark, root), path)
    return spark.read.schema(sinks.CONTROL_WIRE_SCHEMA).json(path)


def alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Alerts encoded as keyed UTF-8 JSON messages."""
    return sinks.encode_alert_messages(alert_rows(spark, root))


def _ledger(spark: SparkSession, root: str) -> ledger.LedgerChanges:
    t = load_alert_tables(spark, root)
    controls = run_from_tables(t).controls
    return ledger.ledger_changes(controls, t.control, t.control_level)


def ledger_episode_rows(spark: SparkSession, root: str) -> DataFrame:
    """Episode rows this run adds to the ledger (one per new level-0 breach)."""
    return _ledger(spark, root).episodes


def ledger_level_rows(spark: SparkSession, root: str) -> DataFrame:
    """Level rows this run adds to the ledger."""
    return _ledger(spark, root).levels


# ---------------------------------------------------------------- reference statements
# DuckDB SQL over the same tables, written independently of the Spark plans: a plain
# per-rule row_number instead of the bucketed ranking, and the same validation rules.

_RULE_PREAMBLE_SQL = """
WITH lv AS (
  SELECT DISTINCT threshold_id, level, "count" AS n, duration_ms AS d FROM threshold_level
), valid AS (
  SELECT threshold_id FROM lv GROUP BY threshold_id
  HAVING min(level) = 0 AND max(level) = count(*) - 1 AND min(n) >= 1 AND min(d) >= 0
     AND threshold_id IN (SELECT threshold_id FROM threshold_mapping)
), open_ctl AS (
  SELECT c.control_id, c.threshold_id, c.breach_start_ms, l.bl
  FROM threshold_control c
  JOIN (SELECT control_id, max(breach_level) AS bl FROM threshold_control_level GROUP BY control_id) l
    USING (control_id)
  WHERE lower(trim(c.status)) = 'inprgrs'
), idx AS (
  SELECT eoi_id, max(threshold_id) AS threshold_id
  FROM threshold_mapping WHERE threshold_id IN (SELECT threshold_id FROM valid)
  GROUP BY eoi_id
)
"""

_LADDER_SQL = _RULE_PREAMBLE_SQL + """
, ev AS (
  SELECT DISTINCT eoi_id, time_ms, shard_id, arrival_seq FROM eoi_events WHERE time_ms IS NOT NULL
), r AS (
  SELECT i.threshold_id, ev.time_ms,
         row_number() OVER (PARTITION BY i.threshold_id ORDER BY ev.time_ms) - 1 AS rk
  FROM ev JOIN idx i USING (eoi_id)
  WHERE i.threshold_id NOT IN (SELECT threshold_id FROM open_ctl)
), runs AS (
  SELECT a.threshold_id, a.rk, a.time_ms AS s, b.time_ms AS e
  FROM r a
  JOIN lv l0 ON l0.threshold_id = a.threshold_id AND l0.level = 0
  JOIN r b ON b.threshold_id = a.threshold_id AND b.rk = a.rk + l0.n - 1
  WHERE b.time_ms - a.time_ms <= l0.d
), f AS (
  SELECT runs.* FROM runs
  JOIN (SELECT threshold_id, min(rk) AS rk FROM runs GROUP BY threshold_id) m USING (threshold_id, rk)
), hits AS (
  SELECT f.threshold_id, 0 AS level, l.n AS event_count, f.s AS start_ms, f.e AS end_ms, f.e AS fire
  FROM f JOIN lv l ON l.threshold_id = f.threshold_id AND l.level = 0
  UNION ALL
  SELECT f.threshold_id, l.level, l.n, f.s, b.time_ms, greatest(b.time_ms, f.e)
  FROM f
  JOIN lv l ON l.threshold_id = f.threshold_id AND l.level > 0
  JOIN r b ON b.threshold_id = f.threshold_id AND b.rk = f.rk + l.n - 1
  WHERE b.time_ms - f.s <= l.d
), ladder AS (
  SELECT *, min(fire) OVER (PARTITION BY threshold_id ORDER BY level
                            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_fire
  FROM hits
), kept AS (
  SELECT * FROM ladder WHERE next_fire IS NULL OR next_fire >= fire
)
"""

BREACH_LADDER_SQL = _LADDER_SQL + """
SELECT true AS breached, threshold_id, CAST(level AS INTEGER) AS level,
       CAST(event_count AS INTEGER) AS event_count, start_ms, end_ms,
       end_ms - start_ms AS duration_ms, start_ms AS breach_start_ms
FROM kept
"""

BREACH_RECORDS_SQL = _LADDER_SQL + """
SELECT true AS breached, threshold_id, CAST(level AS INTEGER) AS level,
       CAST(event_count AS INTEGER) AS event_count, start_ms, end_ms, end_ms - start_ms AS duration_ms
FROM kept
"""

CONTROL_RECORDS_SQL = _LADDER_SQL + """
SELECT threshold_id, start_ms AS breach_start_ms, CAST(level AS INTEGER) AS breach_level FROM kept
"""

FIRST_BREACH_SQL = _LADDER_SQL + """
SELECT threshold_id, s AS start_ms, e AS end_ms, CAST(l.n AS INTEGER) AS event_count, e - s AS duration_ms
FROM f JOIN lv l USING (threshold_id) WHERE l.level = 0
"""

RULES_EOI_INDEX_SQL = _RULE_PREAMBLE_SQL + """
SELECT eoi_id, threshold_id FROM idx
"""

CONTROLS_OPEN_SQL = _RULE_PREAMBLE_SQL + """
SELECT threshold_id, arg_max(breach_start_ms, control_id) AS breach_start_ms,
       CAST(arg_max(bl, control_id) AS INTEGER) AS breach_level
FROM open_ctl GROUP BY threshold_id
"""

CONTROLS_HISTORY_SQL = """
SELECT l.control_id, c.threshold_id, c.breach_start_ms, CAST(l.breach_level AS INTEGER) AS breach_level
FROM threshold_control_level l JOIN threshold_control c USING (control_id)
WHERE lower(trim(c.status)) = 'inprgrs'
"""

RULES_REJECTED_SQL = """
WITH lv AS (
  SELECT DISTINCT threshold_id, level, "count" AS n, duration_ms AS d FROM threshold_level
), stats AS (
  SELECT threshold_id, min(level) AS mn, max(level) AS mx, count(*) AS k, min(n) AS min_n, min(d) AS min_d
  FROM lv GROUP BY threshold_id
), ids AS (
  SELECT threshold_id FROM threshold UNION SELECT threshold_id FROM threshold_mapping UNION SELECT threshold_id FROM lv
)
SELECT ids.threshold_id,
       CASE WHEN ids.threshold_id NOT IN (SELECT threshold_id FROM threshold_mapping) THEN 'no_mapping'
            WHEN stats.threshold_id IS NULL THEN 'no_levels'
            WHEN mn <> 0 OR mx <> k - 1 THEN 'level_gap'
            WHEN min_n < 1 THEN 'bad_count'
            WHEN min_d < 0 THEN 'bad_duration' END AS reason
FROM ids LEFT JOIN stats USING (threshold_id)
WHERE ids.threshold_id NOT IN (SELECT threshold_id FROM threshold_mapping)
   OR stats.threshold_id IS NULL OR mn <> 0 OR mx <> k - 1 OR min_n < 1 OR min_d < 0
"""
