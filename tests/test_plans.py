"""Physical plans: detection stays in the JVM and the scans read only what they need."""

from pyspark.sql import functions as F

from detect_helpers import rule_tables
from surgewatch.operators.watermarks import late_events
from surgewatch.plans.alerting import detect_breaches


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_plan_has_no_python_or_cartesian(spark, scratch):
    events = spark.createDataFrame(
        [("a", t, "s", t) for t in range(0, 5000, 250)], "eoi_id string, time_ms bigint, shard_id string, arrival_seq bigint"
    )
    path = f"{scratch}/events"
    events.withColumn("extra", F.lit("x")).write.parquet(path)
    r = rule_tables(spark, {"A": (["a"], [(0, 3, 1000), (1, 6, 3000)])})
    for anchor in ("breach_start", "buffer"):
        run = detect_breaches(spark.read.parquet(path), r, None, anchor=anchor, materialize=None)
        text = plan_text(run.alerts)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in text, (anchor, bad)
        scans = [line for line in text.splitlines() if "FileScan parquet" in line]
        assert scans and all("extra" not in line for line in scans)
        assert any("IsNotNull(time_ms)" in line for line in scans)


def test_watermark_scan_prunes_columns(spark, scratch):
    path = f"{scratch}/arrivals"
    spark.createDataFrame(
        [("a", 1, "s", 1, "payload-not-needed")], "eoi_id string, time_ms bigint, shard_id string, arrival_seq bigint, x string"
    ).write.parquet(path)
    text = plan_text(late_events(spark.read.parquet(path), 600_000))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans and all("x:" not in line and ", x]" not in line for line in scans)
