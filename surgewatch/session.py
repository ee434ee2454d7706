"""Session helpers: a tuned builder and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "surgewatch", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on, UI off).

    On a cluster, pass ``master=None`` and let spark-submit decide; ``conf`` overrides any
    default, e.g. ``spark.sql.shuffle.partitions`` sized to the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, written tables and lineage cuts go below it, because a
    machine-local folder does not survive the loss of an executor. Where the session names
    none, a folder below the SQL warehouse (the cluster's table storage) is set instead.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = ensure_checkpoint_dir(spark, f"{warehouse}/_surgewatch_checkpoints")
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the shared checkpoint root (not created here)."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``path`` only where the session has none, as in tests."""
    current = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set(CHECKPOINT_DIR_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def saved_table(df, label: str = "table"):
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    It survives lost executors, cuts the lineage, and later steps read only the columns they use.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df, how: str | None = "persist", at_once: bool = True):
    """Compute ``df`` once for several consumers.

    ``"persist"`` keeps it in executor memory and local disk (lost blocks are recomputed
    from lineage); ``"checkpoint"`` writes it to the shared checkpoint folder and cuts the
    lineage, for long plans or unreliable executors; ``None`` leaves it lazy. With ``at_once=False``
    it is computed when first read, so not at all if nothing reads it.
    """
    from pyspark import StorageLevel

    if how is None:
        return df
    if how == "persist":
        out = df.persist(StorageLevel.MEMORY_AND_DISK)
        if at_once:
            out.count()
        return out
    if how == "checkpoint":
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=at_once)
    raise ValueError(f"unknown materialization {how!r}")
