"""Spark session helpers.

Settings that matter at scale are applied here once: adaptive execution (so
join strategies and partition counts follow the real data), skew-join
splitting (a tenth of all sales sit on the placeholder member), UTC session
time (warehouse times carry no zone) and a checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Defaults applied by ``build_session``; a cluster's own settings win.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "caterlink",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  event_log_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``event_log_dir`` turns on Spark's event log there, for stage and task
    timings without the web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if event_log_dir:
        builder = builder.config("spark.eventLog.enabled", "true").config(
            "spark.eventLog.dir", event_log_dir)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It is read from the session; when the cluster names none, a caller must set
    one (tests do so with a fresh temporary folder).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the configured folder.

    ``fallback`` is used only when the session names none.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and fallback:
        spark.conf.set("spark.checkpoint.dir", fallback)
        configured = fallback
    if configured and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured or ""


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/caterlink/{label}-{uuid.uuid4().hex}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as a table in the shared folder.  Unlike after ``checkpoint``, the planner
    knows nothing of how they came about, so plans of long loops stay small."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ship_by_value(module) -> None:
    """Serialise ``module``'s functions by value when Spark sends them to Python
    workers, so tasks run even where the package is not installed on executors.
    (On a cluster the package is normally shipped with ``--py-files``.)"""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
