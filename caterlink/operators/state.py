"""Job state: last-run checkpoints, the error ledger and the audit trail.

All three are small tables kept in a ``SnapshotStore`` and committed with the
tables a run writes, checkpoint included, so a run either publishes
everything or nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caterlink.functions.columns import as_timestamp, first_error
from caterlink.operators.snapshots import SnapshotStore

CHECKPOINT_SCHEMA = "job string, last_run timestamp_ntz, previous_last_run timestamp_ntz"
LEDGER_SCHEMA = ("entity string, key string, payload string, error_code string, "
                 "error_message string, origin string, error_type string, "
                 "stored_at timestamp_ntz")
AUDIT_SCHEMA = ("load_id bigint, process_id int, business_day date, cafe_nbr bigint, sale_nbr bigint, "
                "cust_nbr bigint, result_code int, failed boolean, error_step int, error_text string, "
                "logged_at timestamp_ntz")
RECOVERABLE = "RECOVERABLE"
CRM_ORIGIN = "CRM"


# --- checkpoints --------------------------------------------------------------------------

def advance_checkpoint(checkpoints: DataFrame, job: str, clock) -> DataFrame:
    """``job``'s row gets ``last_run = clock`` and keeps the former value as previous;
    a job without a row gets one."""
    at = F.lit(as_timestamp(clock))
    mine = F.col("job") == job
    updated = checkpoints.select(
        "job", F.when(mine, at).otherwise(F.col("last_run")).alias("last_run"),
        F.when(mine, F.col("last_run")).otherwise(F.col("previous_last_run"))
        .alias("previous_last_run"))
    fresh = (checkpoints.sparkSession.createDataFrame([(job,)], "job string")
             .join(checkpoints.select("job"), "job", "left_anti")
             .select("job", at.alias("last_run"),
                     F.lit(None).cast("timestamp_ntz").alias("previous_last_run")))
    return updated.unionByName(fresh)


def read_checkpoints(store: SnapshotStore) -> DataFrame:
    if store.has("checkpoints"):
        return store.read("checkpoints")
    return store.spark.createDataFrame([], CHECKPOINT_SCHEMA)


def last_run(store: SnapshotStore, job: str):
    row = read_checkpoints(store).where(F.col("job") == job).first()
    return None if row is None else row["last_run"]


def run_incremental(store: SnapshotStore, job: str, clock: Callable[[], object],
                    body: Callable[[object], dict[str, DataFrame]], meta: dict | None = None):
    """Run ``body(since)`` and commit its tables with the advanced checkpoint.

    ``body`` returns ``{table: frame}`` or ``(frames, partitions)`` as taken by
    ``SnapshotStore.commit``.

    The clock is read **before** extracting, so rows changing during the run
    are picked up next time.  If ``body`` raises, nothing is committed and
    the checkpoint keeps both former values.  Row failures inside a
    successful run do not hold the checkpoint back.
    """
    since = last_run(store, job)
    now = clock()
    result = body(since)
    frames, partitions = result if isinstance(result, tuple) else (result, None)
    frames = dict(frames)
    frames["checkpoints"] = advance_checkpoint(read_checkpoints(store), job, now)
    return store.commit(frames, {"job": job, "clock": str(now), **(meta or {})},
                        partitions=partitions)


# --- error ledger --------------------------------------------------------------------------

def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def update_error_ledger(ledger: DataFrame, outcomes: DataFrame, entity: str, as_of):
    """Fold write outcomes into the ledger.

    ``outcomes`` has ``key``, ``success``, ``payload`` (may be null) and
    ``errors`` (array of struct ``code``, ``message``; empty or null when the
    write gave no detail).  A key with any success loses its stored errors;
    a key whose failures carry detail stores its first error as recoverable.
    Failures without detail are not stored; their count is returned.

    Returns ``(ledger, failed_unstored)`` where ``failed_unstored`` is a
    one-row DataFrame.
    """
    per_key = outcomes.groupBy("key").agg(
        F.max(F.col("success").cast("int")).alias("_any_ok"),
        F.min_by(F.struct(first_error("errors").alias("err"), F.col("payload")),
                 F.when(F.size(F.coalesce("errors", F.array())) > 0, F.lit(0))
                 .otherwise(F.lit(1))).alias("_first"))
    failed = per_key.where(F.col("_any_ok") == 0)
    stored = failed.where(F.col("_first.err").isNotNull()).select(
        F.lit(entity).alias("entity"), "key", F.col("_first.payload").alias("payload"),
        F.col("_first.err.code").alias("error_code"),
        F.col("_first.err.message").alias("error_message"), F.lit(CRM_ORIGIN).alias("origin"),
        F.lit(RECOVERABLE).alias("error_type"),
        F.lit(as_timestamp(as_of)).alias("stored_at"))
    touched = per_key.select("key").withColumn("entity", F.lit(entity))
    kept = ledger.join(touched, ["entity", "key"], "left_anti")
    unstored = outcomes.where(~F.col("success") & (F.size(F.coalesce("errors", F.array())) == 0)) \
        .agg(F.count(F.lit(1)).alias("failed_unstored"))
    return kept.unionByName(stored), unstored


def match_prior_errors(rows: DataFrame, ledger: DataFrame, row_key: str,
                       ledger_key: str = "key", order_col: str = "error_seq",
                       value_col: str = "error_code", alias: str = "prior_error_code") -> DataFrame:
    """Attach the first stored error (lowest ``order_col``) with the same key;
    null keys match null keys; rows are never multiplied."""
    first = ledger.groupBy(ledger_key).agg(F.min_by(value_col, order_col).alias(alias))
    return rows.join(first, rows[row_key].eqNullSafe(first[ledger_key]), "left").drop(
        first[ledger_key])


def with_replayed_errors(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Fresh rows (``replayed`` false) followed by stored failures (true);
    a key in both keeps both rows."""
    return (fresh.withColumn("replayed", F.lit(False))
            .unionByName(stored.select(*fresh.columns).withColumn("replayed", F.lit(True))))


# --- audit ---------------------------------------------------------------------------------

def append_audit(store: SnapshotStore, rows: DataFrame) -> tuple[str, list[int], DataFrame]:
    """``rows`` as a new partition of the audit table, for ``SnapshotStore.commit``.

    Each run has its own, so earlier rows are neither read nor written again.  Rows
    without a ``load_id`` get new ones, after the last in the table; columns of
    ``AUDIT_SCHEMA`` that the rows lack are null.
    """
    if "load_id" not in rows.columns:
        rows = rows.withColumn("load_id", F.monotonically_increasing_id() + last_load_id(store) + 1)
    run = store.latest()[0] + 1
    columns = [c.split() for c in AUDIT_SCHEMA.split(", ")]
    return "run_nbr", [run], rows.select(*[
        (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns],
        F.lit(run).cast("bigint").alias("run_nbr"))


def audited_run(store: SnapshotStore, version: int) -> DataFrame:
    """The audit rows that one commit appended."""
    return store.read_parts("audit", "run_nbr", [version]).drop("run_nbr")


def last_load_id(store: SnapshotStore) -> int:
    """The greatest audit ``load_id`` so far, or -1."""
    last = store.read("audit").agg(F.max("load_id")).first()[0] if store.has("audit") else None
    return -1 if last is None else last
