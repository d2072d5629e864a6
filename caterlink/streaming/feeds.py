"""The sales feed and the merge-status feed run as streams.

The source is read with ``readStream`` (new order or merge-queue files as they
land); each micro-batch is merged into a keyed target in ``foreachBatch``.
An order that arrives twice within an hour is written once.  The merge statuses are a
stateful aggregation, which hands on only the names that changed.

The target is a ``SnapshotStore`` table and every commit records the batch
id under the stream's progress folder, so a batch replayed after a restart is
skipped: writes are idempotent and the stream's own checkpoint gives exactly-once
results.  A new progress folder starts over and merges every batch again.  Dimension tables
are static and joined per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caterlink import schemas
from caterlink.functions.columns import day_id_of
from caterlink.operators import merges as merge_ops
from caterlink.operators import sales as sale_ops
from caterlink.operators.snapshots import SnapshotStore
from caterlink.sources.tables import Tables


def read_stream(spark: SparkSession, name: str, location: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-name glob ({name}) lets the file source take a table stored either
    # as a single file or as a folder of part files.
    return reader.parquet(f"{location.rstrip('/')}/{{{name}.parquet}}")


def _already_done(store: SnapshotStore, stream: str, batch_id: int) -> bool:
    _, _, meta = store.latest()
    done = meta.get("batches", {}).get(stream)
    return done is not None and batch_id <= int(done)


def _commit_batch(store: SnapshotStore, stream: str, batch_id: int,
                  frames: dict[str, DataFrame], partitions: dict | None = None) -> None:
    _, _, meta = store.latest()
    batches = dict(meta.get("batches", {}))
    batches[stream] = batch_id
    store.commit(frames, {"batches": batches}, partitions=partitions)


def merge_keyed(current: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Target rows replaced by the batch's rows on ``key``."""
    rows = batch.withColumn("_from_batch", F.lit(1))
    if current is not None:
        rows = current.withColumn("_from_batch", F.lit(0)).unionByName(rows)
    cols = [c for c in batch.columns if c != key]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), "_from_batch").alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def start_sales_feed(spark: SparkSession, root: str, target: SnapshotStore,
                     checkpoint_location: str, since, start=None, end=None,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Stream ``cafe_orders``; keep the target ``catering_sales`` current on
    ``transaction_num`` with the sales that qualify for the feed.

    The target is kept by business day (``day_dw_id``, which never changes for
    an order), and each micro-batch replaces only the days it touches.
    """
    t = Tables(spark, root)
    stream = f"sales {checkpoint_location}"
    # The watermark follows the time of arrival, so a late order is never dropped.
    orders = (read_stream(spark, "cafe_orders", root, max_files_per_trigger)
              .withColumn("arrived", F.current_timestamp()).withWatermark("arrived", "1 hour")
              .dropDuplicatesWithinWatermark(["cafe_ord_dw_id", "version", "update_dttm"]).drop("arrived"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _already_done(target, stream, batch_id):
            return
        sales = sale_ops.catering_sales_by_date(
            batch, t.cafes, t.members, t.wh_codes, since, start, end,
            with_business_day=True).withColumn("day_dw_id", day_id_of("business_day")) \
            .drop("business_day").checkpoint()
        days = sorted(r[0] for r in sales.select("day_dw_id").distinct().collect())
        if target.has("catering_sales"):
            current = target.read("catering_sales").where(F.col("day_dw_id").isin(days))
        else:
            current = None
        merged = merge_keyed(current, sales, "transaction_num")
        _commit_batch(target, stream, batch_id, {},
                      {"catering_sales": ("day_dw_id", days, merged)})

    writer = orders.writeStream.foreachBatch(apply).option("checkpointLocation",
                                                           checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def merge_statuses(target: SnapshotStore) -> DataFrame:
    """The present status of every merge name that the stream has seen."""
    return target.read("merge_statuses").groupBy("merge_seq").agg(F.max_by("status", "run_nbr").alias("status"))


def start_merge_status_feed(spark: SparkSession, root: str, target: SnapshotStore,
                            checkpoint_location: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Stream the merge queue into ``merge_statuses``: the CRM status of each name's
    latest-changed row.  A batch appends the names whose status it changed, and
    ``merge_statuses`` reads the last status of each."""
    stream = f"merge_statuses {checkpoint_location}"
    latest = read_stream(spark, "member_merges", root, max_files_per_trigger).groupBy("merge_seq").agg(
        F.max_by(merge_ops.merge_status_text("status", "version"), F.struct("update_dttm")).alias("status"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _already_done(target, stream, batch_id):
            return
        run = target.latest()[0] + 1
        _commit_batch(target, stream, batch_id, {}, {"merge_statuses": (
            "run_nbr", [run], batch.withColumn("run_nbr", F.lit(run).cast("bigint")))})

    writer = latest.writeStream.outputMode("update").foreachBatch(apply).option(
        "checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
