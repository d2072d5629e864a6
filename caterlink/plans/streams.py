"""The streaming feeds run to completion over the tables present now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caterlink.operators.snapshots import SnapshotStore
from caterlink.plans import sales as sales_plan
from caterlink.schemas import sale_record_columns
from caterlink.session import scratch_path
from caterlink.streaming import feeds


def streaming_sales_feed(spark: SparkSession, root: str, since=sales_plan.SINCE,
                         start=sales_plan.START, end=sales_plan.END,
                         work: str | None = None) -> DataFrame:
    """Stream the order fact into the keyed sales target; return the target."""
    work = work or scratch_path(spark, "sales-stream")
    target = SnapshotStore(spark, f"{work}/target")
    query = feeds.start_sales_feed(spark, root, target, f"{work}/progress", since, start, end)
    query.awaitTermination()
    return target.read("catering_sales").select(*sale_record_columns())


def streaming_merge_status_feed(spark: SparkSession, root: str,
                                work: str | None = None) -> DataFrame:
    """Stream the merge queue into the keyed status target; return the target."""
    work = work or scratch_path(spark, "merge-status-stream")
    target = SnapshotStore(spark, f"{work}/target")
    query = feeds.start_merge_status_feed(spark, root, target, f"{work}/progress")
    query.awaitTermination()
    return feeds.merge_statuses(target)
