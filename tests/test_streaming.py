import datetime as dt

from caterlink.operators.snapshots import SnapshotStore
from caterlink.plans import sales, streams
from caterlink.schemas import sale_record_columns
from caterlink.streaming import feeds
from tests.oracle import rows_of


def test_sales_stream_equals_batch_feed(spark, sf001, workdir):
    streamed = streams.streaming_sales_feed(spark, sf001, work=f"{workdir}/a")
    assert rows_of(streamed) == rows_of(sales.catering_sales_by_date(spark, sf001))


def test_restart_from_saved_progress_changes_nothing(spark, sf001, workdir):
    target = SnapshotStore(spark, f"{workdir}/t")
    progress = f"{workdir}/p"
    feeds.start_merge_status_feed(spark, sf001, target, progress).awaitTermination()
    first = rows_of(feeds.merge_statuses(target))
    version = target.latest()[0]
    feeds.start_merge_status_feed(spark, sf001, target, progress).awaitTermination()
    assert target.latest()[0] == version
    assert rows_of(feeds.merge_statuses(target)) == first


def test_sales_stream_restart_adds_nothing(spark, sf001, workdir):
    target = SnapshotStore(spark, f"{workdir}/st")
    progress = f"{workdir}/sp"
    feeds.start_sales_feed(spark, sf001, target, progress, sales.SINCE, sales.START,
                           sales.END).awaitTermination()
    first = rows_of(target.read("catering_sales"))
    feeds.start_sales_feed(spark, sf001, target, progress, sales.SINCE, sales.START,
                           sales.END).awaitTermination()
    assert rows_of(target.read("catering_sales")) == first


def test_new_progress_on_an_old_target_merges_every_batch_again(spark, sf001, workdir):
    target = SnapshotStore(spark, f"{workdir}/again")
    feeds.start_merge_status_feed(spark, sf001, target, f"{workdir}/first").awaitTermination()
    version, first = target.latest()[0], rows_of(feeds.merge_statuses(target))
    feeds.start_merge_status_feed(spark, sf001, target, f"{workdir}/second").awaitTermination()
    assert target.latest()[0] > version
    assert rows_of(feeds.merge_statuses(target)) == first


def test_sales_stream_without_a_qualifying_sale_is_an_empty_table(spark, sf001, workdir):
    target = SnapshotStore(spark, f"{workdir}/empty")
    for progress in ("a", "b"):
        feeds.start_sales_feed(spark, sf001, target, f"{workdir}/{progress}", "2090-01-01", sales.START,
                               sales.END).awaitTermination()
        assert target.read("catering_sales").count() == 0


QUEUE = "merge_seq string, old_catering_cust_nbr long, new_catering_cust_nbr long, status string, version long, " \
    "load_dw_id long, insert_dttm timestamp_ntz, update_dttm timestamp_ntz"


def test_a_batch_writes_only_the_statuses_it_changes(spark, workdir):
    """The requests are made up: 500 at first, then ten of them again after a restart."""
    at = lambda hour: dt.datetime(2025, 1, 1, hour)
    land = lambda rows: spark.createDataFrame(rows, QUEUE).coalesce(1).write.mode("append").parquet(f"{workdir}/member_merges.parquet")
    target = SnapshotStore(spark, f"{workdir}/target")
    run = lambda: feeds.start_merge_status_feed(spark, workdir, target, f"{workdir}/progress").awaitTermination()
    land([(str(i), 1, 2, "NEW", 0, None, at(1), at(2)) for i in range(500)])
    run()
    land([(str(i), 1, 2, "LOADED", 1, None, at(1), at(3)) for i in range(10)] + [("10", 1, 2, "FAIL2", 1, None, at(1), at(1))])
    run()
    assert [r["count"] for r in target.read("merge_statuses").groupBy("run_nbr").count().orderBy("run_nbr").collect()][0] == 500
    assert target.read("merge_statuses").where("status = 'Success'").count() == 10
    statuses = {r.merge_seq: r.status for r in feeds.merge_statuses(target).collect()}
    assert len(statuses) == 500 and all(statuses[str(i)] == ("Success" if i < 10 else "NEW") for i in range(500))


def test_an_order_that_arrives_twice_is_written_once(spark, sf001, workdir):
    orders = spark.read.parquet(f"{sf001}/cafe_orders.parquet")
    for table in ("cafes", "members", "wh_codes"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{workdir}/{table}.parquet")
    target, seen = SnapshotStore(spark, f"{workdir}/target"), []
    for _ in range(2):
        orders.coalesce(1).write.mode("append").parquet(f"{workdir}/cafe_orders.parquet")
        feeds.start_sales_feed(spark, workdir, target, f"{workdir}/progress", sales.SINCE, sales.START, sales.END).awaitTermination()
        seen.append({value: folder for value, folder in target.latest()[1]["catering_sales"]["live"].items()})
    assert seen[0] == seen[1]       # no day was written again
    assert rows_of(target.read("catering_sales").select(*sale_record_columns())) == rows_of(sales.catering_sales_by_date(spark, sf001))
