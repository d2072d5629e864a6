import datetime as dt

import pytest

from pyspark.sql import functions as F

from caterlink.operators.snapshots import writer_of
from caterlink.plans import sales
from tests.oracle import assert_same

QUERIES = ["sale_record", "eligible_sales", "changed_since_orders", "catering_sales_by_date",
           "cat30_sales_by_date", "sale_by_id", "count_catering_sales", "discounts_by_date",
           "dcr_sales_to_process", "sales_feed_reconciliation"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    df = getattr(sales, name)(spark, root)
    assert_same(df, root, getattr(sales, name.upper() + "_SQL"))


def test_sale_record_columns_in_record_order(spark, sf001):
    cols = sales.catering_sales_by_date(spark, sf001).columns
    assert cols[16:20] == ["cust_acct", "pos_cust_acct", "pos_on_acct_nbr", "transaction_dt"]
    assert len(cols) == 26


def test_filters_reach_the_scan(spark, sf001):
    df = sales.catering_sales_by_date(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "update_dttm" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_overlap_bounds_are_inclusive(spark):
    import datetime as dt
    from caterlink.sources.incremental import changed_since
    since = dt.datetime(2025, 6, 1)
    rows = spark.createDataFrame(
        [(1, dt.datetime(2025, 5, 31, 23, 0, 0)), (2, dt.datetime(2025, 5, 31, 22, 59, 59, 999999)),
         (3, None)], "id int, update_dttm timestamp_ntz")
    assert [r.id for r in changed_since(rows, "update_dttm", since).collect()] == [1]


def test_count_uses_insert_time_without_overlap(spark, sf001):
    held = sales.eligible_sales(spark, sf001).join(spark.read.parquet(f"{sf001}/cafe_orders.parquet").select(
        F.col("cafe_ord_dw_id").alias("transaction_num"), "insert_dttm"), "transaction_num")
    times = sorted(r.insert_dttm for r in held.collect())
    middle = times[len(times) // 2]
    count = lambda since: sales.count_catering_sales(spark, sf001, since).first()["sale_count"]
    assert count(middle) == sum(t >= middle for t in times) > 0
    assert count(middle + dt.timedelta(microseconds=1)) == sum(t > middle for t in times) < count(middle)


def test_after_midnight_close_keeps_business_day(spark, sf001):
    import datetime as dt
    from caterlink.operators import sales as ops
    from caterlink.sources.tables import Tables
    t = Tables(spark, sf001)
    sale = ops.eligible_orders(t.cafe_orders, t.cafes, t.members, t.wh_codes).select(
        *t.cafe_orders.columns).first().asDict()
    # A made-up sale on business day 2025-03-10 that closed at 00:30 the next day.
    sale.update(day_dw_id=20250310, pos_orig_close_dttm=dt.datetime(2025, 3, 11, 0, 30),
                update_dttm=dt.datetime(2025, 6, 2), cafe_ord_dw_id=-777)
    orders = spark.createDataFrame([sale], t.cafe_orders.schema)
    row = ops.eligible_sales(orders, t.cafes, t.members, t.wh_codes, "2025-03-10",
                             "2025-03-10").first()
    assert row.transaction_dt == "2025-03-11" and row.business_day == dt.date(2025, 3, 10)
    assert ops.eligible_sales(orders, t.cafes, t.members, t.wh_codes, "2025-03-11",
                              "2025-03-11").count() == 0


def test_a_look_up_skips_files_without_the_number(spark, workdir, sf001):
    orders = spark.read.parquet(f"{sf001}/cafe_orders.parquet")
    rows, files = orders.count(), 30
    writer_of("cafe_orders", orders.repartition(files, "pos_ord_nbr")).parquet(f"{workdir}/cafe_orders.parquet")
    for table in ("cafes", "members", "wh_codes"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{workdir}/{table}.parquet")
    numbers = [r.transaction_num for r in sales.eligible_sales(spark, sf001).orderBy("transaction_num").limit(3).collect()]
    found = sales.sale_by_id(spark, workdir, numbers)
    assert sorted(r.transaction_num for r in found.collect()) == numbers
    # The rows that leave the scan, before the filter is applied to them one by one.
    scan = spark.read.parquet(f"{workdir}/cafe_orders.parquet").where(F.col("cafe_ord_dw_id").isin(numbers))
    plan = scan._jdf.queryExecution().executedPlan()
    plan.execute().count()
    read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert 3 <= read < rows / 3
