import datetime as dt

import pytest

from caterlink.operators import corrections as ops
from caterlink.plans import corrections
from caterlink.sources.tables import Tables
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["resolve_sale_keys", "reassign_client_by_ticket",
                                  "mark_dcr_processed", "placeholder_backlog"])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    assert_same(getattr(corrections, name)(spark, root), root,
                getattr(corrections, name.upper() + "_SQL"))


REQUESTS = "business_day date, cafe_nbr bigint, pos_ord_nbr bigint, cust_nbr bigint"


def test_result_codes(spark, sf001):
    t = Tables(spark, sf001)
    single = t.cafes.groupBy("cafe_nbr").count().where("count = 1")
    order = t.cafe_orders.where("catering_member_dw_id = -1").join(
        t.cafes.select("cafe_dw_id", "cafe_nbr"), "cafe_dw_id").join(
        single, "cafe_nbr", "left_semi").orderBy("cafe_ord_dw_id").first()
    unique = t.members.groupBy("catering_cust_nbr").count().where("count = 1")
    member = t.members.where("catering_member_dw_id > 0").join(
        unique, "catering_cust_nbr", "left_semi").orderBy("catering_member_dw_id").first()
    day = dt.date(order.day_dw_id // 10000, order.day_dw_id // 100 % 100, order.day_dw_id % 100)
    requests = spark.createDataFrame([
        (day, order.cafe_nbr, order.pos_ord_nbr, 123456789),          # unknown customer
        (day, 987654321, order.pos_ord_nbr, member.catering_cust_nbr),  # unknown cafe
        (day, order.cafe_nbr, 999999999, member.catering_cust_nbr),   # unknown ticket
        (day, order.cafe_nbr, order.pos_ord_nbr, member.catering_cust_nbr),
    ], REQUESTS)
    resolved = ops.resolve_sale_keys(requests, t.cafes, t.members)
    results, orders, lines = ops.reassign_client(
        t.cafe_orders, t.order_lines, resolved, "pos_ord_nbr",
        ["business_day", "cafe_nbr", "pos_ord_nbr", "cust_nbr"], "2025-07-01 12:00:00")
    on_key = t.cafe_orders.where(
        f"pos_ord_nbr = {order.pos_ord_nbr} and cafe_dw_id = {order.cafe_dw_id} "
        f"and day_dw_id = {order.day_dw_id}").count()
    codes = {(r.cafe_nbr, r.pos_ord_nbr, r.cust_nbr): r.result_code for r in results.collect()}
    assert codes == {
        (order.cafe_nbr, order.pos_ord_nbr, 123456789): -2,
        (987654321, order.pos_ord_nbr, member.catering_cust_nbr): -1,
        (order.cafe_nbr, 999999999, member.catering_cust_nbr): 0,
        (order.cafe_nbr, order.pos_ord_nbr, member.catering_cust_nbr): on_key,
    }
    moved = orders.where(f"pos_ord_nbr = {order.pos_ord_nbr} and cafe_dw_id = {order.cafe_dw_id} "
                         f"and day_dw_id = {order.day_dw_id}").collect()
    assert all(r.catering_member_dw_id == member.catering_member_dw_id for r in moved)
    assert all(r.version >= 1 and r.update_dttm == dt.datetime(2025, 7, 1, 12) for r in moved)
    assert orders.count() == t.cafe_orders.count() and lines.count() == t.order_lines.count()


def test_duplicated_customer_number_is_ambiguous(spark):
    members = spark.createDataFrame(
        [(1, 500, 1, None, "a", 0, None), (2, 500, 2, None, "b", 0, None)],
        "catering_member_dw_id bigint, catering_cust_nbr bigint, catering_member_dw_id_xref bigint, "
        "hub_cust_id string, member_name string, version bigint, update_dttm timestamp_ntz")
    cafes = spark.createDataFrame([(7, 100)], "cafe_dw_id bigint, cafe_nbr bigint")
    requests = spark.createDataFrame([(dt.date(2025, 1, 2), 100, 5, 500)], REQUESTS)
    row = ops.resolve_sale_keys(requests, cafes, members).first()
    assert row.resolve_code == -1 and row.catering_member_dw_id is None


def test_ticket_job_commits_both_facts(spark, sf001, workdir):
    from caterlink.operators.snapshots import SnapshotStore
    store = SnapshotStore(spark, f"{workdir}/store", base=sf001)
    corrections.reassign_client_by_ticket(spark, sf001, store=store)
    _, tables, _ = store.latest()
    assert {"cafe_orders", "order_lines", "audit", "correction_results"} <= set(tables)


def test_reassignment_push_is_not_repeated(spark, sf001, workdir):
    from caterlink.operators.snapshots import SnapshotStore
    from caterlink.plans import jobs
    store = SnapshotStore(spark, f"{workdir}/dcr", base=sf001)
    first = jobs.dcr_sales_sync(spark, sf001, store=store).count()
    assert first > 0
    flags = store.read("reassignments").where("sf_processed_flag = 1").count()
    assert flags >= 1
    assert jobs.dcr_sales_sync(spark, sf001, store=store).count() == 0
