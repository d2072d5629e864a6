import pytest
from pyspark.sql import functions as F

from caterlink.operators.snapshots import SnapshotStore
from caterlink.plans import compare, corrections, jobs, sales
from tests.oracle import assert_same

JOBS = [
    (jobs.catering_sales_sync, jobs.CATERING_SALES_SYNC_SQL),
    (jobs.cafe_feed_sync, jobs.CAFE_FEED_SYNC_SQL),
    (jobs.dead_cafe_cleanup, jobs.DEAD_CAFE_CLEANUP_SQL),
    (jobs.discount_feed_sync, jobs.DISCOUNT_FEED_SYNC_SQL),
    (jobs.dcr_sales_sync, jobs.DCR_SALES_SYNC_SQL),
    (jobs.member_number_sync, jobs.MEMBER_NUMBER_SYNC_SQL),
    (corrections.reassign_client_by_order_id, jobs.REASSIGN_CLIENT_BY_ORDER_ID_SQL),
    (corrections.corrected_order_facts, corrections.CORRECTED_ORDER_FACTS_SQL),
    (jobs.load_star_schema, jobs.LOAD_STAR_SCHEMA_SQL),
    (compare.extract_by_query, compare.EXTRACT_BY_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_results_match_sql(spark, job, sql, scale, request):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_daily_cycle_sends_corrected_customers(spark, workdir, scale, request):
    root = request.getfixturevalue(scale)
    store = SnapshotStore(spark, workdir, base=root)
    found = {int(r.ccd_sales_number): r for r in jobs.daily_sales_cycle(spark, root, store=store).collect()}
    before = {r.transaction_num: r.cust_acct for r in sales.catering_sales_by_date(spark, root).collect()}
    results = store.read("member_sync_results").where("result_code = 1").collect()
    recovered = {}
    for r in results:
        recovered.setdefault(r.transaction_num, []).append(r.cust_acct)
    assert recovered and set(found) == set(before)
    for sale, row in found.items():
        customers = recovered.get(sale, [before[sale]])
        assert row.cust_acct == (customers[0] if len(customers) == 1 else None)
        assert row.corrected == (sale in recovered) and row.success == (row.action != "fail")
    assert all(found[sale].action != "insert" for sale in recovered)      # the first job sent them


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_catch_up_goes_on_after_a_stop(spark, workdir, scale, request, monkeypatch):
    root = request.getfixturevalue(scale)
    send, runs = jobs.send_sales, []

    def stops_once(store, rows, as_of):
        runs.append(as_of)
        if len(runs) == 4:
            raise ConnectionError("the CRM is away")
        return send(store, rows, as_of)

    monkeypatch.setattr(jobs, "send_sales", stops_once)
    store = SnapshotStore(spark, workdir, base=root)
    with pytest.raises(ConnectionError):
        jobs.sales_sync_catch_up(spark, root, days=6, store=store)
    assert store.read("sales_sync_runs").count() == 3
    first_runs = f"SELECT * FROM ({jobs.SALES_SYNC_CATCH_UP_SQL}) WHERE run_at <= TIMESTAMP '2025-06-07'"
    assert_same(jobs.sales_sync_catch_up(spark, root, days=6, store=store), root, first_runs)
    assert len(runs) == 7 and runs[3] == runs[4] and runs[:4] + runs[5:] == sorted(set(runs))
    numbers = store.read("opportunities").groupBy(F.trim("ccd_sales_number").alias("k")).count()
    before = SnapshotStore(spark, f"{workdir}/none", base=root).read("opportunities")
    assert numbers.where("k is not null and count > 1").count() == before.groupBy(
        F.trim("ccd_sales_number").alias("k")).count().where("k is not null and count > 1").count()
