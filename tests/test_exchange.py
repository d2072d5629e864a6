import pytest
from pyspark.sql import functions as F

from caterlink.operators import consistency, crm_records, sync
from caterlink.operators.snapshots import SnapshotStore
from caterlink.plans import corrections, exchange, jobs
from caterlink.sources.tables import Tables
from tests.oracle import assert_same

AS_OF = "2025-07-01 12:00:00"
CLIENT_COLUMNS = ["ccd_account_number", "object", "customer_hub_id", "former_crm_id", "action", "success"]


@pytest.mark.parametrize("name", ["cafe_feed_payload", "discount_feed", "reassignment_feed",
                                  "activity_feed", "bonus_log_cleanup", "bonus_period_update", "merge_request_intake",
                                  "crm_sales_reconciliation", "order_line_drift"])
@pytest.mark.parametrize("scale", ["sf001", "sf01", "odd"])
def test_matches_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    assert assert_same(getattr(exchange, name)(spark, root), root,
                       getattr(exchange, name.upper() + "_SQL")) > 0


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_client_feed(spark, workdir, scale, request):
    root = request.getfixturevalue(scale)
    store = SnapshotStore(spark, workdir, base=root)
    first = exchange.client_feed(spark, root, AS_OF, store)
    assert_same(first, root, exchange.CLIENT_FEED_SQL, CLIENT_COLUMNS)
    created = first.where("action = 'create'")
    old = Tables(spark, root).crm_records
    assert created.count() == created.select("crm_id").distinct().count() > 0
    assert created.where("crm_id IS NULL").count() == 0
    assert created.join(old, created.crm_id == old.id).count() == 0
    records = store.read("crm_records")
    assert records.count() == records.select("id").distinct().count()
    assert created.join(records, created.crm_id == records.id, "left_anti").count() == 0
    again = exchange.client_feed(spark, root, "2025-07-02 12:00:00", store)
    assert again.where("action = 'create' OR action = 'delete' AND success").count() == 0


@pytest.mark.parametrize("feed", ["discount_feed", "activity_feed"])
def test_second_run_updates_what_the_first_inserted(spark, workdir, sf01, feed):
    store = SnapshotStore(spark, workdir, base=sf01)
    run = getattr(exchange, feed)
    before = {(r[0], r.action) for r in run(spark, sf01, store=store).collect()}
    after = {(r[0], r.action) for r in run(spark, sf01, store=store).collect()}
    assert after == {(key, "update" if action == "insert" else action) for key, action in before}


def test_deleted_logs_and_sent_reassignments_are_not_done_twice(spark, workdir, sf01):
    store = SnapshotStore(spark, workdir, base=sf01)
    deleted = exchange.bonus_log_cleanup(spark, sf01, store).where("success").select("crm_id").distinct()
    assert store.read("crm_records").count() == Tables(spark, sf01).crm_records.count() - deleted.count()
    assert exchange.bonus_log_cleanup(spark, sf01, store).where("success").count() == 0
    assert exchange.reassignment_feed(spark, sf01, store=store).count() > 0
    assert exchange.reassignment_feed(spark, sf01, store=store).count() == 0


def test_copies_of_a_line_are_one_row(spark):
    keys = "cafe_ord_dw_id long, day_dw_id long, cafe_dw_id long, pos_ord_nbr long, catering_member_dw_id long, " \
        "std_ord_status_dw_id long, ord_dest_dw_id long"
    orders = spark.createDataFrame([(1, 1, 1, 1, 5, 1, 1)], keys)
    lines = spark.createDataFrame([(10, 1, 1, 1, 1, 5, 1, 1), (10, 1, 1, 1, 1, 6, 1, 1), (11, 1, 1, 1, 1, 5, 1, 1)],
                                  "cafe_ord_line_item_dw_id long, " + keys)
    found = consistency.order_line_drift(orders, lines).collect()
    assert [(r.cafe_ord_line_item_dw_id, r.copies, r.member_differs, r.dest_differs) for r in found] == [(10, 2, True, False)]


def test_unknown_bonus_period_stops_the_job(spark, workdir, sf001):
    changes = Tables(spark, sf001).crm_changes
    gone = changes.where("record_type = 'PERIOD'").limit(1).withColumn("crm_id", F.lit("GONE"))
    store = SnapshotStore(spark, workdir, base=sf001)
    store.commit({"crm_changes": changes.unionByName(gone)})
    with pytest.raises(sync.WriteFailed, match="GONE"):
        exchange.bonus_period_update(spark, sf001, store)
    assert not store.has("crm_records")


def test_live_endpoint_gets_each_row_once_in_bounded_batches(spark):
    """The receiver is made up: it refuses every batch of more than 50 rows and key 7."""
    def receive(batch):
        fits = len(batch) <= 50
        return [(fits and row["k"] != "7", None, "REFUSED", "no") for row in batch]

    records = spark.createDataFrame(
        [("a", "Task", "1"), ("b", "Task", "2"), ("c", "Task", "2"), ("d", "Event", "3")],
        "id string, object_type string, external_id string").withColumn(
        "last_modified_date", F.lit(None).cast("timestamp_ntz"))
    rows = spark.range(1, 181).select(F.col("id").cast("string").alias("k"))
    written, outcomes = crm_records.upsert_records(records, rows, "k", "Task", AS_OF, receive)
    failed = {r.key: r.errors[0].code for r in outcomes.where("not success").collect()}
    assert failed == {"2": "DUPLICATE_EXTERNAL_ID", "7": "REFUSED"}
    assert outcomes.count() == 180
    assert written.count() == 4 + 180 - 3      # 1 is updated, 2 and 7 fail


def test_merge_cycle_publishes_what_the_queue_settled(spark, workdir, sf01):
    store = SnapshotStore(spark, workdir, base=sf01)
    published = {r.name: r.status for r in exchange.customer_merge_cycle(spark, sf01, store=store).collect()}
    intake = store.read("merge_intake").collect()
    assert {r.name for r in intake if not r.queued}.isdisjoint(published)
    numbers = {r[0] for r in Tables(spark, sf01).members.groupBy("catering_cust_nbr").count()
               .where("count = 1").select("catering_cust_nbr").collect()}
    uses = {r[0]: r[1] for r in store.read("member_merges").groupBy("merge_seq").count().collect()}
    for r in intake:
        if r.queued and uses[r.name] == 1 and {r.merged_ccd, r.survivor_ccd} <= numbers:
            assert published[r.name] == "Success"
    assert {published[r.name] for r in intake if r.queued} <= {"Success", "FAIL1-1"}
    refused = store.read("error_ledger").where("entity = 'merges'").collect()
    assert {r.key for r in refused} == {r.name for r in intake if not r.queued}


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_merges_are_applied_once(spark, scale, request):
    root = request.getfixturevalue(scale)
    rows = exchange.merge_rerun(spark, root).collect()
    done = [r for r in rows if r.first_status != "FAIL1"]
    assert done and len({r.merge_seq for r in rows}) == len(rows)
    assert all(r.second_status == r.first_status for r in done)
    assert all((r.members_repointed, r.orders_moved, r.lines_moved) == (0, 0, 0) for r in done)


def test_audit_trail_names_step_and_reason(spark, workdir, sf01):
    store = SnapshotStore(spark, workdir, base=sf01)
    sql = corrections.audit_trail_sql(corrections.REASSIGN_CLIENT_BY_TICKET_SQL,
                                      jobs.REASSIGN_CLIENT_BY_ORDER_ID_SQL)
    columns = ["process_id", "business_day", "cafe_nbr", "sale_nbr", "cust_nbr", "result_code",
               "error_step", "error_text"]
    for _ in range(2):
        n = assert_same(corrections.correction_audit_trail(spark, sf01, store=store), sf01, sql, columns)
    assert store.read("audit").select("load_id").distinct().count() == 2 * n
