"""The scheduled jobs that write: CRM feeds, warehouse corrections and merges.

Every job reads its inputs, computes the new tables, and commits them in one
``SnapshotStore`` manifest together with its checkpoint, error ledger and
audit rows, so a job either publishes all of its changes or none.  With no
store given, a job uses a fresh one under the session's checkpoint folder,
with the input tables as the base.

Pushes to the CRM are handed over as requests of bounded size (``operators.requests``)
and applied to the tables that mirror its records, of which only the partitions that
change are written.  A job that talks to a live endpoint instead passes its rows
through ``deliver_in_batches``, with the same keys, outcomes and failure handling.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caterlink.functions.columns import as_timestamp, number_to_text
from caterlink.operators import cafes as cafe_ops
from caterlink.operators import corrections as corr_ops
from caterlink.operators import merges as merge_ops
from caterlink.operators import sales as sale_ops
from caterlink.operators import state
from caterlink.operators import sync
from caterlink.operators.delivery import Sender, deliver_in_batches
from caterlink.operators.requests import BATCH_SIZES, hand_over, published, requests_path
from caterlink.operators.snapshots import SnapshotStore, partition_values
from caterlink.plans import cafes as cafe_plan
from caterlink.plans import corrections as corr_plan
from caterlink.plans.corrections import store_tables
from caterlink.plans import merges as merge_plan
from caterlink.plans import sales as sales_plan
from caterlink.schemas import ALL_TABLES, TABLE_DDL
from caterlink.sources.incremental import changed_since
from caterlink.sources.tables import Tables
from caterlink.sources.tables import load_star_schema as _load_star_schema

AS_OF = "2025-07-01 12:00:00"
SALES_FEED = "catering_sales_sync"       # job whose checkpoint the sales feed keeps
RECOVERED_SALES = "recovered sales"     # ledger entries that the member-number job sends again
MERGE_PROCESS_ID = 1802                 # audit process id of the merge job

CRM_DISCOUNTS = "id string, discount_id string, discount_code string, ccd_sales_number string, " \
    "discount_amount decimal(18,2), last_modified_date timestamp_ntz"
CRM_REASSIGNMENTS = "id string, reassignment_key string, reassignment_id bigint, " \
    "ccd_sales_number string, dest_to string, gross_loc_amt decimal(18,2), " \
    "last_modified_date timestamp_ntz"
CRM_MERGE_STATUSES = "id string, name string, status string, last_modified_date timestamp_ntz"


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every table read with its declared schema, with row and column counts."""
    return _load_star_schema(spark, root)


def _store(spark, root, store, label):
    return corr_plan.store_for(spark, root, store, label)


def _table(store: SnapshotStore, name: str, ddl: str) -> DataFrame:
    if store.has(name):
        return store.read(name)
    return store.spark.createDataFrame([], ddl)


def _data_clock(t: Tables):
    """The warehouse clock: the latest change time in the order fact."""
    return t.cafe_orders.agg(F.max("update_dttm")).first()[0]


# --- sales to the CRM -----------------------------------------------------------------------

def sale_assignments() -> dict:
    """Fields of a CRM sale that a sale record sets (keyed rows carry ``sale_key``)."""
    return {
        "name": F.concat(F.lit("Catering sale "), F.col("sale_key")),
        "close_date": F.to_date("transaction_dt"),
        "amount": F.col("pretax_sales_amt"),
        "total_sale_amount": F.col("total_amt"),
        "customer_hub_b_c_id": number_to_text("store_nbr"),
        "ccd_sales_number": F.col("sale_key"),
    }


def upsert_sales(target: DataFrame, rows: DataFrame, as_of):
    """Upsert sale records on the sale number (``transaction_num`` as text).

    Rows sharing a key collapse to one, fresh before replayed.  Returns
    ``(target, outcomes)`` with each outcome's JSON ``payload`` for the ledger.
    """
    order = [F.col("replayed")] if "replayed" in rows.columns else [F.lit(0)]
    keyed = rows.withColumn("sale_key", number_to_text("transaction_num"))
    one = sync.one_per_key(keyed, "sale_key", order + [F.col("cust_acct")])
    new_target, outcomes = sync.upsert_by_key(
        target, one, "sale_key", F.trim(F.col("ccd_sales_number")), sale_assignments(),
        entity="Opportunity", as_of=as_of)
    payloads = one.select(F.col("sale_key").alias("key"), F.to_json(F.struct(
        *[c for c in one.columns if c not in ("sale_key", "replayed")])).alias("payload"))
    return new_target, outcomes.join(payloads, "key", "left")


def sale_months(held: DataFrame, rows: DataFrame) -> list[int]:
    """The months of the CRM's sales that keyed sale records touch: where it holds them,
    and where they belong."""
    months = sync.touched_partitions(held, rows, "sale_key", F.trim("ccd_sales_number"), "close_month")
    new = partition_values(rows.select(F.to_date("transaction_dt").alias("close_date")), "close_month")
    return sorted({*months, *new})


def push_sales(store: SnapshotStore, rows: DataFrame, as_of):
    """Hand sale records to the CRM and upsert them into the months of its sales that
    they touch.  Returns the months as ``SnapshotStore.commit`` takes them, and the
    outcomes of ``upsert_sales``."""
    rows = rows.withColumn("sale_key", number_to_text("transaction_num")).checkpoint()
    months = sale_months(store.read("opportunities"), rows)
    target, outcomes = upsert_sales(store.read_parts("opportunities", "close_month", months),
                                    rows.drop("sale_key"), as_of)
    outcomes = outcomes.checkpoint()
    hand_over(outcomes.select("key", F.col("payload").alias("sale")), "key", outcomes, "Opportunity",
              requests_path(store))
    return ("close_month", months, target), outcomes


def sale_requests(spark: SparkSession, root: str, since=sales_plan.SINCE, start=sales_plan.START,
                  end=sales_plan.END, as_of=AS_OF, store: SnapshotStore | None = None) -> DataFrame:
    """Push the changed sales and return each record of each request that the CRM got:
    the request, its attempt and size, the sale number, and whether the CRM took it."""
    store = _store(spark, root, store, "sale-requests")
    outcomes = catering_sales_sync(spark, root, since, start, end, as_of, store)
    sent = published(spark, requests_path(store)).select(
        F.sha2(F.concat_ws(",", "records"), 256).alias("request_id"), "attempt",
        F.size("records").alias("request_size"), F.explode("records").alias("record"))
    return sent.select("request_id", "attempt", "request_size", F.get_json_object("record", "$.key").alias(
        "ccd_sales_number")).join(outcomes, "ccd_sales_number")


def deliver_sales(rows: DataFrame, send: Sender, max_attempts: int = 4) -> DataFrame:
    """Send sale records to a live CRM endpoint: one row per sale number (fresh
    before replayed), batches of 50, then whatever still fails again in
    batches of 20.  Returns ledger-ready outcomes with payloads."""
    order = [F.col("replayed")] if "replayed" in rows.columns else [F.lit(0)]
    keyed = rows.withColumn("sale_key", number_to_text("transaction_num"))
    one = sync.one_per_key(keyed, "sale_key", order + [F.col("cust_acct")]).checkpoint()
    first = deliver_in_batches(one, send, "sale_key", BATCH_SIZES[0], max_attempts).checkpoint()
    failed = one.join(first.where(~F.col("success")).select(F.col("key").alias("sale_key")),
                      "sale_key", "left_semi")
    second = deliver_in_batches(failed, send, "sale_key", BATCH_SIZES[1],
                                max_attempts).checkpoint()
    final = first.join(second.select("key"), "key", "left_anti").unionByName(second)
    payloads = one.select(F.col("sale_key").alias("key"), F.to_json(F.struct(
        *[c for c in one.columns if c not in ("sale_key", "replayed")])).alias("payload"))
    return sync.delivery_outcomes(final).join(payloads, "key", "left")


def stored_sales(ledger: DataFrame, entity: str = RECOVERED_SALES) -> DataFrame:
    """Sale rows rebuilt from the ledger's stored payloads, for replay."""
    schema = ("store_nbr bigint, total_amt decimal(18,2), pretax_sales_amt decimal(18,2), "
              "net_loc_amt decimal(18,2), pos_net_amt decimal(18,2), tax_amt decimal(18,2), "
              "delivery_amt decimal(18,2), gratuity_amt decimal(18,2), "
              "loc_total_amt decimal(18,2), loc_pretax_sales_amt decimal(18,2), "
              "loc_pos_net_amt decimal(18,2), loc_tax_amt decimal(18,2), "
              "loc_delivery_amt decimal(18,2), loc_gratuity_amt decimal(18,2), "
              "pick_dlvry string, other_info string, cust_acct bigint, pos_cust_acct bigint, "
              "pos_on_acct_nbr string, transaction_dt string, emp_nbr bigint, "
              "transaction_num bigint, src_desc string, pos_ord_num bigint, "
              "loy_card_nbr string, src_sys_ord_nbr string, business_day date")
    return ledger.where(F.col("entity") == entity).select(
        F.from_json("payload", schema).alias("p")).select("p.*")


def catering_sales_sync(spark: SparkSession, root: str, since=sales_plan.SINCE,
                        start=sales_plan.START, end=sales_plan.END, as_of=AS_OF,
                        store: SnapshotStore | None = None,
                        send: Sender | None = None) -> DataFrame:
    """Push changed catering sales to the CRM sales object, with ledger and checkpoint.

    With ``send`` the sales go to a live endpoint in batches (``deliver_sales``)
    and the CRM table is not written; otherwise see ``push_sales``.
    """
    store = _store(spark, root, store, "catering-sales-sync")
    t = store_tables(spark, root, store)

    def body(last):
        return send_sales(store, sale_ops.catering_sales_by_date(
            t.cafe_orders, t.cafes, t.members, t.wh_codes, last or since, start, end), as_of, send)[:2]

    state.run_incremental(store, SALES_FEED, lambda: _data_clock(t), body)
    return store.read("sales_sync_outcomes")


def send_sales(store: SnapshotStore, rows: DataFrame, as_of, send: Sender | None = None):
    """Send sale records and keep failures in the ledger.  Returns the tables and the
    partitions that the run has to commit, and the outcomes."""
    written = {}
    if send is None:
        written["opportunities"], outcomes = push_sales(store, rows, as_of)
    else:
        outcomes = deliver_sales(rows, send).checkpoint()
    ledger, _ = state.update_error_ledger(_table(store, "error_ledger", state.LEDGER_SCHEMA),
                                          outcomes, "sales", as_of)
    return {"error_ledger": ledger, "sales_sync_outcomes": outcomes.select(
        F.col("key").alias("ccd_sales_number"), "action", "success")}, written, outcomes


def sales_sync_catch_up(spark: SparkSession, root: str, since=sales_plan.SINCE, days: int = 30,
                        start=sales_plan.START, end=sales_plan.END,
                        store: SnapshotStore | None = None) -> DataFrame:
    """Make up for the daily sales runs that an outage kept from starting.

    One run for each midnight after ``since``, in order, sends what had changed by then.
    Each commits its checkpoint, so a catch-up that stops goes on with the first run that
    is missing, and the daily feed goes on after the last.  The sales of all missing runs
    are extracted once.  Returns for each run how many sales it sent, how many of them the
    run before had sent too, and what became of them.
    """
    store = _store(spark, root, store, "sales-catch-up")
    t = store_tables(spark, root, store)
    first = as_timestamp(since)
    last = max(first, state.last_run(store, SALES_FEED) or first)
    missing = [at for at in (first + timedelta(days=n + 1) for n in range(days)) if at > last]
    if missing:
        changed = changed_since(t.cafe_orders, "update_dttm", last, missing[-1])
        sold = sale_ops.eligible_orders(changed, t.cafes, t.members, t.wh_codes, start, end)
        sold = sold.select(*sale_ops.sale_columns(sold), "update_dttm").checkpoint()
        store.divide("opportunities", "close_month", sale_months(
            store.read("opportunities"), sold.withColumn("sale_key", number_to_text("transaction_num"))))
    for at in missing:
        def body(before):
            before = before or first
            rows = changed_since(sold, "update_dttm", before, at)
            tables, written, outcomes = send_sales(store, rows.drop("update_dttm"), at)
            again = rows.where(F.col("update_dttm") <= F.lit(before)).select(
                number_to_text("transaction_num").alias("key"), F.lit(True).alias("again")).distinct()
            count = lambda action: F.count_if(F.col("action") == action)
            counts = outcomes.join(again, "key", "left").agg(
                F.count("*").alias("extracted"), F.count("again").alias("repeated"),
                count("insert").alias("inserted"), count("update").alias("updated"), count("fail").alias("failed"))
            day = int(f"{at:%Y%m%d}")
            written["sales_sync_runs"] = ("run_day", [day], counts.select(
                F.lit(at).alias("run_at"), F.lit(before).alias("since"), "*", F.lit(day).alias("run_day")))
            return tables, written

        state.run_incremental(store, SALES_FEED, lambda: at, body)
    return store.read("sales_sync_runs").drop("run_day")


def member_number_sync(spark: SparkSession, root: str, since=sales_plan.SINCE,
                       start=sales_plan.START, end=sales_plan.END, as_of=AS_OF,
                       store: SnapshotStore | None = None,
                       send: Sender | None = None) -> DataFrame:
    """Recover the customer of placeholder Catering 3.0 sales, push them to the CRM,
    correct both facts and advance the checkpoint, all in one commit.

    With ``send`` the sales go to a live endpoint (batches of 50, then failures
    again in batches of 20); otherwise see ``push_sales``.  The warehouse is
    corrected even for sales the CRM refused.
    """
    store = _store(spark, root, store, "member-number-sync")
    t = store_tables(spark, root, store)

    def body(last):
        fresh = sale_ops.cat30_sales_by_date(t.cafe_orders, t.cafes, t.members, t.wh_codes,
                                             last or since, start, end)
        ledger = _table(store, "error_ledger", state.LEDGER_SCHEMA)
        rows = state.with_replayed_errors(fresh, stored_sales(ledger)).checkpoint()
        written = {}
        if send is None:
            written["opportunities"], outcomes = push_sales(store, rows, as_of)
        else:
            outcomes = deliver_sales(rows, send)
        ledger, _ = state.update_error_ledger(ledger, outcomes, RECOVERED_SALES, as_of)
        requests = rows.select(*corr_plan.ORDER_ID_REQUEST).distinct()
        resolved = corr_plan.resolved_order_id_requests(t, requests).checkpoint()
        days = corr_ops.touched_days(resolved)
        results, orders, lines = corr_ops.reassign_client(
            store.read("cafe_orders"), store.read("order_lines"), resolved, "cafe_ord_dw_id",
            corr_plan.ORDER_ID_REQUEST, as_of, days)
        out = results.select("transaction_num", "cust_acct", "store_nbr", "business_day",
                             "result_code")
        return ({"error_ledger": ledger, "member_sync_results": out},
                {**written, "cafe_orders": ("day_dw_id", days, orders),
                 "order_lines": ("day_dw_id", days, lines)})

    state.run_incremental(store, "member_number_sync", lambda: _data_clock(t), body)
    return store.read("member_sync_results")


def daily_sales_cycle(spark: SparkSession, root: str, as_of=AS_OF, store: SnapshotStore | None = None) -> DataFrame:
    """Recover the customers of placeholder sales and correct the warehouse, then send every
    changed sale with its real customer to the CRM.  One row per sale sent; the customer
    is null where several were recovered for one sale, as any of them may remain."""
    store = _store(spark, root, store, "daily-sales")
    recovered = member_number_sync(spark, root, as_of=as_of, store=store).where("result_code = 1").groupBy(
        F.col("transaction_num").cast("string").alias("ccd_sales_number")).agg(F.count("*").alias("customers"))
    sent = catering_sales_sync(spark, root, as_of=as_of, store=store)
    t = store_tables(spark, root, store)
    customers = t.cafe_orders.select(number_to_text("cafe_ord_dw_id").alias("ccd_sales_number"), "catering_member_dw_id").join(
        sent, "ccd_sales_number").join(t.members.select(
            "catering_member_dw_id", F.col("catering_cust_nbr").alias("cust_acct")), "catering_member_dw_id")
    return customers.join(recovered, "ccd_sales_number", "left").select(
        "ccd_sales_number", F.col("customers").isNotNull().alias("corrected"),
        F.when(F.coalesce("customers", F.lit(1)) == 1, F.col("cust_acct")).alias("cust_acct"), "action", "success")


def discount_feed_sync(spark: SparkSession, root: str, since=sales_plan.SINCE,
                       until=sales_plan.UNTIL, start=sales_plan.START, end=sales_plan.END,
                       as_of=AS_OF, store: SnapshotStore | None = None) -> DataFrame:
    """Upsert discount lines into the CRM on the discount id (sale id and code;
    amounts of one sale and code are summed), keeping failures in the ledger."""
    store = _store(spark, root, store, "discount-feed-sync")
    t = store_tables(spark, root, store)
    lines = sale_ops.discounts_by_date(t.order_lines, t.wh_codes, since, until, start, end)
    target, outcomes = sync.upsert_discounts(_table(store, "crm_discounts", CRM_DISCOUNTS),
                                             lines, as_of)
    outcomes = outcomes.withColumn("payload", F.lit(None).cast("string")).checkpoint()
    ledger, _ = state.update_error_ledger(_table(store, "error_ledger", state.LEDGER_SCHEMA),
                                          outcomes, "discounts", as_of)
    store.commit({"crm_discounts": target, "error_ledger": ledger,
                  "discount_outcomes": outcomes.drop("errors", "payload")},
                 {"job": "discount_feed_sync"})
    return store.read("discount_outcomes")


def dcr_sales_sync(spark: SparkSession, root: str, as_of=AS_OF,
                   store: SnapshotStore | None = None) -> DataFrame:
    """Send warehouse-done reassignments to the CRM, then mark the sent ones."""
    store = _store(spark, root, store, "dcr-sales-sync")
    t = store_tables(spark, root, store)
    rows = sale_ops.dcr_sales_to_process(t.reassignments, t.cafe_orders, t.cafes).withColumn(
        "reassignment_key", F.concat_ws("-", number_to_text("reassignment_id"),
                                        number_to_text("cafe_ord_dw_id")))
    target, outcomes = sync.upsert_by_key(
        _table(store, "crm_sale_reassignments", CRM_REASSIGNMENTS), rows, "reassignment_key",
        F.col("reassignment_key"),
        {"reassignment_key": F.col("reassignment_key"),
         "reassignment_id": F.col("reassignment_id"),
         "ccd_sales_number": number_to_text("cafe_ord_dw_id"), "dest_to": F.col("dest_to"),
         "gross_loc_amt": F.col("gross_loc_amt")}, entity="SaleReassignment", as_of=as_of)
    outcomes = outcomes.checkpoint()
    sent = rows.join(outcomes.where("success").select(F.col("key").alias("reassignment_key")),
                     "reassignment_key", "left_semi")
    marked, count = corr_plan.marked_requests(store, sent)
    result = rows.join(outcomes.select(F.col("key").alias("reassignment_key"), "action",
                                       "success"), "reassignment_key").select(
        "reassignment_id", "cafe_ord_dw_id", "action", "success")
    store.commit({"crm_sale_reassignments": target, "dcr_sync_results": result},
                 {"job": "dcr_sales_sync", "marked": count}, {"reassignments": marked})
    return store.read("dcr_sync_results")


# --- cafes to the CRM ----------------------------------------------------------------------

def cafe_feed_sync(spark: SparkSession, root: str, as_of=cafe_plan.AS_OF,
                   store: SnapshotStore | None = None) -> DataFrame:
    """Upsert the live cafe feed into the CRM cafes on the cafe number."""
    store = _store(spark, root, store, "cafe-feed-sync")
    t = store_tables(spark, root, store)
    feed = cafe_ops.cafe_data(t.cafes, t.wh_codes, t.staff_spans, as_of)
    target, outcomes = sync.upsert_cafes(store.read("crm_cafes"), feed, as_of)
    outcomes = outcomes.checkpoint()
    counts = sync.outcome_counts(outcomes, "cafes")
    store.commit({"crm_cafes": target, "cafe_sync_outcomes": outcomes.select(
        F.col("key").alias("caf_number"), "action", "success"), "cafe_sync_counts": counts},
        {"job": "cafe_feed_sync"})
    return store.read("cafe_sync_outcomes")


def dead_cafe_cleanup(spark: SparkSession, root: str, as_of=cafe_plan.AS_OF,
                      store: SnapshotStore | None = None) -> DataFrame:
    """Delete from the CRM the cafes recently marked dead; returns the deleted records."""
    store = _store(spark, root, store, "dead-cafe-cleanup")
    t = store_tables(spark, root, store)
    dead = cafe_ops.dead_cafes(t.cafes, t.wh_codes, t.staff_spans, as_of).select(
        number_to_text("cafe_nbr").alias("dead_nbr")).distinct()
    kept, doomed = sync.delete_dead_cafes(store.read("crm_cafes"), dead)
    doomed = doomed.checkpoint()
    store.commit({"crm_cafes": kept, "deleted_cafes": doomed}, {"job": "dead_cafe_cleanup"})
    return store.read("deleted_cafes")


# --- merges -----------------------------------------------------------------------------------

def process_merge_requests(spark: SparkSession, root: str, as_of=merge_plan.AS_OF,
                           load_id: int = merge_plan.LOAD_ID,
                           store: SnapshotStore | None = None) -> DataFrame:
    """Claim the queue, replay every pending merge, rewrite members, orders, lines
    and the queue in one commit, and return the settled names with counts."""
    store = _store(spark, root, store, "merge-requests")
    t = Tables(spark, root, {n: store.read(n) for n in
                             ("member_merges", "members", "cafe_orders", "order_lines")})
    claimed = merge_ops.claim_merge_requests(t.member_merges)
    store.commit({"member_merges": claimed}, {"job": "claim_merge_requests"})
    claimed = store.read("member_merges")
    resolved = merge_ops.resolve_merge_members(merge_ops.pending_requests(claimed),
                                               t.members).checkpoint()
    merges = merge_ops.replay_merges(resolved, t.members)
    at = F.lit(as_timestamp(as_of))

    changed = merge_ops.apply_member_merges(t.members, merges, as_of).select(
        "catering_member_dw_id", F.col("catering_member_dw_id_xref").alias("_x"), F.col("version").alias("_v")).checkpoint()
    # Members, orders and lines change only in the id ranges and on the business days of what merges touch.
    ranges = partition_values(changed, "member_range")
    members = store.read_parts("members", "member_range", ranges).join(changed, "catering_member_dw_id", "left").select(*[
        F.coalesce("_x", c).alias(c) if c == "catering_member_dw_id_xref"
        else F.coalesce("_v", c).alias(c) if c == "version"
        else F.when(F.col("_v").isNotNull(), at).otherwise(F.col(c)).alias(c)
        if c == "update_dttm" else F.col(c) for c in t.members.columns])

    moves = merge_ops.order_moves(t.cafe_orders, merges).checkpoint()
    shared = merge_ops.shared_ticket_moves(moves, merges)
    moved_lines = merge_ops.line_moves(t.order_lines, merge_ops.ticket_moves(moves, shared)).checkpoint()
    days = partition_values(moves, "day_dw_id")
    orders = store.read_parts("cafe_orders", "day_dw_id", days).join(
        moves.select("cafe_ord_dw_id", F.col("catering_member_dw_id").alias("_m")), "cafe_ord_dw_id", "left").select(*[
        F.coalesce("_m", c).alias(c) if c == "catering_member_dw_id" else F.col(c)
        for c in t.cafe_orders.columns])

    line_new = merge_ops.merged_line_members(moved_lines, as_of)
    lines = store.read_parts("order_lines", "day_dw_id", days).join(line_new.select(
        "cafe_ord_line_item_dw_id", F.col("catering_member_dw_id").alias("_m"),
        F.col("version_increase").alias("_dv")), "cafe_ord_line_item_dw_id", "left").select(*[
            F.coalesce("_m", c).alias(c) if c == "catering_member_dw_id"
            else (F.col(c) + F.coalesce("_dv", F.lit(0))).alias(c) if c == "version"
            else F.when(F.col("_dv").isNotNull(), at).otherwise(F.col(c)).alias(c)
            if c == "update_dttm" else F.col(c) for c in t.order_lines.columns])

    settled = merge_ops.settle_merge_status(resolved, as_of, load_id)
    queue = merge_ops.settled_queue(claimed, settled)

    counts = merge_ops.changes_per_name(resolved, merges, t.members, moves, shared, moved_lines)
    summary = settled.select("merge_seq", "status").join(counts, "merge_seq")
    audit = state.append_audit(store, spark.createDataFrame(
        [(load_id, MERGE_PROCESS_ID, False, as_timestamp(as_of))],
        "load_id long, process_id int, failed boolean, logged_at timestamp_ntz"))
    store.commit({"member_merges": queue, "merge_summary": summary},
                 {"job": "process_merge_requests", "load_id": load_id},
                 partitions={"members": ("member_range", ranges, members), "cafe_orders": ("day_dw_id", days, orders),
                             "order_lines": ("day_dw_id", days, lines), "audit": audit})
    return store.read("merge_summary")


def merge_status_sync(spark: SparkSession, root: str, since=merge_plan.SINCE, as_of=AS_OF,
                      store: SnapshotStore | None = None) -> DataFrame:
    """Publish changed merge statuses to the CRM keyed on the merge name, then
    advance the checkpoint."""
    store = _store(spark, root, store, "merge-status-sync")
    t = store_tables(spark, root, store)

    def body(last):
        feed = merge_ops.merge_status_feed(t.member_merges, last or since)
        target, outcomes = sync.upsert_merge_statuses(
            _table(store, "crm_merge_statuses", CRM_MERGE_STATUSES), feed, as_of)
        return {"crm_merge_statuses": target,
                "merge_status_counts": sync.outcome_counts(outcomes, "merge_statuses")}

    state.run_incremental(store, "merge_status_sync",
                          lambda: t.member_merges.agg(F.max("update_dttm")).first()[0], body)
    return store.read("crm_merge_statuses").select("name", "status")



# --- the same results in SQL -------------------------------------------------------------

CATERING_SALES_SYNC_SQL = f"""
WITH s AS ({sales_plan.CATERING_SALES_BY_DATE_SQL}),
keys AS (SELECT DISTINCT CAST(transaction_num AS VARCHAR) AS k FROM s),
m AS (SELECT trim(ccd_sales_number) AS k, count(*) AS n FROM opportunities
      WHERE ccd_sales_number IS NOT NULL GROUP BY 1)
SELECT keys.k AS ccd_sales_number,
       CASE WHEN m.n IS NULL THEN 'insert' WHEN m.n = 1 THEN 'update' ELSE 'fail' END AS action,
       (m.n IS NULL OR m.n = 1) AS success
FROM keys LEFT JOIN m USING (k)"""

SALES_SYNC_CATCH_UP_SQL = f"""
WITH runs AS (SELECT run_at, run_at - INTERVAL 1 DAY AS since
              FROM generate_series(TIMESTAMP '2025-06-02', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) r(run_at)),
sent AS (SELECT run_at, s.transaction_num AS sale, bool_or(s.update_dttm <= since) AS again
         FROM ({sales_plan.CATERING_SALES_BY_DATE_SQL.replace("SELECT", "SELECT o.update_dttm,", 1)}) s
         JOIN runs ON s.update_dttm BETWEEN since - INTERVAL 1 HOUR AND run_at GROUP BY ALL),
held AS (SELECT trim(ccd_sales_number) AS k, count(*) AS n FROM opportunities GROUP BY 1),
done AS (SELECT sent.*, CASE WHEN n > 1 THEN 'fail' WHEN n = 1 THEN 'update'
           WHEN run_at = min(run_at) OVER (PARTITION BY sale) THEN 'insert' ELSE 'update' END AS action
         FROM sent LEFT JOIN held ON k = CAST(sale AS VARCHAR))
SELECT runs.run_at, since, count(sale) AS extracted, count(*) FILTER (WHERE again) AS repeated,
       count(*) FILTER (WHERE action = 'insert') AS inserted, count(*) FILTER (WHERE action = 'update') AS updated,
       count(*) FILTER (WHERE action = 'fail') AS failed
FROM runs LEFT JOIN done USING (run_at) GROUP BY ALL"""

CAFE_FEED_SYNC_SQL = f"""
WITH s AS ({cafe_plan.CAFE_DATA_SQL}),
keys AS (SELECT DISTINCT CAST(cafe_nbr AS VARCHAR) AS k FROM s),
m AS (SELECT trim(caf_number) AS k, count(*) AS n FROM crm_cafes
      WHERE caf_number IS NOT NULL GROUP BY 1)
SELECT keys.k AS caf_number,
       CASE WHEN m.n IS NULL THEN 'insert' WHEN m.n = 1 THEN 'update' ELSE 'fail' END AS action,
       (m.n IS NULL OR m.n = 1) AS success
FROM keys LEFT JOIN m USING (k)"""

DEAD_CAFE_CLEANUP_SQL = f"""
SELECT id, caf_number FROM crm_cafes
WHERE trim(caf_number) IN (SELECT CAST(cafe_nbr AS VARCHAR) FROM ({cafe_plan.DEAD_CAFES_SQL}))"""

_ORDER_ID_RESULTS_SQL = """
WITH req AS (
  SELECT DISTINCT business_day, store_nbr, transaction_num, cust_acct
  FROM ({cat30})),
cafe_n AS (SELECT cafe_nbr, count(*) AS n, min(cafe_dw_id) AS id FROM cafes GROUP BY 1),
mem_n AS (SELECT catering_cust_nbr, count(*) AS n FROM members GROUP BY 1),
coded AS (
  SELECT r.*, c.id AS cafe_id,
         CASE WHEN m.n IS NULL THEN -2
              WHEN coalesce(c.n, 0) <> 1 OR m.n <> 1 THEN -1 ELSE 0 END AS code
  FROM req r LEFT JOIN cafe_n c ON c.cafe_nbr = r.store_nbr
  LEFT JOIN mem_n m ON m.catering_cust_nbr = r.cust_acct)
SELECT {columns},
       CAST(CASE WHEN code < 0 THEN code ELSE (
         SELECT count(*) FROM cafe_orders o
         WHERE o.cafe_ord_dw_id = coded.transaction_num AND o.cafe_dw_id = coded.cafe_id
           AND o.day_dw_id = CAST(strftime(coded.business_day, '%Y%m%d') AS BIGINT)) END
         AS INTEGER) AS result_code
FROM coded"""

MEMBER_NUMBER_SYNC_SQL = _ORDER_ID_RESULTS_SQL.format(
    cat30=sales_plan.CAT30_SALES_BY_DATE_SQL,
    columns="coded.transaction_num, coded.cust_acct, coded.store_nbr, coded.business_day")

REASSIGN_CLIENT_BY_ORDER_ID_SQL = _ORDER_ID_RESULTS_SQL.format(
    cat30=sales_plan.CAT30_SALES_BY_DATE_SQL,
    columns="coded.business_day, coded.store_nbr, coded.transaction_num, coded.cust_acct")

# The CRM discount and reassignment objects start empty, so every key is inserted
# with the id derived from entity and key.
DISCOUNT_FEED_SYNC_SQL = f"""
SELECT DISTINCT CAST(sale_dw_id AS VARCHAR) || '-' || discount_code AS key,
       'insert' AS action, true AS success,
       upper(substr(sha256('Discount|' || CAST(sale_dw_id AS VARCHAR) || '-' || discount_code),
                    1, 18)) AS id
FROM ({sales_plan.DISCOUNTS_BY_DATE_SQL})"""

DCR_SALES_SYNC_SQL = f"""
SELECT reassignment_id, cafe_ord_dw_id, 'insert' AS action, true AS success
FROM ({sales_plan.DCR_SALES_TO_PROCESS_SQL})"""

LOAD_STAR_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"CAST({len(TABLE_DDL[name].split(', '))} AS INTEGER) AS column_count FROM {name}"
    for name in ALL_TABLES)
