"""Jobs that exchange customer, activity, discount and merge records with the CRM,
and checks that both sides agree.

Each job commits the CRM tables it writes together with its outcomes and error
ledger, and returns the outcomes.  Those taking ``send`` pass their rows to a live
endpoint in batches of 50 and write only what it accepts.  Each ``*_SQL`` constant
states a result in plain SQL over the tables registered as views; the tests compare
the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caterlink.functions.columns import number_to_text
from caterlink.operators import cafes as cafe_ops
from caterlink.operators import consistency, crm_records, state, sync
from caterlink.operators import merges as merge_ops
from caterlink.operators import sales as sale_ops
from caterlink.operators.delivery import Sender
from caterlink.operators.requests import hand_over, requests_path
from caterlink.operators.snapshots import SnapshotStore
from caterlink.plans import jobs
from caterlink.plans import merges as merge_plan
from caterlink.plans import sales as sales_plan
from caterlink.plans.corrections import marked_requests, store_for, store_tables
from caterlink.sources.tables import Tables

AS_OF = "2025-07-01 12:00:00"
INTAKE_LOAD_ID = 9000003
REFUSED_MERGE = "100"       # error code of a merge request the queue can't take
ACTIVITY_OBJECTS = {"Phone Call": "Task", "Email": "Task", "Meeting": "Event", "Tasting": "Event"}


def _ledger(store: SnapshotStore) -> DataFrame:
    return store.read("error_ledger") if store.has("error_ledger") else state.empty_ledger(store.spark)


def _payload(rows: DataFrame):
    return F.to_json(F.struct(*rows.columns)).alias("payload")


# --- feeds to the CRM ------------------------------------------------------------------------

def cafe_feed_payload(spark: SparkSession, root: str, as_of=AS_OF,
                      store: SnapshotStore | None = None) -> DataFrame:
    """Write the live cafes to the CRM; returns the CRM records as the feed leaves them."""
    store = store_for(spark, root, store, "cafe-feed")
    t = store_tables(spark, root, store)
    target, outcomes = sync.upsert_cafes(t.crm_cafes, cafe_ops.live_cafes(t.cafes), as_of)
    outcomes = outcomes.checkpoint()
    store.commit({"crm_cafes": target, "cafe_sync_counts": sync.outcome_counts(outcomes, "cafes")},
                 {"job": "cafe_feed"})
    written = outcomes.where("success").select(F.col("key").alias("caf_number"))
    return store.read("crm_cafes").join(written, "caf_number", "left_semi").select(
        "caf_number", "name", "open_date", "close_date", "average_num_orders_ytd")


def discount_feed(spark: SparkSession, root: str, since=sales_plan.SINCE, until=sales_plan.UNTIL,
                  start=sales_plan.START, end=sales_plan.END, as_of=AS_OF,
                  store: SnapshotStore | None = None, send: Sender | None = None) -> DataFrame:
    """Push the discounts of changed sales to the CRM: one per sale and discount code,
    summed over its lines."""
    store = store_for(spark, root, store, "discount-feed")
    t = store_tables(spark, root, store)
    lines = sale_ops.discounts_by_date(t.order_lines, t.wh_codes, since, until, start, end,
                                       drop_copies=True)
    discounts = lines.groupBy("sale_dw_id", "discount_code").agg(
        F.sum("discount_amt").alias("discount_amt")).select(
        F.concat_ws("-", number_to_text("sale_dw_id"), "discount_code").alias("discount_id"),
        "sale_dw_id", "discount_code", "discount_amt").checkpoint()
    records, outcomes = crm_records.upsert_records(
        store.read_parts("crm_records", "object_type", ["Discount"]), discounts, "discount_id",
        "Discount", as_of, send)
    if send is None:
        hand_over(discounts, "discount_id", outcomes, "Discount", requests_path(store))
    sent = discounts.join(outcomes.withColumnRenamed("key", "discount_id"), "discount_id").checkpoint()
    ledger, _ = state.update_error_ledger(
        _ledger(store), sent.select(F.col("discount_id").alias("key"), "success", "errors",
                                    _payload(discounts)), "discounts", as_of)
    store.commit({"error_ledger": ledger, "discount_outcomes": sent.select(
        *discounts.columns, "action", "success")}, {"job": "discount_feed"},
        {"crm_records": ("object_type", ["Discount"], records)})
    return store.read("discount_outcomes")


def reassignment_feed(spark: SparkSession, root: str, as_of=AS_OF,
                      store: SnapshotStore | None = None) -> DataFrame:
    """Push destinations changed in the warehouse to the CRM's sales, then mark their
    requests as done there.  Of several requests for a sale the last is written."""
    store = store_for(spark, root, store, "reassignment-feed")
    t = store_tables(spark, root, store)
    rows = sale_ops.dcr_sales_to_process(t.reassignments, t.cafe_orders, t.cafes).withColumn(
        "ccd_sales_number", number_to_text("cafe_ord_dw_id")).checkpoint()
    one = sync.one_per_key(rows, "ccd_sales_number", [-F.col("reassignment_id")])
    months = sorted({0, *sync.touched_partitions(store.read("opportunities"), one, "ccd_sales_number",
                                                 F.trim("ccd_sales_number"), "close_month")})   # new records have no date
    target = store.read_parts("opportunities", "close_month", months)
    if "order_destination" not in target.columns:
        target = target.withColumn("order_destination", F.lit(None).cast("string"))
    target, outcomes = sync.upsert_by_key(
        target, one, "ccd_sales_number", F.trim("ccd_sales_number"),
        {"ccd_sales_number": F.col("ccd_sales_number"), "order_destination": F.col("dest_to")},
        entity="Opportunity", as_of=as_of)
    outcomes = outcomes.checkpoint()
    hand_over(one, "ccd_sales_number", outcomes, "Opportunity", requests_path(store))
    results = rows.join(outcomes.withColumnRenamed("key", "ccd_sales_number"), "ccd_sales_number") \
        .select("reassignment_id", "cafe_ord_dw_id", "ccd_sales_number", "dest_to", "action", "success")
    marked, count = marked_requests(store, rows)
    store.commit({"reassignment_outcomes": results}, {"job": "reassignment_feed"},
                 {"opportunities": ("close_month", months, target)})
    store.commit({}, {"job": "reassignment_feed", "marked": count}, {"reassignments": marked})
    return store.read("reassignment_outcomes")


def activity_feed(spark: SparkSession, root: str, as_of=AS_OF, store: SnapshotStore | None = None,
                  send: Sender | None = None) -> DataFrame:
    """Push the hub's contact history to the CRM as tasks and events.

    Failures are stored per account, day and call type, unless another activity with
    the same three went through.
    """
    store = store_for(spark, root, store, "activity-feed")
    t = store_tables(spark, root, store)
    routed = sync.route_activities(t.hub_activities, ACTIVITY_OBJECTS)
    types = sorted(set(ACTIVITY_OBJECTS.values()))
    records, outcomes = [], []
    for object_type in types:
        rows = routed.where(F.col("object_type") == object_type)
        written, done = crm_records.upsert_records(
            store.read_parts("crm_records", "object_type", [object_type]), rows, "customer_hub_activity_id",
            object_type, as_of, send)
        if send is None:
            hand_over(rows, "customer_hub_activity_id", done, object_type, requests_path(store))
        records.append(written)
        outcomes.append(done)
    # JSON leaves nulls out by name, so a missing account equals only a missing account.
    ledger_key = F.to_json(F.struct("ccd_account_number", "activity_date", "call_type"))
    sent = routed.withColumn("payload", _payload(t.hub_activities)).withColumn("key", ledger_key).join(
        outcomes[0].unionByName(outcomes[1]).withColumnRenamed("key", "customer_hub_activity_id"),
        "customer_hub_activity_id").checkpoint()
    ledger, _ = state.update_error_ledger(_ledger(store), sent, "activities", as_of)
    ledger = ledger.checkpoint()
    stored = ledger.where("entity = 'activities'").select("key", F.lit(True).alias("_stored"))
    results = sent.join(stored, "key", "left").select(
        "customer_hub_activity_id", "object_type", "action", "success",
        (~F.col("success") & F.col("_stored").isNotNull()).alias("error_stored"))
    store.commit({"error_ledger": ledger, "activity_outcomes": results}, {"job": "activity_feed"},
                 {"crm_records": ("object_type", types, reduce(DataFrame.unionByName, records))})
    return store.read("activity_outcomes")


def client_feed(spark: SparkSession, root: str, as_of=AS_OF,
                store: SnapshotStore | None = None) -> DataFrame:
    """Create, update and delete the CRM's accounts, leads and addresses from hub
    clients, and copy the ids of created records back to the hub.  Failed clients go
    to the error ledger; failed addresses are only reported."""
    store = store_for(spark, root, store, "client-feed")
    t = store_tables(spark, root, store)
    types = ["Account", "Address", "Lead"]
    records, outcomes = crm_records.write_clients(
        store.read_parts("crm_records", "object_type", types),
        crm_records.client_changes(t.hub_clients, as_of), as_of)
    outcomes = outcomes.checkpoint()
    clients = outcomes.where("object <> 'Address'").select(
        number_to_text("ccd_account_number").alias("key"), "success",
        F.to_json(F.struct("ccd_account_number", "object", "former_crm_id")).alias("payload"),
        F.when(~F.col("success"), F.array(F.struct(
            F.lit("ENTITY_IS_DELETED").alias("code"), F.lit("record not found").alias("message"))))
        .alias("errors"))
    ledger, _ = state.update_error_ledger(_ledger(store), clients, "clients", as_of)
    store.commit({"error_ledger": ledger, "client_outcomes": outcomes,
                  "hub_clients": crm_records.with_created_ids(t.hub_clients, as_of)},
                 {"job": "client_feed"}, {"crm_records": ("object_type", types, records)})
    return store.read("client_outcomes").select(
        "ccd_account_number", "object", "customer_hub_id", "former_crm_id", "action", "success", "crm_id")


def bonus_log_cleanup(spark: SparkSession, root: str, store: SnapshotStore | None = None) -> DataFrame:
    """Delete the bonus change logs listed in the CRM's changes; failures are only reported."""
    store = store_for(spark, root, store, "bonus-logs")
    t = store_tables(spark, root, store)
    records, outcomes = crm_records.delete_bonus_logs(
        store.read_parts("crm_records", "object_type", [crm_records.BONUS_LOG]),
        t.crm_changes.where("record_type = 'LOG'"))
    outcomes = outcomes.checkpoint()
    hand_over(outcomes.select("name", "crm_id"), "name", outcomes.withColumnRenamed("name", "key"),
              crm_records.BONUS_LOG, requests_path(store))
    counts = sync.outcome_counts(outcomes.withColumn("action", F.lit("delete")), "bonus_logs")
    store.commit({"bonus_log_outcomes": outcomes, "bonus_log_counts": counts}, {"job": "bonus_log_cleanup"},
                 {"crm_records": ("object_type", [crm_records.BONUS_LOG], records)})
    return store.read("bonus_log_outcomes")


def bonus_period_update(spark: SparkSession, root: str, store: SnapshotStore | None = None) -> DataFrame:
    """Write the bonus periods changed in the CRM's changes to its records; a change that
    names no bonus period stops the job.  Returns the periods as the run leaves them,
    but for those that several changes name."""
    store = store_for(spark, root, store, "bonus-periods")
    t = store_tables(spark, root, store)
    values = {"start_date": "date", "end_date": "date", "bonus_amount": "decimal(18,2)"}
    changes = t.crm_changes.where("record_type = 'PERIOD'").select(
        F.col("crm_id").alias("id"), *[F.col(c).alias(f"new_{c}") for c in values])
    periods = store.read_parts("crm_records", "object_type", [crm_records.BONUS_PERIOD])
    periods = periods.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in values.items()
                                    if c not in periods.columns])
    written = sync.update_bonus_periods(periods, changes, {c: F.col(f"new_{c}") for c in values})
    outcomes = changes.select(F.col("id").alias("key"), F.lit(True).alias("success"))
    hand_over(changes, "id", outcomes, crm_records.BONUS_PERIOD, requests_path(store))
    counts = sync.outcome_counts(outcomes.withColumn("action", F.lit("update")), "bonus_periods")
    store.commit({"bonus_period_counts": counts}, {"job": "bonus_period_update"},
                 {"crm_records": ("object_type", [crm_records.BONUS_PERIOD], written)})
    named = changes.groupBy("id").agg(F.count("*").alias("changes"))
    return store.read_parts("crm_records", "object_type", [crm_records.BONUS_PERIOD]).join(
        named, "id", "left").where("changes is null or changes = 1").select(
        F.col("id").alias("crm_id"), *values, F.col("changes").isNotNull().alias("updated"))


# --- customer merges entered in the CRM --------------------------------------------------------

def merge_request_intake(spark: SparkSession, root: str, as_of=AS_OF, load_id: int = INTAKE_LOAD_ID,
                         store: SnapshotStore | None = None) -> DataFrame:
    """Queue the customer merges entered in the CRM.  A request without both customer
    numbers is refused and kept in the error ledger; the others are queued unchecked."""
    store = store_for(spark, root, store, "merge-intake")
    t = store_tables(spark, root, store)
    complete = F.col("merged_ccd").isNotNull() & F.col("survivor_ccd").isNotNull()
    reason = F.lit("a customer number is missing")
    requests = t.crm_changes.where("record_type = 'MERGE'").select(
        "name", "merged_ccd", "survivor_ccd", complete.alias("queued"),
        F.when(~complete, F.lit(REFUSED_MERGE)).alias("error_code"),
        F.when(complete, F.lit("Success")).otherwise(reason).alias("result"))
    queue = merge_ops.add_merge_requests(t.member_merges, requests.where("queued").select(
        F.col("name").alias("merge_seq"), F.col("merged_ccd").alias("old_catering_cust_nbr"),
        F.col("survivor_ccd").alias("new_catering_cust_nbr")), as_of, load_id).drop("result")
    ledger, _ = state.update_error_ledger(_ledger(store), requests.select(
        F.col("name").alias("key"), F.col("queued").alias("success"), _payload(requests),
        F.when(~F.col("queued"), F.array(F.struct(
            F.col("error_code").alias("code"), F.col("result").alias("message")))).alias("errors")),
        "merges", as_of)
    store.commit({"member_merges": queue, "error_ledger": ledger, "merge_intake": requests},
                 {"job": "merge_request_intake"})
    return store.read("merge_intake")


def customer_merge_cycle(spark: SparkSession, root: str, as_of=AS_OF, since=merge_plan.SINCE,
                         store: SnapshotStore | None = None) -> DataFrame:
    """Queue the CRM's customer merges, apply every pending merge in the warehouse and
    publish the resulting statuses; returns the CRM's merge statuses."""
    store = store_for(spark, root, store, "merge-cycle")
    merge_request_intake(spark, root, as_of, store=store)
    jobs.process_merge_requests(spark, root, as_of, store=store)
    return jobs.merge_status_sync(spark, root, since, as_of, store)


def merge_rerun(spark: SparkSession, root: str, as_of=AS_OF,
                store: SnapshotStore | None = None) -> DataFrame:
    """Run the merge job twice on one store: per merge name its status after each run
    and what the second run still changed, which is nothing for applied merges."""
    store = store_for(spark, root, store, "merge-rerun")
    first = jobs.process_merge_requests(spark, root, as_of, store=store).select(
        "merge_seq", F.col("status").alias("first_status"))
    second = jobs.process_merge_requests(spark, root, as_of, store=store)
    counts = ["members_repointed", "orders_moved", "lines_moved"]
    return first.join(second, "merge_seq", "left").select(
        "merge_seq", "first_status", F.coalesce("status", "first_status").alias("second_status"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


# --- do both sides agree? ----------------------------------------------------------------------

def crm_sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every eligible sale against the CRM's sale records, with differences."""
    t = Tables(spark, root)
    return consistency.crm_sales_reconciliation(
        sale_ops.eligible_sales(t.cafe_orders, t.cafes, t.members, t.wh_codes), t.opportunities)


def order_line_drift(spark: SparkSession, root: str) -> DataFrame:
    """Line items that no longer agree with their order."""
    t = Tables(spark, root)
    return consistency.order_line_drift(t.cafe_orders, t.order_lines)


# --- the same results in SQL ---------------------------------------------------------------------

_ACTION_SQL = """CASE WHEN coalesce(m.n, 0) = 0 THEN 'insert' WHEN m.n = 1 THEN 'update'
       ELSE 'fail' END AS action, coalesce(m.n, 0) < 2 AS success"""

CAFE_FEED_PAYLOAD_SQL = """
WITH sent AS (
  SELECT * FROM cafes WHERE cafe_nbr > 0 AND cafe_status NOT LIKE '%Dead%'
  QUALIFY row_number() OVER (PARTITION BY cafe_nbr ORDER BY update_dttm DESC, cafe_dw_id DESC) = 1),
held AS (SELECT trim(caf_number) AS k, count(*) AS n, min(average_num_orders_ytd) AS avg_orders
         FROM crm_cafes GROUP BY 1)
SELECT CAST(cafe_nbr AS VARCHAR) AS caf_number, cafe_name AS name, opened_date AS open_date,
       closed_date AS close_date, avg_orders AS average_num_orders_ytd
FROM sent LEFT JOIN held ON k = CAST(cafe_nbr AS VARCHAR) WHERE coalesce(n, 0) < 2"""

DISCOUNT_FEED_SQL = f"""
WITH d AS ({sales_plan.DISCOUNTS_BY_DATE_SQL.replace(
    "FROM order_lines o", "FROM (SELECT DISTINCT * FROM order_lines) o")}),
s AS (SELECT CAST(sale_dw_id AS VARCHAR) || '-' || discount_code AS discount_id, sale_dw_id,
             discount_code, CAST(sum(discount_amt) AS DECIMAL(28, 2)) AS discount_amt
      FROM d GROUP BY ALL),
m AS (SELECT external_id, count(*) AS n FROM crm_records WHERE object_type = 'Discount' GROUP BY 1)
SELECT s.*, {_ACTION_SQL} FROM s LEFT JOIN m ON m.external_id = s.discount_id"""

REASSIGNMENT_FEED_SQL = f"""
WITH m AS (SELECT trim(ccd_sales_number) AS k, count(*) AS n FROM opportunities GROUP BY 1)
SELECT d.reassignment_id, d.cafe_ord_dw_id, CAST(d.cafe_ord_dw_id AS VARCHAR) AS ccd_sales_number,
       d.dest_to, {_ACTION_SQL}
FROM ({sales_plan.DCR_SALES_TO_PROCESS_SQL}) d LEFT JOIN m ON m.k = CAST(d.cafe_ord_dw_id AS VARCHAR)"""

ACTIVITY_FEED_SQL = f"""
WITH a AS (SELECT *, CASE WHEN call_type IN ('Phone Call', 'Email') THEN 'Task' ELSE 'Event' END
                       AS object_type
           FROM hub_activities WHERE call_type IN ('Phone Call', 'Email', 'Meeting', 'Tasting')),
m AS (SELECT object_type, external_id, count(*) AS n FROM crm_records GROUP BY ALL),
s AS (SELECT a.*, {_ACTION_SQL} FROM a LEFT JOIN m
        ON m.object_type = a.object_type AND m.external_id = a.customer_hub_activity_id)
SELECT customer_hub_activity_id, object_type, action, success,
       NOT bool_or(success) OVER (PARTITION BY ccd_account_number, activity_date, call_type)
         AS error_stored
FROM s"""

# Without crm_id, which is new on created records.
CLIENT_FEED_SQL = """
WITH c AS (
  SELECT ccd_account_number, CASE WHEN client_type = 'CLIENT' THEN 'Account' ELSE 'Lead' END AS object,
         NULL AS customer_hub_id, crm_id AS former_crm_id, false AS is_delete
  FROM hub_clients
  UNION ALL
  SELECT ccd_account_number, 'Address', a.customer_hub_id, a.crm_id, coalesce(a.is_delete, false)
  FROM (SELECT ccd_account_number, unnest(addresses) AS a FROM hub_clients) WHERE a IS NOT NULL)
SELECT ccd_account_number, object, customer_hub_id, former_crm_id,
       CASE WHEN is_delete THEN 'delete' WHEN former_crm_id IS NULL THEN 'create' ELSE 'update' END
         AS action,
       (former_crm_id IS NULL AND NOT is_delete) OR r.id IS NOT NULL AS success
FROM c LEFT JOIN crm_records r ON r.id = c.former_crm_id AND r.object_type = c.object"""

BONUS_LOG_CLEANUP_SQL = """
SELECT c.name, c.crm_id, r.id IS NOT NULL AS success
FROM crm_changes c LEFT JOIN crm_records r ON r.id = c.crm_id AND r.object_type = 'BonusChangeLog'
WHERE c.record_type = 'LOG'"""

BONUS_PERIOD_UPDATE_SQL = """
WITH c AS (SELECT crm_id, count(*) AS n, any_value(start_date) AS start_date, any_value(end_date) AS end_date,
                  any_value(bonus_amount) AS bonus_amount
           FROM crm_changes WHERE record_type = 'PERIOD' GROUP BY crm_id)
SELECT r.id AS crm_id, c.start_date, c.end_date, c.bonus_amount, c.n IS NOT NULL AS updated
FROM crm_records r LEFT JOIN c ON c.crm_id = r.id
WHERE r.object_type = 'BonusPeriod' AND coalesce(c.n, 1) = 1"""

MERGE_REQUEST_INTAKE_SQL = """
WITH r AS (SELECT *, merged_ccd IS NOT NULL AND survivor_ccd IS NOT NULL AS queued
           FROM crm_changes WHERE record_type = 'MERGE')
SELECT name, merged_ccd, survivor_ccd, queued, CASE WHEN NOT queued THEN '100' END AS error_code,
       CASE WHEN queued THEN 'Success' ELSE 'a customer number is missing' END AS result
FROM r"""

_ALL_SALES_SQL = sales_plan.ELIGIBLE_SALES_SQL.rsplit("AND", 2)[0]

CRM_SALES_RECONCILIATION_SQL = f"""
WITH w AS (SELECT CAST(transaction_num AS VARCHAR) AS k, transaction_dt, total_amt
           FROM ({_ALL_SALES_SQL})),
c AS (SELECT trim(ccd_sales_number) AS k, count(*) AS n, min(close_date) AS close_date,
             min(total_sale_amount) AS total_sale_amount
      FROM opportunities WHERE trim(ccd_sales_number) <> '' GROUP BY 1),
j AS (SELECT coalesce(w.k, c.k) AS ccd_sales_number,
             CASE WHEN w.k IS NULL THEN 'not an eligible sale' WHEN c.k IS NULL THEN 'missing in CRM'
                  WHEN c.n > 1 THEN 'repeated in CRM' ELSE 'matched' END AS finding,
             coalesce(c.n, 0) AS crm_record_count, c.close_date, w.transaction_dt,
             CAST(c.total_sale_amount - w.total_amt AS DECIMAL(19, 2)) AS difference
      FROM w FULL JOIN c ON w.k = c.k)
SELECT ccd_sales_number, finding, crm_record_count,
       CASE WHEN finding = 'matched'
            THEN coalesce(close_date = CAST(transaction_dt AS DATE), false) END AS date_matches,
       CASE WHEN finding = 'matched' THEN difference END AS amount_difference
FROM j"""

ORDER_LINE_DRIFT_SQL = """
WITH l AS (SELECT cafe_ord_line_item_dw_id, cafe_ord_dw_id, day_dw_id, cafe_dw_id, pos_ord_nbr,
                  catering_member_dw_id, std_ord_status_dw_id, ord_dest_dw_id, count(*) AS copies
           FROM order_lines GROUP BY ALL),
f AS (SELECT l.cafe_ord_line_item_dw_id, l.cafe_ord_dw_id, o.cafe_ord_dw_id IS NULL AS order_missing,
             o.cafe_ord_dw_id IS NOT NULL AND (o.day_dw_id, o.cafe_dw_id, o.pos_ord_nbr)
               IS DISTINCT FROM (l.day_dw_id, l.cafe_dw_id, l.pos_ord_nbr) AS ticket_differs,
             o.cafe_ord_dw_id IS NOT NULL AND o.catering_member_dw_id
               IS DISTINCT FROM l.catering_member_dw_id AS member_differs,
             o.cafe_ord_dw_id IS NOT NULL AND o.std_ord_status_dw_id
               IS DISTINCT FROM l.std_ord_status_dw_id AS status_differs,
             o.cafe_ord_dw_id IS NOT NULL AND o.ord_dest_dw_id
               IS DISTINCT FROM l.ord_dest_dw_id AS dest_differs, l.copies
      FROM l LEFT JOIN cafe_orders o USING (cafe_ord_dw_id))
SELECT * FROM f
WHERE order_missing OR ticket_differs OR member_differs OR status_differs OR dest_differs OR copies > 1"""
