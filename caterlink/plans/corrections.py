"""Customer corrections and destination reassignments, as runnable jobs.

The jobs commit both sales facts (and their results and audit rows) through a
``SnapshotStore``; with no store given they use a fresh one under the
session's checkpoint folder.  Each ``*_SQL`` constant states a result in plain
SQL over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caterlink.functions.columns import as_timestamp
from caterlink.operators import corrections as ops
from caterlink.operators import sales as sale_ops
from caterlink.operators.snapshots import SnapshotStore, partition_values
from caterlink.operators.state import append_audit as append_run, audited_run
from caterlink.plans import sales as sales_plan
from caterlink.session import scratch_path
from caterlink.sources.tables import Tables

AS_OF = "2025-07-01 12:00:00"
TICKET_PROCESS_ID = 1800        # audit process id of ticket-keyed corrections
ORDER_ID_PROCESS_ID = 1801      # audit process id of order-id-keyed corrections
TICKET_REQUEST = ["business_day", "cafe_nbr", "pos_ord_nbr", "cust_nbr"]
ORDER_ID_REQUEST = ["business_day", "store_nbr", "transaction_num", "cust_acct"]


# Tables the jobs change; a job reads them from its store so that a rerun sees
# what earlier runs committed.
MUTABLE_TABLES = ("cafe_orders", "order_lines", "members", "member_merges", "reassignments",
                  "crm_cafes", "opportunities", "crm_records", "crm_changes", "hub_clients")


def store_for(spark: SparkSession, root: str, store: SnapshotStore | None, label: str):
    return store or SnapshotStore(spark, scratch_path(spark, label), base=root)


def store_tables(spark: SparkSession, root: str, store: SnapshotStore) -> Tables:
    """The tables as the store has them: committed versions where a job wrote
    one, the input tables otherwise."""
    return Tables(spark, root, {n: store.read(n) for n in MUTABLE_TABLES if store.has(n)})


def ticket_requests(t: Tables) -> DataFrame:
    return ops.placeholder_corrections(t.cafe_orders, t.cafes)


def resolve_sale_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.resolve_sale_keys(ticket_requests(t), t.cafes, t.members).select(
        *TICKET_REQUEST, "day_dw_id", "cafe_dw_id", "catering_member_dw_id", "resolve_code")


def order_id_requests(t: Tables) -> DataFrame:
    """Distinct (business day, store, order id, customer) of the Catering 3.0 extract."""
    cat30 = sale_ops.cat30_sales_by_date(t.cafe_orders, t.cafes, t.members, t.wh_codes,
                                         sales_plan.SINCE, sales_plan.START, sales_plan.END)
    return cat30.select(*ORDER_ID_REQUEST).distinct()


def resolved_order_id_requests(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    reqs = requests if requests is not None else order_id_requests(t)
    resolved = ops.resolve_sale_keys(reqs, t.cafes, t.members, cafe_col="store_nbr",
                                     cust_col="cust_acct")
    return resolved.withColumn("cafe_ord_dw_id", F.when(F.col("resolve_code") == 0,
                                                        F.col("transaction_num")))


def apply_corrections(spark: SparkSession, t: Tables, store: SnapshotStore,
                      resolved: DataFrame, sale_key: str, request_cols: list[str], as_of,
                      process_id: int) -> DataFrame:
    """Rewrite the touched days of both facts and record the results and one audit
    row for the run, all in one commit."""
    resolved = resolved.checkpoint()
    days = ops.touched_days(resolved)
    results, orders, lines = ops.reassign_client(store.read("cafe_orders"),
                                                 store.read("order_lines"), resolved,
                                                 sale_key, request_cols, as_of, days)
    run = spark.createDataFrame([(process_id, False, as_timestamp(as_of))],
                                "process_id int, failed boolean, logged_at timestamp_ntz")
    store.commit({"correction_results": results}, {"job": f"corrections-{process_id}", "as_of": as_of},
                 partitions={"cafe_orders": ("day_dw_id", days, orders),
                             "order_lines": ("day_dw_id", days, lines), "audit": append_run(store, run)})
    return store.read("correction_results").drop("error_text")


def reassign_client_by_ticket(spark: SparkSession, root: str, as_of=AS_OF,
                              store: SnapshotStore | None = None) -> DataFrame:
    """Correct sales found by day, cafe number and ticket; one result per request."""
    store = store_for(spark, root, store, "ticket-corrections")
    t = store_tables(spark, root, store)
    resolved = ops.resolve_sale_keys(ticket_requests(t), t.cafes, t.members)
    return apply_corrections(spark, t, store, resolved, "pos_ord_nbr", TICKET_REQUEST, as_of,
                             TICKET_PROCESS_ID)


def reassign_client_by_order_id(spark: SparkSession, root: str, as_of=AS_OF,
                                store: SnapshotStore | None = None,
                                requests: DataFrame | None = None) -> DataFrame:
    """Correct Catering 3.0 sales found by day, cafe number and order id."""
    store = store_for(spark, root, store, "order-id-corrections")
    t = store_tables(spark, root, store)
    resolved = resolved_order_id_requests(t, requests)
    return apply_corrections(spark, t, store, resolved, "cafe_ord_dw_id", ORDER_ID_REQUEST,
                             as_of, ORDER_ID_PROCESS_ID)


def corrected_order_facts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Orders the Catering 3.0 correction updates, with their new member and line count."""
    t = Tables(spark, root)
    return ops.corrected_orders(t.cafe_orders, t.order_lines, resolved_order_id_requests(t),
                                "cafe_ord_dw_id", as_of)


def append_audit(spark: SparkSession, root: str, as_of=AS_OF,
                 store: SnapshotStore | None = None) -> DataFrame:
    """Run the ticket-keyed corrections and append one audit row for each call."""
    store = store_for(spark, root, store, "audit")
    reassign_client_by_ticket(spark, root, as_of, store)
    calls = ops.audit_rows(store.read("correction_results"), TICKET_REQUEST, TICKET_PROCESS_ID)
    version = store.commit({}, {"job": "append_audit"}, {"audit": append_run(store, calls)})
    return audited_run(store, version).select(
        "business_day", "cafe_nbr", F.col("sale_nbr").alias("pos_ord_nbr"), "cust_nbr", "process_id",
        "failed", "load_id")


def correction_audit_trail(spark: SparkSession, root: str, as_of=AS_OF,
                           store: SnapshotStore | None = None) -> DataFrame:
    """Append one audit row for every call of both kinds of correction, as it turns out
    on the tables as given: the request, its result, and the step and reason of a
    failure.  Returns the rows of this run."""
    store = store_for(spark, root, store, "audit-trail")
    t = Tables(spark, root)
    by_ticket = ops.resolve_sale_keys(ticket_requests(t), t.cafes, t.members)
    calls = [ops.audit_rows(ops.reassign_client(t.cafe_orders, t.order_lines, resolved, sale_key, request, as_of)[0],
                            request, process_id)
             for resolved, sale_key, request, process_id in (
                 (by_ticket, "pos_ord_nbr", TICKET_REQUEST, TICKET_PROCESS_ID),
                 (resolved_order_id_requests(t), "cafe_ord_dw_id", ORDER_ID_REQUEST, ORDER_ID_PROCESS_ID))]
    version = store.commit({}, {"job": "correction_audit_trail"},
                           {"audit": append_run(store, calls[0].unionByName(calls[1]))})
    return audited_run(store, version).select(
        "process_id", "business_day", "cafe_nbr", "sale_nbr", "cust_nbr", "result_code", "error_step",
        "error_text", "load_id")


def placeholder_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per business day, sales still on the placeholder customer by what a
    correction from the till's customer number would do."""
    t = Tables(spark, root)
    return ops.placeholder_backlog(t.cafe_orders, t.cafes, t.members)


def marked_requests(store: SnapshotStore, sent: DataFrame):
    """The months of reassignment requests that ``sent`` belong to, with the sent ones
    flagged as done in the CRM, as ``SnapshotStore.commit`` takes them; and their number."""
    requests = store.read("reassignments")
    months = partition_values(requests.join(sent.select("reassignment_id"), "reassignment_id", "left_semi"), "order_month")
    marked, count = ops.mark_dcr_processed(store.read_parts("reassignments", "order_month", months), sent)
    return ("order_month", months, marked), count


def mark_dcr_processed(spark: SparkSession, root: str,
                       store: SnapshotStore | None = None) -> DataFrame:
    """Flag the reassignment requests matched to sales as done in the CRM."""
    store = store_for(spark, root, store, "reassignments")
    t = store_tables(spark, root, store)
    sent = sale_ops.dcr_sales_to_process(t.reassignments, t.cafe_orders, t.cafes).checkpoint()
    marked, count = marked_requests(store, sent)
    store.commit({}, {"job": "mark_dcr_processed", "marked": count}, {"reassignments": marked})
    return store.read("reassignments").withColumn("marked_count", F.lit(count).cast("bigint"))


# --- the same results in SQL -------------------------------------------------------------

TICKET_REQUESTS_SQL = """
SELECT DISTINCT CAST(try_strptime(lpad(CAST(o.day_dw_id AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
         AS business_day,
       c.cafe_nbr, o.pos_ord_nbr, o.pos_catering_cust_nbr AS cust_nbr
FROM cafe_orders o JOIN cafes c ON c.cafe_dw_id = o.cafe_dw_id
WHERE o.catering_member_dw_id = -1 AND o.pos_catering_cust_nbr IS NOT NULL"""

RESOLVE_SALE_KEYS_SQL = f"""
WITH req AS ({TICKET_REQUESTS_SQL}),
cafe_n AS (SELECT cafe_nbr, count(*) AS n, min(cafe_dw_id) AS id FROM cafes GROUP BY 1),
mem_n AS (SELECT catering_cust_nbr, count(*) AS n, min(catering_member_dw_id) AS id
          FROM members GROUP BY 1),
coded AS (
  SELECT r.*, c.id AS cafe_id, m.id AS member_id,
         CAST(CASE WHEN m.n IS NULL THEN -2
                   WHEN coalesce(c.n, 0) <> 1 OR m.n <> 1 OR r.business_day IS NULL THEN -1
                   ELSE 0 END AS INTEGER) AS resolve_code
  FROM req r LEFT JOIN cafe_n c ON c.cafe_nbr = r.cafe_nbr
  LEFT JOIN mem_n m ON m.catering_cust_nbr = r.cust_nbr)
SELECT business_day, cafe_nbr, pos_ord_nbr, cust_nbr,
       CASE WHEN resolve_code = 0 THEN CAST(strftime(business_day, '%Y%m%d') AS BIGINT) END
         AS day_dw_id,
       CASE WHEN resolve_code = 0 THEN cafe_id END AS cafe_dw_id,
       CASE WHEN resolve_code = 0 THEN member_id END AS catering_member_dw_id,
       resolve_code
FROM coded"""

REASSIGN_CLIENT_BY_TICKET_SQL = f"""
WITH k AS ({RESOLVE_SALE_KEYS_SQL}),
cnt AS (
  SELECT k.business_day, k.cafe_nbr, k.pos_ord_nbr, k.cust_nbr, count(o.cafe_ord_dw_id) AS n
  FROM k LEFT JOIN cafe_orders o ON k.resolve_code = 0 AND o.day_dw_id = k.day_dw_id
    AND o.cafe_dw_id = k.cafe_dw_id AND o.pos_ord_nbr = k.pos_ord_nbr
  GROUP BY ALL)
SELECT k.business_day, k.cafe_nbr, k.pos_ord_nbr, k.cust_nbr,
       CAST(CASE WHEN k.resolve_code < 0 THEN k.resolve_code ELSE cnt.n END AS INTEGER)
         AS result_code
FROM k JOIN cnt USING (business_day, cafe_nbr, pos_ord_nbr, cust_nbr)"""

_AUDIT_CALLS_SQL = """
SELECT CAST({process_id} AS INTEGER) AS process_id, r.business_day, r.{cafe} AS cafe_nbr,
       r.{sale} AS sale_nbr, r.{customer} AS cust_nbr, r.result_code,
       CAST(CASE WHEN r.result_code = -1 THEN 10 END AS INTEGER) AS error_step,
       CASE WHEN r.result_code <> -1 THEN NULL
            WHEN c.n > 1 AND m.n > 1 THEN 'several cafes and customers'
            WHEN c.n > 1 THEN 'several cafes' WHEN m.n > 1 THEN 'several customers' END
         AS error_text
FROM ({results}) r
LEFT JOIN (SELECT cafe_nbr AS k, count(*) AS n FROM cafes GROUP BY 1) c ON c.k = r.{cafe}
LEFT JOIN (SELECT catering_cust_nbr AS k, count(*) AS n FROM members GROUP BY 1) m
  ON m.k = r.{customer}"""


def audit_trail_sql(ticket_results: str, order_id_results: str) -> str:
    """SQL of ``correction_audit_trail`` (without load ids) over the two result sets."""
    return " UNION ALL ".join(
        _AUDIT_CALLS_SQL.format(process_id=pid, cafe=cafe, sale=sale, customer=customer, results=sql)
        for pid, (_, cafe, sale, customer), sql in (
            (TICKET_PROCESS_ID, TICKET_REQUEST, ticket_results),
            (ORDER_ID_PROCESS_ID, ORDER_ID_REQUEST, order_id_results)))


MARK_DCR_PROCESSED_SQL = f"""
WITH sent AS (SELECT DISTINCT reassignment_id FROM ({sales_plan.DCR_SALES_TO_PROCESS_SQL}))
SELECT r.reassignment_id, r.order_date, r.cafe_nbr, r.pos_ord_nbr, r.dest_to, r.gross_loc_amt,
       CAST(CASE WHEN s.reassignment_id IS NOT NULL THEN 1 ELSE r.sf_processed_flag END AS INTEGER)
         AS sf_processed_flag,
       r.edw_processed_flag, r.requested_by, r.insert_dttm,
       (SELECT count(*) FROM sent) AS marked_count
FROM reassignments r LEFT JOIN sent s USING (reassignment_id)"""

PLACEHOLDER_BACKLOG_SQL = f"""
WITH p AS (
  SELECT CAST(try_strptime(lpad(CAST(o.day_dw_id AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
           AS business_day,
         c.cafe_nbr, o.pos_ord_nbr, o.pos_catering_cust_nbr AS cust_nbr
  FROM cafe_orders o LEFT JOIN cafes c ON c.cafe_dw_id = o.cafe_dw_id
  WHERE o.catering_member_dw_id = -1),
k AS ({RESOLVE_SALE_KEYS_SQL})
SELECT p.business_day, count(*) AS placeholder_sales,
       count(*) FILTER (WHERE k.resolve_code = 0) AS correctable,
       count(*) FILTER (WHERE k.resolve_code = -1) AS ambiguous,
       count(*) FILTER (WHERE k.resolve_code = -2) AS unknown_customer,
       count(*) FILTER (WHERE k.resolve_code IS NULL) AS no_customer
FROM p LEFT JOIN k ON k.business_day IS NOT DISTINCT FROM p.business_day
  AND k.cafe_nbr = p.cafe_nbr AND k.pos_ord_nbr = p.pos_ord_nbr AND k.cust_nbr = p.cust_nbr
GROUP BY p.business_day"""

CORRECTED_ORDER_FACTS_SQL = """
WITH req AS (
  SELECT DISTINCT business_day, store_nbr, transaction_num, cust_acct FROM ({cat30})),
cafe_n AS (SELECT cafe_nbr, count(*) AS n, min(cafe_dw_id) AS id FROM cafes GROUP BY 1),
mem_n AS (SELECT catering_cust_nbr, count(*) AS n, min(catering_member_dw_id) AS id
          FROM members GROUP BY 1),
ok AS (
  SELECT CAST(strftime(r.business_day, '%Y%m%d') AS BIGINT) AS day_dw_id,
         c.id AS cafe_dw_id, r.transaction_num AS cafe_ord_dw_id, r.cust_acct,
         m.id AS member_id
  FROM req r JOIN cafe_n c ON c.cafe_nbr = r.store_nbr AND c.n = 1
  JOIN mem_n m ON m.catering_cust_nbr = r.cust_acct AND m.n = 1),
per_key AS (
  SELECT day_dw_id, cafe_dw_id, cafe_ord_dw_id, count(*) AS n,
         arg_max(member_id, cust_acct) AS member_id
  FROM ok GROUP BY ALL),
lc AS (
  SELECT day_dw_id, cafe_dw_id, cafe_ord_dw_id, count(*) AS line_count
  FROM order_lines GROUP BY ALL)
SELECT o.cafe_ord_dw_id, k.member_id AS catering_member_dw_id,
       TIMESTAMP '2025-07-01 12:00:00' AS update_dttm, o.version + k.n AS version,
       coalesce(lc.line_count, 0) AS line_count
FROM cafe_orders o JOIN per_key k USING (day_dw_id, cafe_dw_id, cafe_ord_dw_id)
LEFT JOIN lc USING (day_dw_id, cafe_dw_id, cafe_ord_dw_id)""".format(
    cat30=sales_plan.CAT30_SALES_BY_DATE_SQL)
