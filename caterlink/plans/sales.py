"""Sales, discount and reassignment feeds with their standard parameters.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caterlink.operators import sales as ops
from caterlink.operators.cafes import coordinators_at
from caterlink.operators.survivors import sales_of_survivors
from caterlink.sources.incremental import changed_since
from caterlink.sources.tables import Tables

SINCE = "2025-06-01 00:00:00"       # last successful run of the sales feed
START, END = "2025-01-01", "2025-06-30"  # business days the feed covers
UNTIL = "2025-07-01 12:00:00"       # upper change bound of the discount feed


def sale_record(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.sale_record(t.cafe_orders, t.cafes, t.members, t.wh_codes)


def eligible_sales(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    t = Tables(spark, root)
    return ops.eligible_sales(t.cafe_orders, t.cafes, t.members, t.wh_codes, start, end)


def lost_catering_sales(spark: SparkSession, root: str) -> DataFrame:
    """Valid catering sales that never reach the CRM, and what the warehouse doesn't know of them."""
    t = Tables(spark, root)
    return ops.lost_sales(t.cafe_orders, t.cafes, t.members, t.wh_codes)


def sale_coordinators(spark: SparkSession, root: str) -> DataFrame:
    """Each catering sale with the coordinators in charge of its cafe when it closed."""
    t = Tables(spark, root)
    sold = ops.eligible_orders(t.cafe_orders, t.cafes, t.members, t.wh_codes)
    return coordinators_at(sold.select(F.col("cafe_ord_dw_id").alias("transaction_num"), F.col("cafe_nbr").alias("store_nbr"),
                                       F.col("pos_orig_close_dttm").alias("closed_at")), t.staff_spans)


def surviving_customer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Catering sales per customer that is left after all merges so far."""
    t = Tables(spark, root)
    return sales_of_survivors(ops.eligible_orders(t.cafe_orders, t.cafes, t.members, t.wh_codes), t.members)


def changed_since_orders(spark: SparkSession, root: str, since=SINCE, until=None) -> DataFrame:
    return changed_since(Tables(spark, root).cafe_orders, "update_dttm", since, until)


def catering_sales_by_date(spark: SparkSession, root: str, since=SINCE, start=START,
                           end=END) -> DataFrame:
    t = Tables(spark, root)
    return ops.catering_sales_by_date(t.cafe_orders, t.cafes, t.members, t.wh_codes,
                                      since, start, end)


def cat30_sales_by_date(spark: SparkSession, root: str, since=SINCE, start=START,
                        end=END) -> DataFrame:
    t = Tables(spark, root)
    return ops.cat30_sales_by_date(t.cafe_orders, t.cafes, t.members, t.wh_codes,
                                   since, start, end)


def sale_by_id(spark: SparkSession, root: str, numbers: list[int] | None = None) -> DataFrame:
    """Eligible sales for every sale number the CRM holds, or for a few given ``numbers``.
    A few numbers are filters of the scan, so files without them are skipped."""
    t = Tables(spark, root)
    if numbers is not None:
        orders = t.cafe_orders.where(F.col("cafe_ord_dw_id").isin(numbers))
        return ops.eligible_sales(orders, t.cafes, t.members, t.wh_codes).drop("business_day")
    return ops.sale_by_id(t.cafe_orders, t.cafes, t.members, t.wh_codes,
                          ops.crm_sale_ids(t.opportunities))


def count_catering_sales(spark: SparkSession, root: str, inserted_since=SINCE, start=START,
                         end=END) -> DataFrame:
    t = Tables(spark, root)
    return ops.count_catering_sales(t.cafe_orders, t.cafes, t.members, t.wh_codes,
                                    inserted_since, start, end)


def discounts_by_date(spark: SparkSession, root: str, since=SINCE, until=UNTIL, start=START,
                      end=END, codes=ops.DISCOUNT_CODES) -> DataFrame:
    t = Tables(spark, root)
    return ops.discounts_by_date(t.order_lines, t.wh_codes, since, until, start, end, codes)


def dcr_sales_to_process(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.dcr_sales_to_process(t.reassignments, t.cafe_orders, t.cafes)


def sales_feed_reconciliation(spark: SparkSession, root: str, since=SINCE, start=START,
                              end=END) -> DataFrame:
    """Per business day: sales the feed picks up, sales inserted since the last
    run, and late arrivals among them."""
    t = Tables(spark, root)
    return ops.sales_feed_reconciliation(t.cafe_orders, t.cafes, t.members, t.wh_codes,
                                         since, start, end)


# --- the same results in SQL -------------------------------------------------------------

_SALE_COLUMNS_SQL = """
  c.cafe_nbr AS store_nbr, o.tot_txn_usd_amt AS total_amt, o.grs_usd_amt AS pretax_sales_amt,
  o.net_loc_amt, o.net_tot_usd_amt AS pos_net_amt, o.tax_usd_amt AS tax_amt,
  o.srvc_chg_usd_amt AS delivery_amt, o.tip_usd_amt AS gratuity_amt,
  o.tot_txn_loc_amt AS loc_total_amt, o.grs_loc_amt AS loc_pretax_sales_amt,
  o.net_tot_loc_amt AS loc_pos_net_amt, o.tax_loc_amt AS loc_tax_amt,
  o.srvc_chg_loc_amt AS loc_delivery_amt, o.tip_loc_amt AS loc_gratuity_amt,
  d.description AS pick_dlvry, o.pos_ord_comments AS other_info, {cust} AS cust_acct,
  o.pos_catering_cust_nbr AS pos_cust_acct, o.pos_on_acct_nbr,
  strftime(o.pos_orig_close_dttm, '%Y-%m-%d') AS transaction_dt,
  o.pos_emp_server_id AS emp_nbr, o.cafe_ord_dw_id AS transaction_num,
  s.description AS src_desc, o.pos_ord_nbr AS pos_ord_num,
  o.pos_loyalty_card_nbr AS loy_card_nbr, o.src_sys_ord_nbr"""

_RESOLVED_SQL = """
  FROM cafe_orders o
  JOIN cafes c ON c.cafe_dw_id = o.cafe_dw_id
  JOIN wh_codes d ON d.dim_name = 'ord_dest' AND d.dw_id = o.ord_dest_dw_id
  JOIN wh_codes s ON s.dim_name = 'ord_src_sys' AND s.dw_id = o.ord_src_sys_dw_id
  JOIN members m ON m.catering_member_dw_id = o.catering_member_dw_id"""

_BUSINESS_DAY_SQL = "CAST(try_strptime(lpad(CAST(o.day_dw_id AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)"

_ELIGIBLE_WHERE_SQL = """
  JOIN wh_codes st ON st.dim_name = 'std_ord_status' AND st.dw_id = o.std_ord_status_dw_id
  WHERE d.code IN ('8', '64') AND st.description = 'Valid' AND o.bus_segment_dw_id = 3"""

SALE_RECORD_SQL = f"SELECT {_SALE_COLUMNS_SQL.format(cust='m.catering_cust_nbr')} {_RESOLVED_SQL}"

ELIGIBLE_SALES_SQL = f"""
SELECT {_SALE_COLUMNS_SQL.format(cust='m.catering_cust_nbr')}, {_BUSINESS_DAY_SQL} AS business_day
{_RESOLVED_SQL} {_ELIGIBLE_WHERE_SQL}
  AND {_BUSINESS_DAY_SQL} BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'"""

CHANGED_SINCE_ORDERS_SQL = """
SELECT * FROM cafe_orders
WHERE update_dttm >= TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 1 HOUR"""

CATERING_SALES_BY_DATE_SQL = f"""
SELECT {_SALE_COLUMNS_SQL.format(cust='m.catering_cust_nbr')}
{_RESOLVED_SQL} {_ELIGIBLE_WHERE_SQL}
  AND {_BUSINESS_DAY_SQL} BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  AND o.update_dttm >= TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 1 HOUR"""

CAT30_SALES_BY_DATE_SQL = f"""
SELECT {_SALE_COLUMNS_SQL.format(cust='h.catering_cust_nbr')}, {_BUSINESS_DAY_SQL} AS business_day
{_RESOLVED_SQL}
  JOIN members h ON h.hub_cust_id = o.pos_cust_acct_id
  {_ELIGIBLE_WHERE_SQL}
  AND {_BUSINESS_DAY_SQL} BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  AND o.update_dttm >= TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 1 HOUR
  AND s.description = 'CATERING_3_0' AND m.catering_cust_nbr = -1"""

SALE_BY_ID_SQL = f"""
SELECT {_SALE_COLUMNS_SQL.format(cust='m.catering_cust_nbr')}
{_RESOLVED_SQL} {_ELIGIBLE_WHERE_SQL}
  AND o.cafe_ord_dw_id IN (
    SELECT TRY_CAST(trim(ccd_sales_number) AS BIGINT) FROM opportunities
    WHERE regexp_full_match(trim(ccd_sales_number), '[+-]?[0-9]{{1,18}}'))"""

COUNT_CATERING_SALES_SQL = f"""
SELECT count(*) AS sale_count
{_RESOLVED_SQL} {_ELIGIBLE_WHERE_SQL}
  AND {_BUSINESS_DAY_SQL} BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  AND o.insert_dttm >= TIMESTAMP '2025-06-01 00:00:00'"""

DISCOUNTS_BY_DATE_SQL = f"""
SELECT li.code AS discount_code, o.cafe_ord_dw_id AS sale_dw_id, o.disc_loc_amt AS discount_amt
FROM order_lines o
JOIN wh_codes li ON li.dim_name = 'std_line_item' AND li.dw_id = o.std_line_dw_id
JOIN wh_codes st ON st.dim_name = 'std_ord_status' AND st.dw_id = o.std_ord_status_dw_id
JOIN wh_codes d ON d.dim_name = 'ord_dest' AND d.dw_id = o.ord_dest_dw_id
WHERE li.description = 'DISCOUNT'
  AND li.code IN ('DSC001', 'DSC002', 'DSC003', 'DSC004', 'DSC005')
  AND st.description = 'Valid' AND d.code IN ('8', '64')
  AND o.update_dttm BETWEEN TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 1 HOUR
                        AND TIMESTAMP '2025-07-01 12:00:00'
  AND {_BUSINESS_DAY_SQL} BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'"""

DCR_SALES_TO_PROCESS_SQL = """
SELECT r.reassignment_id, o.cafe_ord_dw_id, r.cafe_nbr,
       strftime(r.order_date, '%Y-%m-%d') AS order_date, r.pos_ord_nbr, r.dest_to,
       r.gross_loc_amt, r.sf_processed_flag, r.edw_processed_flag,
       row_number() OVER (ORDER BY r.reassignment_id, o.cafe_ord_dw_id) AS request_rank
FROM reassignments r
JOIN cafes c ON c.cafe_nbr = r.cafe_nbr
JOIN cafe_orders o ON o.cafe_dw_id = c.cafe_dw_id AND o.pos_ord_nbr = r.pos_ord_nbr
  AND o.day_dw_id = CAST(strftime(r.order_date, '%Y%m%d') AS BIGINT)
WHERE r.edw_processed_flag = 1 AND r.sf_processed_flag = 0"""

SALES_FEED_RECONCILIATION_SQL = f"""
SELECT {_BUSINESS_DAY_SQL} AS business_day,
       count(*) FILTER (WHERE o.update_dttm >= TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 1 HOUR)
         AS changed_sales,
       count(*) FILTER (WHERE o.insert_dttm >= TIMESTAMP '2025-06-01 00:00:00') AS inserted_sales,
       count(*) FILTER (WHERE o.insert_dttm >= TIMESTAMP '2025-06-01 00:00:00'
                        AND o.insert_dttm > o.pos_orig_close_dttm + INTERVAL 24 HOUR)
         AS late_arrivals
{_RESOLVED_SQL} {_ELIGIBLE_WHERE_SQL}
  AND {_BUSINESS_DAY_SQL} BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY 1
HAVING count(*) FILTER (WHERE o.update_dttm >= TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 1 HOUR) > 0
    OR count(*) FILTER (WHERE o.insert_dttm >= TIMESTAMP '2025-06-01 00:00:00') > 0"""

_ALL_ELIGIBLE_SQL = f"{_RESOLVED_SQL} {_ELIGIBLE_WHERE_SQL}"

LOST_CATERING_SALES_SQL = """
WITH f AS (
  SELECT o.cafe_ord_dw_id AS transaction_num,
         CAST(try_strptime(lpad(CAST(o.day_dw_id AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS business_day,
         NOT EXISTS (SELECT 1 FROM cafes c WHERE c.cafe_dw_id = o.cafe_dw_id) AS cafe_unknown,
         NOT EXISTS (SELECT 1 FROM members m WHERE m.catering_member_dw_id = o.catering_member_dw_id) AS member_unknown,
         NOT EXISTS (SELECT 1 FROM wh_codes s WHERE s.dim_name = 'ord_src_sys' AND s.dw_id = o.ord_src_sys_dw_id)
           AS source_unknown,
         o.tot_txn_usd_amt AS total_amt
  FROM cafe_orders o
  WHERE o.bus_segment_dw_id = 3
    AND o.ord_dest_dw_id IN (SELECT dw_id FROM wh_codes WHERE dim_name = 'ord_dest' AND code IN ('8', '64'))
    AND o.std_ord_status_dw_id IN (SELECT dw_id FROM wh_codes WHERE dim_name = 'std_ord_status' AND description = 'Valid'))
SELECT * FROM f WHERE cafe_unknown OR member_unknown OR source_unknown"""

SALE_COORDINATORS_SQL = f"""
WITH s AS (SELECT o.cafe_ord_dw_id AS transaction_num, c.cafe_nbr AS store_nbr, o.pos_orig_close_dttm AS closed_at
           {_ALL_ELIGIBLE_SQL}),
e AS (SELECT s.transaction_num, coalesce(j.first_name, '') || ' ' || coalesce(j.last_name, '') || ' '
               || coalesce(j.employee_nbr, '') AS entry
      FROM s JOIN staff_spans d ON d.span_type_code = 'DEPT_DW_ID' AND regexp_matches(d.dept_code, '^[0-9]{{6}}')
               AND left(d.dept_code, 6) = CAST(s.store_nbr AS VARCHAR)
               AND s.closed_at BETWEEN d.effective_start_date AND d.effective_end_date
      JOIN staff_spans j ON j.employee_dw_id = d.employee_dw_id AND j.span_type_code = 'JOB_CODE_DW_ID'
               AND j.job_desc = 'Catering Coordinator'
               AND s.closed_at BETWEEN j.effective_start_date AND j.effective_end_date)
SELECT s.*, l.catering_coordinators
FROM s LEFT JOIN (SELECT transaction_num, string_agg(entry, '|' ORDER BY entry COLLATE "C") AS catering_coordinators
                  FROM e GROUP BY 1) l USING (transaction_num)"""

SURVIVING_CUSTOMER_SALES_SQL = f"""
WITH RECURSIVE p AS (
  SELECT m.catering_member_dw_id AS id, n.catering_member_dw_id AS next
  FROM members m LEFT JOIN members n ON n.catering_member_dw_id = m.catering_member_dw_id_xref
    AND n.catering_member_dw_id <> m.catering_member_dw_id),
walk AS (SELECT id, id AS here, [id] AS path, false AS looped FROM p
         UNION ALL
         SELECT w.id, p.next, list_append(w.path, p.next), list_contains(w.path, p.next)
         FROM walk w JOIN p ON p.id = w.here WHERE p.next IS NOT NULL AND NOT w.looped),
s AS (SELECT id, CASE WHEN looped THEN list_min(list_slice(path, list_position(path, here), len(path))) ELSE here END AS survivor
      FROM walk JOIN p USING (id) WHERE looped OR here IN (SELECT id FROM p WHERE next IS NULL)),
o AS (SELECT s.survivor, s.id, o.tot_txn_usd_amt AS amt FROM (SELECT o.* {_ALL_ELIGIBLE_SQL}) o
      JOIN s ON s.id = o.catering_member_dw_id)
SELECT m.catering_member_dw_id, m.catering_cust_nbr,
       (SELECT count(*) FROM s WHERE s.survivor = m.catering_member_dw_id AND s.id <> s.survivor) AS members_merged,
       count(*) AS sale_count, count(*) FILTER (WHERE o.id <> o.survivor) AS stray_count,
       CAST(sum(o.amt) AS DECIMAL(28, 2)) AS total_amt
FROM o JOIN members m ON m.catering_member_dw_id = o.survivor GROUP BY ALL"""
