"""The sales, discount and reassignment feeds of the warehouse.

The order fact is joined to its cafe, destination, source-system and member
dimensions and projected to the 26-field sale record the CRM receives.  The
small code dimensions come from the fixed-size ``wh_codes`` table and are
broadcast; cafes and members grow with the data, so their join strategy is
left to adaptive execution (which also splits the hot placeholder member -1).
Business-day bounds are applied to the numeric ``day_dw_id`` so they reach the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caterlink.functions.columns import (as_timestamp, business_day, day_id, day_id_of,
                                         whole_number_text)
from caterlink.operators.ranking import global_row_number
from caterlink.sources.incremental import DEFAULT_OVERLAP, changed_since

CATERING_DEST_CODES = ("8", "64")      # destination codes that count as catering
VALID_STATUS = "Valid"                 # standard order status of a countable sale
CATERING_SEGMENT = 3                   # business segment of catering
PLACEHOLDER_CUSTOMER = -1              # customer number of the unresolved-sale member
CATERING_3_0 = "CATERING_3_0"          # source system of Catering 3.0 sales
DISCOUNT_CODES = ("DSC001", "DSC002", "DSC003", "DSC004", "DSC005")


def code_dimension(wh_codes: DataFrame, dim_name: str) -> DataFrame:
    """One slice of the fixed-size code table, broadcast-ready."""
    return F.broadcast(wh_codes.where(F.col("dim_name") == dim_name)
                       .select("dw_id", "code", "description"))


def resolved_orders(orders: DataFrame, cafes: DataFrame, members: DataFrame,
                    wh_codes: DataFrame) -> DataFrame:
    """Orders inner-joined to cafe, destination, source system and member.

    A null or unknown key drops the order.  Keeps the order columns and adds
    ``cafe_nbr``, ``dest_code``, ``dest_desc``, ``src_desc`` and ``cust_nbr``.
    """
    dest = code_dimension(wh_codes, "ord_dest").select(
        F.col("dw_id").alias("ord_dest_dw_id"), F.col("code").alias("dest_code"),
        F.col("description").alias("dest_desc"))
    src = code_dimension(wh_codes, "ord_src_sys").select(
        F.col("dw_id").alias("ord_src_sys_dw_id"), F.col("description").alias("src_desc"))
    cafe = cafes.select("cafe_dw_id", "cafe_nbr")
    member = members.select("catering_member_dw_id",
                            F.col("catering_cust_nbr").alias("cust_nbr"))
    return (orders.join(dest, "ord_dest_dw_id").join(src, "ord_src_sys_dw_id")
            .join(cafe, "cafe_dw_id").join(member, "catering_member_dw_id"))


def sale_columns(joined: DataFrame, cust_acct: str = "cust_nbr"):
    """The 26 sale-record columns, in record order, from ``resolved_orders`` rows."""
    return [
        F.col("cafe_nbr").alias("store_nbr"),
        F.col("tot_txn_usd_amt").alias("total_amt"),
        F.col("grs_usd_amt").alias("pretax_sales_amt"),
        F.col("net_loc_amt"),
        F.col("net_tot_usd_amt").alias("pos_net_amt"),
        F.col("tax_usd_amt").alias("tax_amt"),
        F.col("srvc_chg_usd_amt").alias("delivery_amt"),
        F.col("tip_usd_amt").alias("gratuity_amt"),
        F.col("tot_txn_loc_amt").alias("loc_total_amt"),
        F.col("grs_loc_amt").alias("loc_pretax_sales_amt"),
        F.col("net_tot_loc_amt").alias("loc_pos_net_amt"),
        F.col("tax_loc_amt").alias("loc_tax_amt"),
        F.col("srvc_chg_loc_amt").alias("loc_delivery_amt"),
        F.col("tip_loc_amt").alias("loc_gratuity_amt"),
        F.col("dest_desc").alias("pick_dlvry"),
        F.col("pos_ord_comments").alias("other_info"),
        F.col(cust_acct).alias("cust_acct"),
        F.col("pos_catering_cust_nbr").alias("pos_cust_acct"),
        F.col("pos_on_acct_nbr"),
        F.date_format(F.col("pos_orig_close_dttm"), "yyyy-MM-dd").alias("transaction_dt"),
        F.col("pos_emp_server_id").alias("emp_nbr"),
        F.col("cafe_ord_dw_id").alias("transaction_num"),
        F.col("src_desc"),
        F.col("pos_ord_nbr").alias("pos_ord_num"),
        F.col("pos_loyalty_card_nbr").alias("loy_card_nbr"),
        F.col("src_sys_ord_nbr"),
    ]


def sale_record(orders: DataFrame, cafes: DataFrame, members: DataFrame,
                wh_codes: DataFrame) -> DataFrame:
    """Every resolvable order as a 26-field sale record."""
    joined = resolved_orders(orders, cafes, members, wh_codes)
    return joined.select(*sale_columns(joined))


def business_day_filter(df: DataFrame, start=None, end=None, col: str = "day_dw_id") -> DataFrame:
    """Keep rows whose ``yyyymmdd`` day lies in [start, end]; an absent bound is open."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(day_id(start)))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(day_id(end)))
    if start is not None or end is not None:
        df = df.where(business_day(col).isNotNull())
    return df


def eligible_orders(orders: DataFrame, cafes: DataFrame, members: DataFrame,
                    wh_codes: DataFrame, start=None, end=None) -> DataFrame:
    """``resolved_orders`` limited to catering sales: destination 8 or 64, status
    ``Valid``, segment 3 and business day in range."""
    facts = business_day_filter(orders.where(F.col("bus_segment_dw_id") == CATERING_SEGMENT),
                                start, end)
    valid = code_dimension(wh_codes, "std_ord_status").where(
        F.col("description") == VALID_STATUS).select(F.col("dw_id").alias("std_ord_status_dw_id"))
    joined = resolved_orders(facts.join(valid, "std_ord_status_dw_id", "left_semi"),
                             cafes, members, wh_codes)
    return joined.where(F.col("dest_code").isin(*CATERING_DEST_CODES))


def eligible_sales(orders: DataFrame, cafes: DataFrame, members: DataFrame,
                   wh_codes: DataFrame, start=None, end=None) -> DataFrame:
    """Catering sales as sale records, plus ``business_day``."""
    joined = eligible_orders(orders, cafes, members, wh_codes, start, end)
    return joined.select(*sale_columns(joined), business_day().alias("business_day"))


def lost_sales(orders: DataFrame, cafes: DataFrame, members: DataFrame, wh_codes: DataFrame) -> DataFrame:
    """Valid catering orders that no feed can send, as their cafe, member or source
    system is unknown, with a flag for each.  With ``eligible_sales`` these are all
    valid catering orders."""
    known = lambda table, key, flag: table.select(key).distinct().withColumn(flag, F.lit(False))
    valid = code_dimension(wh_codes, "std_ord_status").where(F.col("description") == VALID_STATUS).select(
        F.col("dw_id").alias("std_ord_status_dw_id"))
    catering = code_dimension(wh_codes, "ord_dest").where(F.col("code").isin(*CATERING_DEST_CODES)).select(
        F.col("dw_id").alias("ord_dest_dw_id"))
    source = code_dimension(wh_codes, "ord_src_sys").select(F.col("dw_id").alias("ord_src_sys_dw_id"))
    flags = ("cafe_unknown", "member_unknown", "source_unknown")
    rows = (orders.where(F.col("bus_segment_dw_id") == CATERING_SEGMENT)
            .join(valid, "std_ord_status_dw_id", "left_semi").join(catering, "ord_dest_dw_id", "left_semi")
            .join(known(cafes, "cafe_dw_id", flags[0]), "cafe_dw_id", "left")
            .join(known(members, "catering_member_dw_id", flags[1]), "catering_member_dw_id", "left")
            .join(known(source, "ord_src_sys_dw_id", flags[2]), "ord_src_sys_dw_id", "left"))
    return rows.select(F.col("cafe_ord_dw_id").alias("transaction_num"), business_day().alias("business_day"),
                       *[F.coalesce(f, F.lit(True)).alias(f) for f in flags],
                       F.col("tot_txn_usd_amt").alias("total_amt")).where(" or ".join(flags))


def catering_sales_by_date(orders: DataFrame, cafes: DataFrame, members: DataFrame,
                           wh_codes: DataFrame, since, start=None, end=None,
                           with_business_day: bool = False) -> DataFrame:
    """Eligible sales whose order changed since ``since`` (one-hour overlap)."""
    changed = changed_since(orders, "update_dttm", since)
    joined = eligible_orders(changed, cafes, members, wh_codes, start, end)
    extra = [business_day().alias("business_day")] if with_business_day else []
    return joined.select(*sale_columns(joined), *extra)


def cat30_sales_by_date(orders: DataFrame, cafes: DataFrame, members: DataFrame,
                        wh_codes: DataFrame, since, start=None, end=None) -> DataFrame:
    """Changed Catering 3.0 sales still on the placeholder customer, with the
    customer recovered from the hub id keyed at the till.

    The hub-id join is an inner join: an unknown hub id drops the sale and a
    hub id shared by two members gives two rows.
    """
    changed = changed_since(orders, "update_dttm", since)
    joined = eligible_orders(changed, cafes, members, wh_codes, start, end).where(
        (F.col("src_desc") == CATERING_3_0) & (F.col("cust_nbr") == PLACEHOLDER_CUSTOMER))
    by_hub = members.where(F.col("hub_cust_id").isNotNull()).select(
        F.col("hub_cust_id").alias("pos_cust_acct_id"),
        F.col("catering_cust_nbr").alias("recovered_cust_nbr"))
    paired = joined.join(by_hub, "pos_cust_acct_id")
    return paired.select(*sale_columns(paired, cust_acct="recovered_cust_nbr"),
                         business_day().alias("business_day"))


def crm_sale_ids(opportunities: DataFrame) -> DataFrame:
    """Distinct warehouse order ids named by CRM sales (``ccd_sales_number``)."""
    return (opportunities.select(whole_number_text("ccd_sales_number").alias("transaction_num"))
            .where(F.col("transaction_num").isNotNull()).distinct())


def sale_by_id(orders: DataFrame, cafes: DataFrame, members: DataFrame, wh_codes: DataFrame,
               ids: DataFrame) -> DataFrame:
    """Eligible sales (no date or change bound) whose order id is in ``ids``.

    ``ids`` is a one-column DataFrame ``transaction_num``; a semi-join keeps
    at most one row per id whatever the id repeats.
    """
    wanted = ids.select(F.col("transaction_num").alias("cafe_ord_dw_id"))
    joined = eligible_orders(orders.join(wanted, "cafe_ord_dw_id", "left_semi"),
                             cafes, members, wh_codes)
    return joined.select(*sale_columns(joined))


def count_catering_sales(orders: DataFrame, cafes: DataFrame, members: DataFrame,
                         wh_codes: DataFrame, inserted_since, start=None,
                         end=None) -> DataFrame:
    """One row: the number of eligible sales inserted at or after ``inserted_since``."""
    inserted = orders.where(F.col("insert_dttm") >= F.lit(as_timestamp(inserted_since)))
    return (eligible_orders(inserted, cafes, members, wh_codes, start, end)
            .agg(F.count(F.lit(1)).alias("sale_count")))


def discounts_by_date(lines: DataFrame, wh_codes: DataFrame, since, until=None, start=None,
                      end=None, codes: Iterable[str] = DISCOUNT_CODES,
                      drop_copies: bool = False) -> DataFrame:
    """Discount lines with a listed code, valid status and catering destination,
    changed in the window; one row per line row, or per line with ``drop_copies``."""
    wanted = sorted(set(codes))
    line_items = code_dimension(wh_codes, "std_line_item").where(
        (F.col("description") == "DISCOUNT") & F.col("code").isin(*wanted)).select(
        F.col("dw_id").alias("std_line_dw_id"), F.col("code").alias("discount_code"))
    valid = code_dimension(wh_codes, "std_ord_status").where(
        F.col("description") == VALID_STATUS).select(F.col("dw_id").alias("std_ord_status_dw_id"))
    dest = code_dimension(wh_codes, "ord_dest").where(
        F.col("code").isin(*CATERING_DEST_CODES)).select(F.col("dw_id").alias("ord_dest_dw_id"))
    changed = business_day_filter(changed_since(lines, "update_dttm", since, until), start, end)
    found = (changed.join(line_items, "std_line_dw_id")
             .join(valid, "std_ord_status_dw_id", "left_semi")
             .join(dest, "ord_dest_dw_id", "left_semi"))
    if drop_copies:
        found = found.dropDuplicates(["cafe_ord_line_item_dw_id"])
    return found.select("discount_code", F.col("cafe_ord_dw_id").alias("sale_dw_id"),
                        F.col("disc_loc_amt").alias("discount_amt"))


def pending_reassignments(reassignments: DataFrame) -> DataFrame:
    """Requests done in the warehouse (flag 1) but not in the CRM (flag 0)."""
    return reassignments.where((F.col("edw_processed_flag") == 1)
                               & (F.col("sf_processed_flag") == 0))


def dcr_sales_to_process(reassignments: DataFrame, orders: DataFrame,
                         cafes: DataFrame) -> DataFrame:
    """Pending destination reassignments matched to their sales by business day,
    cafe number and ticket, ranked by request id then order id."""
    requests = pending_reassignments(reassignments).withColumn(
        "day_dw_id", day_id_of("order_date"))
    with_cafe = requests.join(cafes.select("cafe_dw_id", "cafe_nbr"), "cafe_nbr")
    matched = with_cafe.join(orders.select("day_dw_id", "cafe_dw_id", "pos_ord_nbr",
                                           "cafe_ord_dw_id"),
                             ["day_dw_id", "cafe_dw_id", "pos_ord_nbr"])
    rows = matched.select(
        "reassignment_id", "cafe_ord_dw_id", "cafe_nbr",
        F.date_format("order_date", "yyyy-MM-dd").alias("order_date"), "pos_ord_nbr",
        "dest_to", "gross_loc_amt", "sf_processed_flag", "edw_processed_flag")
    return global_row_number(rows, ["reassignment_id", "cafe_ord_dw_id"], "request_rank")



def sales_feed_reconciliation(orders: DataFrame, cafes: DataFrame, members: DataFrame,
                              wh_codes: DataFrame, since, start=None, end=None,
                              late_after_hours: int = 24) -> DataFrame:
    """Per business day of eligible sales: how many the incremental feed picks
    up (changed since ``since`` less the one-hour overlap), how many were
    inserted since ``since`` (what the reconciliation count sees), and how many
    of those arrived late (inserted more than ``late_after_hours`` after the
    sale closed).  One scan and one aggregation, combined map-side.
    """
    lower = as_timestamp(since) - DEFAULT_OVERLAP
    since_ts = F.lit(as_timestamp(since))
    joined = eligible_orders(orders, cafes, members, wh_codes, start, end)
    late = (F.col("insert_dttm") >= since_ts) & (
        F.col("insert_dttm") > F.col("pos_orig_close_dttm")
        + F.expr(f"INTERVAL {int(late_after_hours)} HOURS"))
    return joined.groupBy(business_day().alias("business_day")).agg(
        F.count_if(F.col("update_dttm") >= F.lit(lower)).alias("changed_sales"),
        F.count_if(F.col("insert_dttm") >= since_ts).alias("inserted_sales"),
        F.count_if(late).alias("late_arrivals")).where(
        (F.col("changed_sales") > 0) | (F.col("inserted_sales") > 0))
