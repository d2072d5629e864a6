"""Checks that tables which should agree still do: orders with their lines, and
the warehouse's sales with the CRM's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caterlink.functions.columns import number_to_text

# What a line copies from its order, by the difference that reports it.
SHARED_COLUMNS = {
    "ticket_differs": ("day_dw_id", "cafe_dw_id", "pos_ord_nbr"),
    "member_differs": ("catering_member_dw_id",),
    "status_differs": ("std_ord_status_dw_id",),
    "dest_differs": ("ord_dest_dw_id",),
}


def order_line_drift(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that were loaded more than once, have no order or differ from it.

    One row per such line id, with a flag per kind of difference (null equals
    null) and the number of ``copies``.  Where copies of a line disagree, a flag
    holds for any of them.
    """
    shared = [c for columns in SHARED_COLUMNS.values() for c in columns]
    of_order = orders.select("cafe_ord_dw_id", F.struct(*shared).alias("_order"))

    def differs(columns: tuple[str, ...]):
        same = F.lit(True)
        for c in columns:
            same = same & F.col(c).eqNullSafe(F.col(f"_order.{c}"))
        return F.col("_order").isNotNull() & ~same

    flags = {"order_missing": F.col("_order").isNull(),
             **{name: differs(columns) for name, columns in SHARED_COLUMNS.items()}}
    checked = lines.join(of_order, "cafe_ord_dw_id", "left").groupBy("cafe_ord_line_item_dw_id").agg(
        F.min("cafe_ord_dw_id").alias("cafe_ord_dw_id"),
        *[F.bool_or(flag).alias(name) for name, flag in flags.items()], F.count(F.lit(1)).alias("copies"))
    return checked.where(" OR ".join([*flags, "copies > 1"]))


def crm_sales_reconciliation(sales: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Eligible sales and CRM sale records side by side, one row per sale number.

    ``finding`` tells whether both sides have the number once; for those rows
    the close dates and total amounts are compared.  CRM records are counted per
    number before the join, so repeated ones never multiply rows.
    """
    key = F.trim("ccd_sales_number")
    in_crm = opportunities.where(key != "").groupBy(key.alias("ccd_sales_number")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("close_date").alias("close_date"),
        F.min("total_sale_amount").alias("total_sale_amount"))
    sold = sales.select(number_to_text("transaction_num").alias("ccd_sales_number"),
                        F.to_date("transaction_dt").alias("_sold_on"), "total_amt",
                        F.lit(True).alias("_eligible"))
    finding = (F.when(F.col("_eligible").isNull(), F.lit("not an eligible sale"))
               .when(F.col("_n").isNull(), F.lit("missing in CRM"))
               .when(F.col("_n") > 1, F.lit("repeated in CRM")).otherwise(F.lit("matched")))
    matched = F.col("finding") == "matched"
    return sold.join(in_crm, "ccd_sales_number", "full").withColumn("finding", finding).select(
        "ccd_sales_number", "finding", F.coalesce("_n", F.lit(0)).alias("crm_record_count"),
        F.when(matched, F.coalesce(F.col("close_date") == F.col("_sold_on"), F.lit(False)))
        .alias("date_matches"),
        F.when(matched, F.col("total_sale_amount") - F.col("total_amt")).alias("amount_difference"))
