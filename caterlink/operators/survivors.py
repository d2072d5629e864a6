"""Who is left of merged customers: the end of each member's chain of pointers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caterlink.session import written


def survivors(members: DataFrame) -> DataFrame:
    """Each merged ``member`` with the ``survivor`` at the end of its pointers.

    A chain ends at a member that points at itself, at nobody or at no known member;
    where pointers run in a circle, its smallest id survives.

    Every round doubles the steps that a member looks ahead, and keeps the least id met
    on the way.  A way that has the same least id twice in a row has gone round a circle.
    """
    own = members.select(F.col("catering_member_dw_id").alias("member"), F.col("catering_member_dw_id_xref").alias("jump"))
    merged = own.where("member <> jump").join(own.select(F.col("member").alias("jump")), "jump", "left_semi")
    ends = merged.select(F.col("jump").alias("member")).distinct().join(merged, "member", "left_anti")
    state = written(merged.select("member", "jump").unionByName(ends, allowMissingColumns=True).select(
        "member", "jump", F.col("member").alias("last"), F.col("member").alias("least")), "survivors")
    while True:
        going = state.where("jump is not null")
        there = going.select(F.col("member").alias("jump"), F.col("jump").alias("beyond"), F.col("least").alias("next_least"))
        beyond = going.select(F.col("member").alias("beyond"), F.col("least").alias("last_least"))
        ways = going.select("jump").distinct().join(there, "jump", "left").join(beyond, "beyond", "left")
        if ways.where("next_least is null or last_least is null or next_least <> last_least").isEmpty():
            break
        ahead = state.select(F.col("member").alias("jump"), F.col("jump").alias("then"), F.col("last").alias("end"),
                             F.col("least").alias("next_least"))
        state = written(going.join(ahead, "jump").select(
            "member", F.col("then").alias("jump"), F.col("end").alias("last"), F.least("least", "next_least").alias("least"))
            .unionByName(state.where("jump is null")), "survivors")
    circles = going.join(there, "jump").select("member", F.col("next_least").alias("survivor"))
    return state.where("jump is null").select("member", F.col("last").alias("survivor")).unionByName(circles).where("member <> survivor")


def sales_of_survivors(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Per surviving member its sales (``catering_member_dw_id``, ``tot_txn_usd_amt``), those
    still booked to a member that was merged into it among them."""
    merged = survivors(members)
    per_member = sales.groupBy(F.col("catering_member_dw_id").alias("member")).agg(
        F.count("*").alias("n"), F.sum("tot_txn_usd_amt").alias("amount"))
    sold = per_member.join(merged, "member", "left").groupBy(F.coalesce("survivor", "member").alias("catering_member_dw_id")).agg(
        F.sum("n").alias("sale_count"), F.sum(F.when(F.col("survivor").isNotNull(), F.col("n")).otherwise(0)).alias("stray_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amt"))
    given_up = merged.groupBy(F.col("survivor").alias("catering_member_dw_id")).agg(F.count("*").alias("members_merged"))
    return (sold.join(members.select("catering_member_dw_id", "catering_cust_nbr"), "catering_member_dw_id")
            .join(given_up, "catering_member_dw_id", "left").select(
                "catering_member_dw_id", "catering_cust_nbr", F.coalesce("members_merged", F.lit(0)).alias("members_merged"),
                "sale_count", "stray_count", "total_amt"))
