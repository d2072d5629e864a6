"""Customer corrections on sales, and the destination-reassignment flags.

A correction names a sale by business day, cafe number and ticket (or order
id) and the customer it belongs to.  Keys are resolved once, as joins to
per-number counts, and the facts are rewritten by one left join each, so a
batch of corrections costs a few shuffles however many requests it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caterlink.functions.columns import as_timestamp, business_day, day_id_of

UNKNOWN_CUSTOMER = -2     # result code: no member holds the customer number
AMBIGUOUS_OR_FAILED = -1  # result code: cafe or customer unknown or not unique
PLACEHOLDER_MEMBER = -1   # member id of sales not yet tied to a customer
KEY_LOOKUP_STEP = 10      # audit step in which a correction's keys are looked up


def placeholder_corrections(orders: DataFrame, cafes: DataFrame) -> DataFrame:
    """Corrections implied by the tills: each sale on the placeholder member with
    a customer number keyed at the till, as (business_day, cafe_nbr,
    pos_ord_nbr, cust_nbr); repeats collapse."""
    on_placeholder = orders.where((F.col("catering_member_dw_id") == PLACEHOLDER_MEMBER)
                                  & F.col("pos_catering_cust_nbr").isNotNull())
    return (on_placeholder.join(cafes.select("cafe_dw_id", "cafe_nbr"), "cafe_dw_id")
            .select(business_day().alias("business_day"), "cafe_nbr", "pos_ord_nbr",
                    F.col("pos_catering_cust_nbr").alias("cust_nbr"))
            .distinct())


def _unique_owner(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(f"{name}_matches"),
                               F.when(F.count(F.lit(1)) == 1, F.min(value)).alias(name))


def resolve_sale_keys(requests: DataFrame, cafes: DataFrame, members: DataFrame,
                      cafe_col: str = "cafe_nbr", cust_col: str = "cust_nbr") -> DataFrame:
    """Add ``day_dw_id``, ``cafe_dw_id``, ``catering_member_dw_id``,
    ``resolve_code`` (-2 unknown customer, -1 cafe or customer not unique,
    0 resolved) and ``error_text``, the reason for -1; the ids are null unless
    the code is 0."""
    cafe_keys = _unique_owner(
        cafes.select(F.col("cafe_nbr").alias(cafe_col), "cafe_dw_id")
        .join(requests.select(cafe_col).distinct(), cafe_col, "left_semi"),
        cafe_col, "cafe_dw_id", "cafe")
    member_keys = _unique_owner(
        members.select(F.col("catering_cust_nbr").alias(cust_col), "catering_member_dw_id")
        .join(requests.select(cust_col).distinct(), cust_col, "left_semi"),
        cust_col, "catering_member_dw_id", "member")
    joined = (requests.join(cafe_keys, cafe_col, "left").join(member_keys, cust_col, "left"))
    code = (F.when(F.col("member_matches").isNull(), F.lit(UNKNOWN_CUSTOMER))
            .when((F.coalesce(F.col("cafe_matches"), F.lit(0)) != 1)
                  | (F.col("member_matches") != 1)
                  | F.col("business_day").isNull(), F.lit(AMBIGUOUS_OR_FAILED))
            .otherwise(F.lit(0)).cast("int"))
    ok = code == 0
    several_cafes, several_members = F.col("cafe_matches") > 1, F.col("member_matches") > 1
    reason = (F.when(several_cafes & several_members, F.lit("several cafes and customers"))
              .when(several_cafes, F.lit("several cafes"))
              .when(several_members, F.lit("several customers"))
              .when(F.col("cafe_matches").isNull(), F.lit("unknown cafe"))
              .otherwise(F.lit("no business day")))
    return joined.select(
        *requests.columns,
        F.when(ok, day_id_of("business_day")).alias("day_dw_id"),
        F.when(ok, F.col("cafe")).alias("cafe_dw_id"),
        F.when(ok, F.col("member")).alias("catering_member_dw_id"),
        code.alias("resolve_code"),
        F.when(code == AMBIGUOUS_OR_FAILED, reason).alias("error_text"))


def touched_days(resolved: DataFrame) -> list[int]:
    """Business days (``day_dw_id``) that resolved corrections touch.

    Bounded by the calendar, so it is fetched to the driver and used as a
    partition filter on the facts.
    """
    days = resolved.where(F.col("resolve_code") == 0).select("day_dw_id").distinct()
    return sorted(r[0] for r in days.collect())


def reassign_client(orders: DataFrame, lines: DataFrame, resolved: DataFrame,
                    sale_key: str, request_cols: list[str], as_of,
                    days: list[int] | None = None):
    """Apply resolved corrections to both facts.

    ``sale_key`` is the third key besides day and cafe (``pos_ord_nbr`` or
    ``cafe_ord_dw_id``).  Every order and line on a resolved key gets the new
    member, ``update_dttm = as_of`` and ``version`` + the number of requests
    on that key (even when the member is unchanged); with several requests the
    last in request order names the member.

    Returns ``(results, new_orders, new_lines)``: one result row per request
    (``result_code`` = its resolve code when negative, else the number of
    orders on its key; ``error_text`` = the reason for -1), and the rewritten facts.  With ``days`` (see
    ``touched_days``) the facts are read and returned for those business days
    only, so a batch of corrections rewrites only the partitions it touches.
    """
    if days is not None:
        orders = orders.where(F.col("day_dw_id").isin(days))
        lines = lines.where(F.col("day_dw_id").isin(days))
    keys = ["day_dw_id", "cafe_dw_id", sale_key]
    good = resolved.where(F.col("resolve_code") == 0)
    per_key = good.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n_requests"),
        F.max_by("catering_member_dw_id", F.struct(*request_cols)).alias("_member"))
    at = F.lit(as_timestamp(as_of))

    def rewrite(fact: DataFrame) -> DataFrame:
        joined = fact.join(per_key, keys, "left")
        hit = F.col("_n_requests").isNotNull()
        return joined.select(*[
            F.when(hit, F.col("_member")).otherwise(F.col(c)).alias(c)
            if c == "catering_member_dw_id"
            else F.when(hit, at).otherwise(F.col(c)).alias(c) if c == "update_dttm"
            else F.when(hit, F.col("version") + F.col("_n_requests")).otherwise(F.col("version"))
            .alias(c) if c == "version"
            else F.col(c)
            for c in fact.columns])

    order_counts = (orders.select(*keys).join(good.select(*keys).distinct(), keys, "left_semi")
                    .groupBy(*keys).agg(F.count(F.lit(1)).alias("_orders")))
    results = resolved.join(order_counts, keys, "left").select(
        *request_cols,
        F.when(F.col("resolve_code") < 0, F.col("resolve_code"))
        .otherwise(F.coalesce(F.col("_orders"), F.lit(0))).cast("int").alias("result_code"),
        "error_text")
    return results, rewrite(orders), rewrite(lines)


def corrected_orders(orders: DataFrame, lines: DataFrame, resolved: DataFrame,
                     sale_key: str, as_of) -> DataFrame:
    """Orders a correction batch updates: new member, stamp, version and the
    number of lines sharing the order's key."""
    keys = ["day_dw_id", "cafe_dw_id", sale_key]
    good = resolved.where(F.col("resolve_code") == 0)
    per_key = good.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("catering_member_dw_id", F.struct(*[c for c in resolved.columns
                                                     if c not in keys])).alias("_member"))
    hit = orders.join(per_key, keys)
    line_counts = (lines.select(*keys).join(per_key.select(*keys), keys, "left_semi")
                   .groupBy(*keys).agg(F.count(F.lit(1)).alias("line_count")))
    return hit.join(line_counts, keys, "left").select(
        "cafe_ord_dw_id", F.col("_member").alias("catering_member_dw_id"),
        F.lit(as_timestamp(as_of)).alias("update_dttm"),
        (F.col("version") + F.col("_n")).cast("bigint").alias("version"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"))


def mark_dcr_processed(reassignments: DataFrame, processed_ids: DataFrame):
    """Set the CRM flag to 1 on the given request ids.

    Returns ``(marked, count)``: the given requests with new flags, and the
    number of distinct processed ids (one small aggregate job).
    """
    ids = processed_ids.select("reassignment_id").distinct().withColumn("_hit", F.lit(True))
    marked = reassignments.join(ids, "reassignment_id", "left").select(*[
        F.when(F.col("_hit"), F.lit(1)).otherwise(F.col(c)).cast("int").alias(c)
        if c == "sf_processed_flag" else F.col(c) for c in reassignments.columns])
    count = ids.count()
    return marked, count


def audit_rows(calls: DataFrame, request_cols: list[str], process_id: int) -> DataFrame:
    """One audit row per correction call: its request (day, cafe, sale, customer),
    process id, result, whether it failed (-1), in which step and why."""
    failed = F.col("result_code") == AMBIGUOUS_OR_FAILED
    names = ("business_day", "cafe_nbr", "sale_nbr", "cust_nbr")
    return calls.select(
        *[F.col(c).alias(name) for c, name in zip(request_cols, names)],
        F.lit(process_id).cast("int").alias("process_id"), "result_code",
        failed.alias("failed"), F.when(failed, F.lit(KEY_LOOKUP_STEP)).alias("error_step"),
        "error_text")


def placeholder_backlog(orders: DataFrame, cafes: DataFrame, members: DataFrame) -> DataFrame:
    """Per business day, the sales still on the placeholder member and what
    their till customer numbers would resolve to: ``correctable`` (code 0),
    ``ambiguous`` (-1), ``unknown_customer`` (-2) and ``no_customer`` (no number
    keyed at the till or no known cafe).

    Counts are of orders, not of distinct requests; the per-order join with
    the resolved requests is on the request key, so nothing is multiplied.
    """
    placeholder = orders.where(F.col("catering_member_dw_id") == PLACEHOLDER_MEMBER).join(
        cafes.select("cafe_dw_id", "cafe_nbr"), "cafe_dw_id", "left").select(
        business_day().alias("business_day"), "cafe_nbr", "pos_ord_nbr",
        F.col("pos_catering_cust_nbr").alias("cust_nbr"))
    requests = placeholder.where(F.col("cust_nbr").isNotNull()
                                 & F.col("cafe_nbr").isNotNull()).distinct()
    codes = resolve_sale_keys(requests, cafes, members).select(
        "business_day", "cafe_nbr", "pos_ord_nbr", "cust_nbr", "resolve_code")
    c = codes.alias("c")
    p = placeholder.alias("p")
    keyed = p.join(c, F.col("p.business_day").eqNullSafe(F.col("c.business_day"))
                   & (F.col("p.cafe_nbr") == F.col("c.cafe_nbr"))
                   & (F.col("p.pos_ord_nbr") == F.col("c.pos_ord_nbr"))
                   & (F.col("p.cust_nbr") == F.col("c.cust_nbr")), "left").select(
        F.col("p.business_day").alias("business_day"), F.col("c.resolve_code"))
    code = F.col("resolve_code")
    return keyed.groupBy("business_day").agg(
        F.count(F.lit(1)).alias("placeholder_sales"),
        F.count_if(code == 0).alias("correctable"),
        F.count_if(code == AMBIGUOUS_OR_FAILED).alias("ambiguous"),
        F.count_if(code == UNKNOWN_CUSTOMER).alias("unknown_customer"),
        F.count_if(code.isNull()).alias("no_customer"))
