"""Customer merges: the request queue, ordered replay and status publication.

A merge request (old number, new number) rewrites every member pointer equal
to the old member onto the new member, then moves each order whose member
points at the new member (and is not it) onto the new member, lines following
their order's ticket.  Requests apply one after another in ``merge_seq`` text
order; pointers are not followed transitively, so order matters.

``replay`` finds all of this without going through the requests one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caterlink.functions.columns import as_timestamp, midnight_days_before, number_to_text
from caterlink.operators.ranking import global_dense_rank, global_row_number
from caterlink.operators.replay import Replay, replay, visited, visitors
from caterlink.sources.incremental import changed_since

NEW, INWORK, FAIL1, FAIL2, LOADED = "NEW", "INWORK", "FAIL1", "FAIL2", "LOADED"
PENDING_STATUSES = (NEW, INWORK, FAIL1)
RETRY_DAYS = 7          # a failed request is retried for a week from its insert time
TICKET_KEY = ("day_dw_id", "pos_ord_nbr", "cafe_dw_id")


# --- the queue ----------------------------------------------------------------------------

def claim_merge_requests(queue: DataFrame) -> DataFrame:
    """``NEW`` becomes ``INWORK``; nothing else changes."""
    return queue.withColumn("status", F.when(F.col("status") == NEW, F.lit(INWORK))
                            .otherwise(F.col("status")))


def pending_merge_queue(queue: DataFrame) -> DataFrame:
    """After claiming, requests in ``INWORK`` or ``FAIL1`` with the dense rank
    of their ``merge_seq`` compared as text."""
    claimed = claim_merge_requests(queue).where(F.col("status").isin(INWORK, FAIL1))
    ranked = global_dense_rank(claimed, "merge_seq", "queue_rank")
    return ranked.select("merge_seq", "old_catering_cust_nbr", "new_catering_cust_nbr",
                         "status", "queue_rank")


def pending_requests(queue: DataFrame) -> DataFrame:
    """Distinct pending requests ``(merge_seq, old, new)`` with their replay order
    ``req_idx`` (text order of the name, then old, then new number).

    A request's ``status`` and ``insert_dttm`` come from its latest-inserted row;
    ``version`` is the largest of its rows.
    """
    pending = queue.where(F.col("status").isin(*PENDING_STATUSES))
    key = ["merge_seq", "old_catering_cust_nbr", "new_catering_cust_nbr"]
    latest = F.max_by(F.struct("status", "insert_dttm"),
                      F.struct(F.col("insert_dttm"), F.col("status")))
    grouped = pending.groupBy(*key).agg(latest.alias("_latest"),
                                        F.max("version").alias("version"))
    requests = grouped.select(*key, F.col("_latest.status").alias("status"),
                              F.col("_latest.insert_dttm").alias("insert_dttm"), "version")
    return global_row_number(requests, [F.col(k) for k in key], "req_idx")


def number_owners(members: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per customer number in ``numbers`` (column ``cust_nbr``): how many members
    hold it and, when exactly one, its id."""
    held = members.select(F.col("catering_cust_nbr").alias("cust_nbr"),
                          "catering_member_dw_id").join(numbers.distinct(), "cust_nbr",
                                                        "left_semi")
    return held.groupBy("cust_nbr").agg(
        F.count(F.lit(1)).alias("matches"),
        F.when(F.count(F.lit(1)) == 1, F.min("catering_member_dw_id")).alias("member_dw_id"))


def resolve_merge_members(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Attach the old and new members' own ids (null unless exactly one member
    holds the number) and the match counts."""
    numbers = requests.select(F.col("old_catering_cust_nbr").alias("cust_nbr")).unionByName(
        requests.select(F.col("new_catering_cust_nbr").alias("cust_nbr")))
    owners = number_owners(members, numbers)
    old = owners.select(F.col("cust_nbr").alias("old_catering_cust_nbr"),
                        F.col("member_dw_id").alias("old_member_dw_id"),
                        F.col("matches").alias("old_matches"))
    new = owners.select(F.col("cust_nbr").alias("new_catering_cust_nbr"),
                        F.col("member_dw_id").alias("new_member_dw_id"),
                        F.col("matches").alias("new_matches"))
    out = (requests.join(old, "old_catering_cust_nbr", "left")
           .join(new, "new_catering_cust_nbr", "left"))
    return out.select(
        "*", (F.col("old_member_dw_id").isNotNull() & F.col("new_member_dw_id").isNotNull())
        .alias("resolved")).fillna(0, ["old_matches", "new_matches"])


# --- ordered replay -------------------------------------------------------------------------

def replay_merges(resolved: DataFrame, members: DataFrame) -> Replay:
    """Replay the resolved requests in order on the members' pointers and their orders."""
    return replay(resolved.where("resolved").select(
        F.col("req_idx").alias("idx"), F.col("old_member_dw_id").alias("old"), F.col("new_member_dw_id").alias("new")),
        members.select(F.col("catering_member_dw_id").alias("member"), F.col("catering_member_dw_id_xref").alias("pointer")))


def apply_member_merges(members: DataFrame, merges: Replay, as_of) -> DataFrame:
    """Members whose pointer was rewritten at least once: final pointer, version
    raised by the number of rewrites, stamped ``as_of``."""
    return members.select("catering_member_dw_id", F.col("catering_member_dw_id_xref").alias("pointer"), "version").join(
        merges.pointers, "pointer").select(
        "catering_member_dw_id", F.col("final_pointer").alias("catering_member_dw_id_xref"),
        (F.col("version") + F.col("rewrites")).alias("version"), F.lit(as_timestamp(as_of)).alias("update_dttm"))


def order_moves(orders: DataFrame, merges: Replay) -> DataFrame:
    """Orders moved at least once: ticket, former and final member, and the first
    (``idx``) and ``last`` request that moves them, with the number of ``moves``."""
    return orders.select("cafe_ord_dw_id", *TICKET_KEY, F.col("catering_member_dw_id").alias("former_member_dw_id")).join(
        merges.orders.withColumnRenamed("member", "former_member_dw_id"), "former_member_dw_id") \
        .withColumnRenamed("final_member", "catering_member_dw_id")


def merged_order_members(moves: DataFrame) -> DataFrame:
    return moves.select("cafe_ord_dw_id", "former_member_dw_id", "catering_member_dw_id")


def shared_ticket_moves(moves: DataFrame, merges: Replay) -> DataFrame:
    """The distinct requests (``idx``) that move each ticket whose orders started under
    different ones."""
    starts = moves.groupBy(*TICKET_KEY).agg(F.min("idx").alias("first"), F.max("idx").alias("other")).where(
        "first < other").select(*TICKET_KEY)
    starts = moves.select(*TICKET_KEY, "idx").join(starts, list(TICKET_KEY), "left_semi").checkpoint()
    return starts if starts.isEmpty() else visited(merges.order_paths, starts)


def ticket_moves(moves: DataFrame, shared: DataFrame) -> DataFrame:
    """Per moved ticket the member of its last move and the number of requests that
    moved it; ``idx`` is the first of these, or null for the tickets of ``shared``."""
    several = shared.groupBy(*TICKET_KEY).agg(F.count("*").alias("distinct_moves"))
    return moves.groupBy(*TICKET_KEY).agg(
        F.max_by("catering_member_dw_id", "last").alias("catering_member_dw_id"), F.max("moves").alias("moves"),
        F.min("idx").alias("idx")).join(several, list(TICKET_KEY), "left").select(
        *TICKET_KEY, "catering_member_dw_id", F.coalesce("distinct_moves", "moves").alias("moves"),
        F.when(F.col("distinct_moves").isNull(), F.col("idx")).alias("idx"))


def line_moves(lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Distinct lines of the moved tickets (see ``ticket_moves``)."""
    return lines.select("cafe_ord_line_item_dw_id", *TICKET_KEY).distinct().join(tickets, list(TICKET_KEY))


def merged_line_members(moved_lines: DataFrame, as_of) -> DataFrame:
    """Per moved line: member of the last move, number of distinct requests, stamp."""
    return moved_lines.select("cafe_ord_line_item_dw_id", "catering_member_dw_id",
                              F.col("moves").alias("version_increase"), F.lit(as_timestamp(as_of)).alias("update_dttm"))


def changes_per_name(resolved: DataFrame, merges: Replay, members: DataFrame, moves: DataFrame,
                     shared: DataFrame, moved_lines: DataFrame) -> DataFrame:
    """Per merge name the distinct members, orders and lines that its requests changed."""
    names = resolved.select(F.col("req_idx").alias("idx"), "merge_seq")

    def per_name(counts: DataFrame, links: DataFrame, column: str) -> DataFrame:
        # A name's requests are neighbours in order.  What two of them change also passes
        # from one to the next, and is counted at the last.
        following = names.select(F.col("idx").alias("next"), F.col("merge_seq").alias("then"))
        last = names.join(links, "idx").withColumn("next", F.coalesce("next", -F.col("idx"))).join(
            following, "next", "left").where("then is null or then <> merge_seq")
        return counts.join(last.select("idx", "merge_seq"), "idx").groupBy("merge_seq").agg(F.sum("n").alias(column))

    starting = lambda rows: rows.groupBy("idx").agg(F.count("*").alias("n"))
    repointed = members.select(F.col("catering_member_dw_id_xref").alias("pointer")).join(merges.pointers, "pointer")
    lines = per_name(visitors(merges.order_paths, starting(moved_lines.where("idx is not null"))), merges.order_links, "n")
    on_shared = (moved_lines.where("idx is null").groupBy(*TICKET_KEY).agg(F.count("*").alias("n"))
                 .join(shared.join(names, "idx").select(*TICKET_KEY, "merge_seq").distinct(), list(TICKET_KEY)))
    counts = [per_name(visitors(merges.pointer_paths, starting(repointed)), merges.pointer_links, "members_repointed"),
              per_name(visitors(merges.order_paths, starting(moves)), merges.order_links, "orders_moved"),
              lines.unionByName(on_shared.select("merge_seq", "n")).groupBy("merge_seq").agg(F.sum("n").alias("lines_moved"))]
    out = names.select("merge_seq").distinct()
    for count in counts:
        out = out.join(count, "merge_seq", "left")
    return out.fillna(0)


# --- settling and publication -------------------------------------------------------------

def settle_merge_status(resolved: DataFrame, as_of, load_id: int) -> DataFrame:
    """Per pending name: status of its last request (``LOADED``, ``FAIL1`` or
    ``FAIL2``), version raised by its number of requests, stamp and load id."""
    cutoff = F.lit(midnight_days_before(as_of, RETRY_DAYS))
    outcome = (F.when(F.col("resolved"), F.lit(LOADED))
               .when(F.col("status").isin(NEW, INWORK), F.lit(FAIL1))
               .when(F.col("insert_dttm") > cutoff, F.lit(FAIL1))
               .otherwise(F.lit(FAIL2)))
    per_request = resolved.select("merge_seq", "req_idx", "version", outcome.alias("outcome"))
    return per_request.groupBy("merge_seq").agg(
        F.max_by("outcome", "req_idx").alias("status"),
        (F.max("version") + F.count(F.lit(1))).cast("bigint").alias("version")).select(
        "merge_seq", "status", "version", F.lit(as_timestamp(as_of)).alias("update_dttm"),
        F.lit(load_id).cast("bigint").alias("load_dw_id"))


def settled_queue(queue: DataFrame, settled: DataFrame) -> DataFrame:
    """The queue after settling: pending rows take their name's new status,
    version, stamp and load id; other rows are unchanged."""
    s = settled.select("merge_seq", F.col("status").alias("_s"), F.col("version").alias("_v"),
                       F.col("update_dttm").alias("_u"), F.col("load_dw_id").alias("_l"))
    hit = F.col("status").isin(*PENDING_STATUSES) & F.col("_s").isNotNull()
    joined = queue.join(s, "merge_seq", "left")
    return joined.select(
        "merge_seq", "old_catering_cust_nbr", "new_catering_cust_nbr",
        F.when(hit, F.col("_s")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_v")).otherwise(F.col("version")).alias("version"),
        F.when(hit, F.col("_l")).otherwise(F.col("load_dw_id")).alias("load_dw_id"),
        "insert_dttm",
        F.when(hit, F.col("_u")).otherwise(F.col("update_dttm")).alias("update_dttm"))


def merge_status_text(status, version) -> "F.Column":
    """The status the CRM shows: ``LOADED`` is ``Success``, ``FAIL1`` carries its version."""
    s = F.col(status) if isinstance(status, str) else status
    return (F.when(s == LOADED, F.lit("Success"))
            .when(s == FAIL1, F.concat(F.lit("FAIL1-"), number_to_text(version)))
            .otherwise(s))


def merge_status_feed(queue: DataFrame, since) -> DataFrame:
    """Requests changed since ``since`` (one-hour overlap) with their CRM status."""
    changed = changed_since(queue, "update_dttm", since)
    return changed.select("merge_seq", merge_status_text("status", "version").alias("status"))


def add_merge_requests(queue: DataFrame, requests: DataFrame, as_of,
                       load_id: int) -> DataFrame:
    """Append ``requests`` (``merge_seq``, old and new number) as ``NEW``, version 0,
    with no duplicate check; ``result`` is ``Success`` on new rows, null on old ones."""
    at = F.lit(as_timestamp(as_of))
    added = requests.select(
        F.col("merge_seq").cast("string"), F.col("old_catering_cust_nbr").cast("bigint"),
        F.col("new_catering_cust_nbr").cast("bigint"), F.lit(NEW).alias("status"),
        F.lit(0).cast("bigint").alias("version"), F.lit(load_id).cast("bigint").alias("load_dw_id"),
        at.alias("insert_dttm"), at.alias("update_dttm"), F.lit("Success").alias("result"))
    return queue.withColumn("result", F.lit(None).cast("string")).unionByName(added)
