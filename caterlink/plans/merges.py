"""Customer-merge queries and jobs with their standard parameters.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
registered as views under their own names; the tests compare the two.  The
ordered replay itself has no such SQL and is tested against a plain
sequential model instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caterlink.operators import merges as ops
from caterlink.sources.tables import Tables

AS_OF = "2025-07-01 12:00:00"
SINCE = "2025-06-01 00:00:00"
LOAD_ID = 9000001


def claim_merge_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.claim_merge_requests(Tables(spark, root).member_merges)


def pending_merge_queue(spark: SparkSession, root: str) -> DataFrame:
    return ops.pending_merge_queue(Tables(spark, root).member_merges)


def resolved_requests(t: Tables) -> DataFrame:
    return ops.resolve_merge_members(ops.pending_requests(t.member_merges), t.members)


def resolve_merge_members(spark: SparkSession, root: str) -> DataFrame:
    return resolved_requests(Tables(spark, root)).select(
        "merge_seq", "old_catering_cust_nbr", "new_catering_cust_nbr", "old_member_dw_id",
        "new_member_dw_id", "resolved", "old_matches", "new_matches")


def replay(t: Tables) -> ops.Replay:
    return ops.replay_merges(resolved_requests(t), t.members)


def apply_member_merges(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return ops.apply_member_merges(t.members, replay(t), as_of)


def merged_order_members(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.merged_order_members(ops.order_moves(t.cafe_orders, replay(t)))


def merged_line_members(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    merges = replay(t)
    moves = ops.order_moves(t.cafe_orders, merges).checkpoint()
    tickets = ops.ticket_moves(moves, ops.shared_ticket_moves(moves, merges))
    return ops.merged_line_members(ops.line_moves(t.order_lines, tickets), as_of)


def settle_merge_status(spark: SparkSession, root: str, as_of=AS_OF,
                        load_id: int = LOAD_ID) -> DataFrame:
    return ops.settle_merge_status(resolved_requests(Tables(spark, root)), as_of, load_id)


def merge_status_feed(spark: SparkSession, root: str, since=SINCE) -> DataFrame:
    return ops.merge_status_feed(Tables(spark, root).member_merges, since)


# --- the same results in SQL -------------------------------------------------------------

CLAIM_MERGE_REQUESTS_SQL = """
SELECT merge_seq, old_catering_cust_nbr, new_catering_cust_nbr,
       CASE WHEN status = 'NEW' THEN 'INWORK' ELSE status END AS status,
       version, load_dw_id, insert_dttm, update_dttm
FROM member_merges"""

PENDING_MERGE_QUEUE_SQL = f"""
SELECT merge_seq, old_catering_cust_nbr, new_catering_cust_nbr, status,
       dense_rank() OVER (ORDER BY merge_seq COLLATE "C") AS queue_rank
FROM ({CLAIM_MERGE_REQUESTS_SQL}) WHERE status IN ('INWORK', 'FAIL1')"""

RESOLVE_MERGE_MEMBERS_SQL = """
WITH req AS (
  SELECT DISTINCT merge_seq, old_catering_cust_nbr, new_catering_cust_nbr
  FROM member_merges WHERE status IN ('NEW', 'INWORK', 'FAIL1')),
owners AS (
  SELECT catering_cust_nbr AS nbr, count(*) AS matches,
         CASE WHEN count(*) = 1 THEN min(catering_member_dw_id) END AS member_id
  FROM members GROUP BY catering_cust_nbr)
SELECT r.merge_seq, r.old_catering_cust_nbr, r.new_catering_cust_nbr,
       o.member_id AS old_member_dw_id, n.member_id AS new_member_dw_id,
       (o.member_id IS NOT NULL AND n.member_id IS NOT NULL) AS resolved,
       coalesce(o.matches, 0) AS old_matches, coalesce(n.matches, 0) AS new_matches
FROM req r
LEFT JOIN owners o ON o.nbr = r.old_catering_cust_nbr
LEFT JOIN owners n ON n.nbr = r.new_catering_cust_nbr"""

SETTLE_MERGE_STATUS_SQL = f"""
WITH rows_ AS (
  SELECT * FROM member_merges WHERE status IN ('NEW', 'INWORK', 'FAIL1')),
req AS (
  SELECT merge_seq, old_catering_cust_nbr, new_catering_cust_nbr,
         arg_max(status, (insert_dttm, status)) AS status, max(insert_dttm) AS insert_dttm,
         max(version) AS version
  FROM rows_ GROUP BY ALL),
res AS (
  SELECT req.*, r.resolved FROM req JOIN ({RESOLVE_MERGE_MEMBERS_SQL}) r
  USING (merge_seq, old_catering_cust_nbr, new_catering_cust_nbr)),
outc AS (
  SELECT *, CASE WHEN resolved THEN 'LOADED'
                 WHEN status IN ('NEW', 'INWORK') THEN 'FAIL1'
                 WHEN insert_dttm > TIMESTAMP '2025-06-24 00:00:00' THEN 'FAIL1'
                 ELSE 'FAIL2' END AS outcome
  FROM res)
SELECT merge_seq,
       arg_max(outcome, (old_catering_cust_nbr, new_catering_cust_nbr)) AS status,
       max(version) + count(*) AS version,
       TIMESTAMP '2025-07-01 12:00:00' AS update_dttm, CAST(9000001 AS BIGINT) AS load_dw_id
FROM outc GROUP BY merge_seq"""

MERGE_STATUS_FEED_SQL = """
SELECT merge_seq,
       CASE WHEN status = 'LOADED' THEN 'Success'
            WHEN status = 'FAIL1' THEN 'FAIL1-' || CAST(version AS VARCHAR)
            ELSE status END AS status
FROM member_merges
WHERE update_dttm >= TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 1 HOUR"""
