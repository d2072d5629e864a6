"""The ordered replay of customer merges, for a queue of any length.

A request (old member O, new member N) rewrites every member pointer equal to O to N.
Then each order whose member points at N, and is not N, moves to N.  Requests apply one
after another, and pointers are not followed further, so order matters.

No request has to wait for the one before it.  After a request has set a pointer to N,
the next to change it is the first later request whose old member is N.  So each request
leads to one later request, for pointers and likewise for orders, and a member's or an
order's whole history is the path from its first request.  Pointer jumping finds the ends
of all paths: each round joins the requests with themselves and doubles the steps that
each one looks ahead, so a path of a million requests takes twenty rounds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caterlink.session import written

SPAN = 100_000      # requests that one task searches for one member


class Paths(NamedTuple):
    """Where requests lead: ``ends`` has ``idx``, the number of ``steps`` from there on
    (itself included) and the ``last`` request; ``jumps`` are the requests 1, 2, 4, ...
    steps on, where there are that many."""

    ends: DataFrame
    jumps: list[DataFrame]


def follow(links: DataFrame) -> Paths:
    """The paths of ``links`` (``idx``, and the later request ``next``, or null)."""
    state = written(links.select("idx", F.col("next").alias("jump"), F.lit(1).cast("long").alias("steps"),
                                 F.col("idx").alias("last")), "paths")
    jumps = []
    while not state.where("jump is not null").isEmpty():
        jumps.append(state.where("jump is not null").select("idx", "jump"))
        ahead = state.select(F.col("idx").alias("jump"), F.col("jump").alias("then"), F.col("steps").alias("more"),
                             F.col("last").alias("end"))
        state = written(state.where("jump is not null").join(ahead, "jump").select(
            "idx", F.col("then").alias("jump"), (F.col("steps") + F.col("more")).alias("steps"),
            F.col("end").alias("last")).unionByName(state.where("jump is null")), "paths")
    return Paths(state.select("idx", "steps", "last"), jumps)


def visitors(paths: Paths, entries: DataFrame) -> DataFrame:
    """How many pass each request (``idx``, ``n``), of ``entries`` that start at one."""
    total = entries.groupBy("idx").agg(F.sum("n").alias("n"))
    for jump in paths.jumps:
        arrived = total.join(jump, "idx").select(F.col("jump").alias("idx"), "n")
        total = written(total.unionByName(arrived).groupBy("idx").agg(F.sum("n").alias("n")), "visitors")
    return total


def visited(paths: Paths, starts: DataFrame) -> DataFrame:
    """``starts`` (``idx`` and other columns) with a row for every request on their paths;
    paths with equal other columns that meet go on as one."""
    others = [c for c in starts.columns if c != "idx"]
    rows = starts.distinct()
    for jump in paths.jumps:
        further = rows.join(jump, "idx").select(*others, F.col("jump").alias("idx"))
        rows = written(rows.unionByName(further).distinct(), "visited")
    return rows


def next_event(asked: DataFrame, events: DataFrame) -> DataFrame:
    """``asked`` (``idx``, ``member``) with ``next``, the first later event (``idx``,
    ``member``) of the same member, and ``next_change``, the first of those with ``change``.

    A member's events are searched in spans of requests, and only the first of each span
    is compared with other spans, so no task holds all events of a busy member.
    """
    rows = asked.select("idx", "member", F.lit(True).alias("asks"), *[F.lit(None).cast("long").alias(c) for c in ("any", "real")]) \
        .unionByName(events.select("idx", "member", F.lit(False).alias("asks"), F.col("idx").alias("any"),
                                   F.when(F.col("change"), F.col("idx")).alias("real"))) \
        .withColumn("span", F.expr(f"idx div {SPAN}"))

    def first_after(column: str, keys: list[str], order: str) -> Column:
        later = Window.partitionBy(*keys).orderBy(F.desc(order)).rangeBetween(Window.unboundedPreceding, -1)
        return F.min(column).over(later)

    spans = rows.groupBy("member", "span").agg(F.min("any").alias("any"), F.min("real").alias("real")).select(
        "member", "span", *[first_after(c, ["member"], "span").alias(f"{c}_beyond") for c in ("any", "real")])
    near = rows.select("*", *[first_after(c, ["member", "span"], "idx").alias(f"{c}_near") for c in ("any", "real")])
    return near.where("asks").join(spans, ["member", "span"]).select(
        "idx", F.coalesce("any_near", "any_beyond").alias("next"), F.coalesce("real_near", "real_beyond").alias("next_change"))


class Replay(NamedTuple):
    """What the requests do to pointers and orders."""

    requests: DataFrame     # idx, old, new
    pointer_links: DataFrame    # idx, next
    pointer_paths: Paths
    pointers: DataFrame     # pointer: its first request; final_pointer, rewrites
    order_links: DataFrame
    order_paths: Paths
    orders: DataFrame       # member: first request that moves its orders; final_member, moves, last


def replay(requests: DataFrame, members: DataFrame) -> Replay:
    """Replay ``requests`` (``idx`` from 1, ``old`` and ``new`` member) on ``members``
    (``member``, ``pointer``)."""
    requests = written(requests, "merges")
    never = -F.col("idx")       # equals no request, and keeps rows without one apart in joins
    events = requests.select("idx", F.col("old").alias("member"), (F.col("old") != F.col("new")).alias("change"))
    links = written(next_event(requests.select("idx", F.col("new").alias("member")), events).join(requests, "idx"), "merges")
    paths = follow(links)
    ends = paths.ends.join(requests.select(F.col("idx").alias("last"), F.col("new").alias("final")), "last")

    # Each pointer value: the first request that rewrites it, and the first that others join it by.
    rewritten = requests.groupBy(F.col("old").alias("pointer")).agg(F.min("idx").alias("idx")).join(links, "idx").select(
        "pointer", F.col("idx").alias("rewrite"), F.col("new").alias("to"), F.col("next_change").alias("onward"))
    joined = requests.groupBy(F.col("new").alias("pointer")).agg(F.min("idx").alias("joined"))
    values = written(rewritten.join(joined, "pointer", "full"), "merges")
    pointers = values.where("rewrite is not null").select("pointer", F.col("rewrite").alias("idx")).join(ends, "idx").select(
        "pointer", "idx", F.col("final").alias("final_pointer"), F.col("steps").alias("rewrites"))

    def next_move(own: str, value: str, joined: str, rewrite: str) -> Column:
        """An order of member ``own``, which points at ``value``, moves with the next
        request that others join ``value`` by, or once the pointer is rewritten to
        another member than ``own``."""
        joins = (F.col(own) != F.col(value)) & (F.col(joined) < F.coalesce(rewrite, F.lit(1 << 62)))
        return F.when(joins, F.col(joined)).when(F.col("to") != F.col(own), F.col(rewrite)).otherwise(F.col("onward"))

    # An order that a request has moved is with the new member.  Where does that one point by then?
    arrived = requests.select("idx", F.col("new").alias("member")).join(
        members.where("pointer is not null"), "member").join(
        values.select("pointer", "rewrite"), "pointer", "left").select(
        "*", F.when(F.col("rewrite") <= F.col("idx"), F.col("rewrite")).otherwise(never).alias("at"))
    for jump in reversed(paths.jumps):
        arrived = written(arrived.join(jump.select(F.col("idx").alias("at"), "jump"), "at", "left").withColumn(
            "at", F.when(F.col("jump") <= F.col("idx"), F.col("jump")).otherwise(F.col("at"))).drop("jump"), "merges")
    set_by = links.select(F.col("idx").alias("at"), F.col("new").alias("set_to"), F.col("next").alias("then"))
    arrived = written(arrived.join(set_by, "at", "left").select(
        "idx", "member", F.coalesce("set_to", "pointer").alias("value"),
        F.when(F.col("at") > 0, F.col("then")).otherwise(F.col("rewrite")).alias("rewrite")), "merges")
    joins = next_event(arrived.select("idx", F.col("value").alias("member")), requests.select(
        "idx", F.col("new").alias("member"), F.lit(True).alias("change"))).select("idx", F.col("next").alias("joined"))
    target = links.select(F.col("idx").alias("key"), F.col("new").alias("to"), F.col("next_change").alias("onward"))
    order_links = arrived.join(joins, "idx").withColumn("key", F.coalesce("rewrite", never)).join(target, "key", "left").select(
        "idx", next_move("member", "value", "joined", "rewrite").alias("next"))
    order_links = written(requests.select("idx").join(order_links, "idx", "left"), "merges")
    order_paths = follow(order_links)
    order_ends = order_paths.ends.join(requests.select(F.col("idx").alias("last"), F.col("new").alias("final")), "last")
    orders = members.join(values, "pointer").select(
        "member", next_move("member", "pointer", "joined", "rewrite").alias("idx")).join(order_ends, "idx").select(
        "member", "idx", F.col("final").alias("final_member"), F.col("steps").alias("moves"), "last")
    return Replay(requests, links.select("idx", "next"), paths, pointers, order_links, order_paths, orders)
