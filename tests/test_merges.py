import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from caterlink.operators import merges as ops
from caterlink.operators import replay
from caterlink.plans import merges
from tests.merge_model import model
from tests.oracle import assert_same

SQL_QUERIES = ["claim_merge_requests", "pending_merge_queue", "resolve_merge_members",
               "settle_merge_status", "merge_status_feed"]


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    assert_same(getattr(merges, name)(spark, root), root, getattr(merges, name.upper() + "_SQL"))


def sequential(pointers, orders, requests):
    """Members {id: pointer}, orders {id: member}; requests [(idx, old, new)] of member ids."""
    ptr, cur = dict(pointers), dict(orders)
    rewrites = {m: [] for m in ptr}
    moves = {o: [] for o in cur}
    for idx, old, new in requests:
        for m, p in ptr.items():
            if p is not None and p == old:
                ptr[m] = new
                rewrites[m].append(idx)
        for o, s in cur.items():
            if s in ptr and ptr[s] is not None and ptr[s] == new and s != new:
                cur[o] = new
                moves[o].append((idx, new))
    return ptr, rewrites, moves


def via_replay(spark, cases):
    """The results of ``sequential`` for many cases in one replay: each has ids of its own."""
    apart = lambda case, i: None if i is None else case * 100 + i
    members = spark.createDataFrame([(apart(c, m), apart(c, p)) for c, (pointers, _, _) in enumerate(cases)
                                     for m, p in pointers.items()], "member long, pointer long")
    orders = spark.createDataFrame([(apart(c, o), apart(c, m)) for c, (_, orders, _) in enumerate(cases)
                                    for o, m in orders.items()], "id long, member long")
    # Requests of all cases take turns.
    turns = sorted((i, c, old, new) for c, (_, _, requests) in enumerate(cases) for i, old, new in requests)
    merges = replay.replay(spark.createDataFrame([(n + 1, apart(c, old), apart(c, new)) for n, (_, c, old, new) in enumerate(turns)],
                                                 "idx long, old long, new long"), members)
    pointers = {r.member: (r.final_pointer, r.rewrites) for r in members.join(merges.pointers, "pointer").collect()}
    moved = {r.id: (r.final_member, r.moves) for r in orders.join(merges.orders, "member").collect()}
    return [({m: pointers.get(apart(c, m), (apart(c, p), 0)) for m, p in own.items()},
             {o: moved.get(apart(c, o), (apart(c, m), 0)) for o, m in held.items()})
            for c, (own, held, _) in enumerate(cases)]


def expected(cases):
    apart = lambda case, i: None if i is None else case * 100 + i
    out = []
    for c, case in enumerate(cases):
        pointers, rewrites, moves = sequential(*case)
        out.append(({m: (apart(c, p), len(rewrites[m])) for m, p in pointers.items()},
                    {o: (apart(c, moves[o][-1][1] if moves[o] else m), len(moves[o])) for o, m in case[1].items()}))
    return out


A, B, C, D = 1, 2, 3, 4
SELF = {m: m for m in (A, B, C, D)}
CASES = [  # requests, final pointers, final order members, line version increases
    ([(A, B)], [B, B, C, D], [B, B, C, D], [1, 0, 0, 0]),
    ([(A, B), (B, C)], [C, C, C, D], [C, C, C, D], [2, 1, 0, 0]),
    ([(B, C), (A, B)], [B, C, C, D], [B, C, C, D], [1, 1, 0, 0]),
    ([(B, C), (A, B), (D, C)], [B, C, C, C], [C, C, C, C], [2, 1, 0, 1]),
    ([(A, B), (B, A)], [A, A, C, D], [A, A, C, D], [2, 1, 0, 0]),
    ([(A, B), (A, C)], [B, B, C, D], [B, B, C, D], [1, 0, 0, 0]),
    ([(A, A)], [A, B, C, D], [A, B, C, D], [0, 0, 0, 0]),
]


def test_ordered_cases(spark):
    cases = [(SELF, SELF, [(i, o, n) for i, (o, n) in enumerate(requests)]) for requests, *_ in CASES]
    cases.append(({A: A, B: C, C: C, D: D}, SELF, [(0, D, C)]))     # B's orders are strays of an earlier merge
    results = via_replay(spark, cases)
    for c, ((pointers, moved), (_, final, members, increases)) in enumerate(
            zip(results, [*CASES, (None, [A, C, C, C], [A, C, C, C], [0, 1, 0, 1])])):
        assert [p - 100 * c for p, _ in pointers.values()] == final
        assert [m - 100 * c for m, _ in moved.values()] == members
        assert [n for _, n in moved.values()] == increases


@pytest.mark.parametrize("span", [100_000, 7])
def test_replay_equals_sequential_model(spark, monkeypatch, span):
    monkeypatch.setattr(replay, "SPAN", span)
    rnd = random.Random(span)
    cases = []
    for _ in range(3000):
        ids = list(range(1, rnd.randint(2, 8)))
        pointers = {m: (None if rnd.random() < 0.1 else m if rnd.random() < 0.5 else rnd.choice(ids + [99])) for m in ids}
        orders = {o: rnd.choice(ids + [55]) for o in range(rnd.randint(0, 8))}
        cases.append((pointers, orders, [(i, rnd.choice(ids), rnd.choice(ids)) for i in range(rnd.randint(0, 12))]))
    assert via_replay(spark, cases) == expected(cases)


def test_one_large_component_is_replayed_in_many_tasks(spark):
    n = 300_000     # each member is merged into the one at half its number, the greatest first
    requests = spark.range(2, n + 1).select((n + 1 - F.col("id")).alias("idx"), F.col("id").alias("old"), F.expr("id div 2").alias("new"))
    members = spark.range(1, n + 1).select(F.col("id").alias("member"), F.col("id").alias("pointer"))
    merges = replay.replay(requests, members)
    steps = sum(i.bit_length() - 1 for i in range(2, n + 1))
    found = merges.pointers.agg(F.count("*"), F.sum("rewrites"), F.min("final_pointer"), F.max("final_pointer")).first()
    moved = merges.orders.agg(F.count("*"), F.sum("moves"), F.min("final_member"), F.max("final_member")).first()
    assert tuple(found) == tuple(moved) == (n - 1, steps, 1, 1)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_spark_replay_equals_model_on_tables(spark, scale, request):
    root = request.getfixturevalue(scale)
    def read(name):
        return pd.read_parquet(f"{root}/{name}.parquet")

    want_members, want_orders, want_lines = model(read("member_merges"), read("members"),
                                                  read("cafe_orders"), read("order_lines"))
    got_members = {r[0]: (r[1], r[2]) for r in merges.apply_member_merges(spark, root).collect()}
    got_orders = {r[0]: (r[1], r[2]) for r in merges.merged_order_members(spark, root).collect()}
    got_lines = {r[0]: (r[1], r[2]) for r in merges.merged_line_members(spark, root).collect()}
    assert got_members == want_members
    assert got_orders == want_orders
    assert got_lines == want_lines


QUEUE = ("merge_seq string, old_catering_cust_nbr bigint, new_catering_cust_nbr bigint, "
         "status string, version bigint, load_dw_id bigint, insert_dttm timestamp_ntz, "
         "update_dttm timestamp_ntz")
MEMBERS = ("catering_member_dw_id bigint, catering_cust_nbr bigint, "
           "catering_member_dw_id_xref bigint, hub_cust_id string, member_name string, "
           "version bigint, update_dttm timestamp_ntz")


def test_settle_status_retry_window(spark):
    as_of = dt.datetime(2025, 7, 1, 12)
    cutoff = dt.datetime(2025, 6, 24)
    queue = spark.createDataFrame([
        ("1", 10, 99, "NEW", 0, None, dt.datetime(2025, 5, 1), None),
        ("2", 10, 99, "FAIL1", 1, None, cutoff, None),
        ("3", 10, 99, "FAIL1", 1, None, cutoff + dt.timedelta(seconds=1), None),
        ("4", 10, 11, "INWORK", 2, None, cutoff, None),
        ("5", 10, 11, "LOADED", 2, None, cutoff, None)], QUEUE)
    members = spark.createDataFrame([
        (1, 10, 1, "H1", "a", 0, as_of), (2, 11, 2, "H2", "b", 0, as_of)], MEMBERS)
    resolved = ops.resolve_merge_members(ops.pending_requests(queue), members)
    got = {r.merge_seq: (r.status, r.version)
           for r in ops.settle_merge_status(resolved, as_of, 7).collect()}
    assert got == {"1": ("FAIL1", 1), "2": ("FAIL2", 2), "3": ("FAIL1", 2), "4": ("LOADED", 3)}


def test_status_text(spark):
    queue = spark.createDataFrame([
        ("1", 1, 2, "LOADED", 3, None, None, dt.datetime(2025, 6, 2)),
        ("2", 1, 2, "FAIL1", 12, None, None, dt.datetime(2025, 6, 2)),
        ("3", 1, 2, "loaded", 1, None, None, dt.datetime(2025, 6, 2)),
        ("4", 1, 2, "FAIL2", 1, None, None, None)], QUEUE)
    got = {r.merge_seq: r.status for r in ops.merge_status_feed(queue, "2025-06-01").collect()}
    assert got == {"1": "Success", "2": "FAIL1-12", "3": "loaded"}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_merge_job_counts_equal_model(spark, scale, request, workdir):
    from caterlink.operators.snapshots import SnapshotStore
    from caterlink.plans import jobs
    from tests.merge_model import per_name_counts
    root = request.getfixturevalue(scale)

    def read(name):
        return pd.read_parquet(f"{root}/{name}.parquet")

    want = per_name_counts(read("member_merges"), read("members"), read("cafe_orders"),
                           read("order_lines"))
    store = SnapshotStore(spark, f"{workdir}/{scale}", base=root)
    got = {r.merge_seq: (r.members_repointed, r.orders_moved, r.lines_moved)
           for r in jobs.process_merge_requests(spark, root, store=store).collect()}
    assert got == want
    # A second run sees no NEW or INWORK request and leaves LOADED names alone.
    queue = store.read("member_merges")
    assert queue.where("status in ('NEW', 'INWORK')").count() == 0
    loaded = {r.merge_seq for r in queue.where("status = 'LOADED'").collect()}
    again = {r.merge_seq for r in jobs.process_merge_requests(spark, root, store=store).collect()}
    assert not (again & loaded)
