import datetime as dt
import json
import os
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caterlink.operators import state, sync
from caterlink.operators.delivery import TransientError, deliver_in_batches
from caterlink.operators.snapshots import SnapshotStore

TARGET = "id string, name string, ext string, last_modified_date timestamp_ntz"


def test_snapshot_commit_and_failed_run_leave_state(spark, workdir):
    store = SnapshotStore(spark, f"{workdir}/s")
    assert store.latest()[0] == 0
    store.commit({"t": spark.createDataFrame([(1,)], "x int")})
    assert store.read("t").count() == 1

    def broken(since):
        raise RuntimeError("stopped before commit")

    with pytest.raises(RuntimeError):
        state.run_incremental(store, "job", lambda: dt.datetime(2025, 7, 1), broken)
    assert store.latest()[0] == 1 and not store.has("checkpoints")
    state.run_incremental(store, "job", lambda: dt.datetime(2025, 7, 1),
                          lambda since: {"t": spark.createDataFrame([(1,), (2,)], "x int")})
    state.run_incremental(store, "job", lambda: dt.datetime(2025, 7, 2), lambda since: {})
    row = store.read("checkpoints").first()
    assert (row.last_run, row.previous_last_run) == (dt.datetime(2025, 7, 2), dt.datetime(2025, 7, 1))
    assert store.read("t").count() == 2


def test_upsert_is_idempotent_and_fails_duplicates(spark):
    target = spark.createDataFrame([("a1", "x", "K1", None), ("a2", "y", " K2 ", None),
                                    ("a3", "z", "K3", None), ("a4", "w", "K3", None)], TARGET)
    rows = spark.createDataFrame([("K1", "one"), ("K2", "two"), ("K3", "three"), ("K9", "nine")],
                                 "k string, v string")
    assign = {"name": F.col("v"), "ext": F.col("k")}
    once, outcomes = sync.upsert_by_key(target, rows, "k", F.trim("ext"), assign, "Thing",
                                        as_of="2025-07-01")
    actions = {r.key: (r.action, r.success) for r in outcomes.collect()}
    assert actions == {"K1": ("update", True), "K2": ("update", True), "K3": ("fail", False),
                       "K9": ("insert", True)}
    twice, again = sync.upsert_by_key(once, rows, "k", F.trim("ext"), assign, "Thing",
                                      as_of="2025-07-01")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.key: r.action for r in again.collect()}["K9"] == "update"


def test_cafe_without_change_time_loses_to_any_other(spark):
    target = spark.createDataFrame([], "id string, name string, caf_number string, open_date date, "
                                   "close_date date, last_modified_date timestamp_ntz")
    cafes = spark.createDataFrame([(1, 7, "old", dt.datetime(2024, 1, 1)), (2, 7, "undated", None),
                                   (3, 7, "new", dt.datetime(2025, 1, 1))],
                                  "cafe_dw_id long, cafe_nbr long, cafe_name string, update_dttm timestamp_ntz")
    dates = cafes.withColumn("opened_date", F.lit(None).cast("date")).withColumn("closed_date", F.lit(None).cast("date"))
    assert [r.name for r in sync.upsert_cafes(target, dates, "2025-07-01")[0].collect()] == ["new"]


def test_ledger_fills_and_drains(spark):
    err = F.array(F.struct(F.lit("E1").alias("code"), F.lit("bad").alias("message")))
    failed = spark.createDataFrame([("k1", False), ("k2", False), ("k3", False)],
                                   "key string, success boolean").select(
        "key", "success", F.lit("{}").alias("payload"),
        F.when(F.col("key") == "k3", F.array().cast(sync.ERROR_TYPE)).otherwise(err).alias("errors"))
    ledger, unstored = state.update_error_ledger(state.empty_ledger(spark), failed, "sales",
                                                 "2025-07-01")
    assert sorted(r.key for r in ledger.collect()) == ["k1", "k2"]
    assert unstored.first().failed_unstored == 1
    ok = spark.createDataFrame([("k1", True)], "key string, success boolean").select(
        "key", "success", F.lit(None).cast("string").alias("payload"),
        F.lit(None).cast(sync.ERROR_TYPE).alias("errors"))
    drained, _ = state.update_error_ledger(ledger, ok, "sales", "2025-07-02")
    assert [r.key for r in drained.collect()] == ["k2"]


def test_prior_errors_match_null_keys_and_never_multiply(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    ledger = spark.createDataFrame([(1, 2, "B"), (1, 1, "A"), (None, 1, "N")],
                                   "key bigint, error_seq int, error_code string")
    got = {r.k: r.prior_error_code for r in state.match_prior_errors(rows, ledger, "k").collect()}
    assert got == {1: "A", 2: None, None: "N"}


class Flaky:
    """A made-up receiver that times out on the first call of every batch."""

    def __init__(self):
        self.calls = {}

    def __call__(self, batch):
        first = batch[0]["k"]
        self.calls[first] = self.calls.get(first, 0) + 1
        if self.calls[first] == 1:
            raise TransientError("timed out")
        return [(True, f"ID{r['k']}", None, None) for r in batch]


class AlwaysDown:
    """A made-up receiver that never answers."""

    def __call__(self, batch):
        raise TransientError("down")


def test_delivery_batches_and_retries(spark):
    rows = spark.range(0, 130, numPartitions=1).withColumnRenamed("id", "k")
    out = deliver_in_batches(rows, Flaky(), "k", batch_size=50).collect()
    assert len(out) == 130 and all(r.success and r.attempts == 2 for r in out)
    assert sorted({r.batch_no for r in out}) == [1, 2, 3]
    down = deliver_in_batches(rows, AlwaysDown(), "k", batch_size=50, max_attempts=4).collect()
    assert all((not r.success) and r.attempts == 4 and r.error_code == "TRANSIENT" for r in down)


def test_bonus_period_update_raises_on_first_failure(spark):
    periods = spark.createDataFrame([("p1", 1)], "id string, amount int")
    changes = spark.createDataFrame([("p1", 5), ("p9", 7)], "id string, new_amount int")
    with pytest.raises(sync.WriteFailed):
        sync.update_bonus_periods(periods, changes, {"amount": F.col("new_amount")})


def test_route_and_flags(spark):
    acts = spark.createDataFrame([("a", "Closed Won"), ("b", "closed won"), ("c", None),
                                  ("d", "Proposal")], "customer_hub_activity_id string, call_type string")
    routed = sync.route_activities(acts, {"Closed Won": "Task", "Proposal": "Event"})
    assert {r.customer_hub_activity_id: r.object_type for r in routed.collect()} == {
        "a": "Task", "d": "Event"}
    clients = spark.createDataFrame([("x", "CLIENT"), ("x", "CLIENT"), ("y", "client")],
                                    "crm_id string, client_type string")
    assert sorted(map(tuple, sync.clear_dirty_flags(clients).collect())) == [
        ("x", "Account", False), ("y", "Lead", False)]


def test_partitions_are_replaced_commit_by_commit(spark, workdir):
    base = spark.createDataFrame([(20250101, 1, "a"), (20250101, 2, "b"), (20250102, 3, "c"),
                                  (20250103, 4, "d")], "day_dw_id bigint, id int, v string")
    store = SnapshotStore(spark, f"{workdir}/p")
    store.commit({"facts": base})
    day1 = spark.createDataFrame([(20250101, 1, "A")], "day_dw_id bigint, id int, v string")
    store.commit({}, partitions={"facts": ("day_dw_id", [20250101, 20250103], day1)})
    got = sorted(map(tuple, store.read("facts").collect()))
    assert got == [(20250101, 1, "A"), (20250102, 3, "c")]
    day2 = spark.createDataFrame([(20250102, 3, "C")], "day_dw_id bigint, id int, v string")
    store.commit({}, partitions={"facts": ("day_dw_id", [20250102], day2)})
    assert sorted(map(tuple, store.read_parts("facts", "day_dw_id", [20250102]).collect())) == [(20250102, 3, "C")]
    assert sorted(map(tuple, store.read("facts").collect())) == [(20250101, 1, "A"),
                                                               (20250102, 3, "C")]


def test_replaced_partitions_leave_the_rest_in_place(spark, workdir):
    base = spark.createDataFrame([(d, d) for d in range(10)], "day_dw_id bigint, v bigint")
    store = SnapshotStore(spark, f"{workdir}/m")
    store.commit({"facts": base})
    new = spark.createDataFrame([(d, -d) for d in range(5)], "day_dw_id bigint, v bigint")
    store.commit({}, partitions={"facts": ("day_dw_id", list(range(6)), new)})
    assert store.latest()[1]["facts"]["folder"].startswith(f"{workdir}/m/facts-v000000000001-")
    got = sorted(map(tuple, store.read("facts").collect()))
    assert got == [(d, -d) for d in range(5)] + [(d, d) for d in range(6, 10)]


def test_dirty_flag_reset_swallows_missing_records(spark):
    accounts = spark.createDataFrame([("x", True)], "id string, changed_in_crm boolean")
    leads = spark.createDataFrame([("y", True)], "id string, changed_in_crm boolean")
    flags = spark.createDataFrame([("x", "Account"), ("gone", "Lead"), ("y", "Lead")],
                                  "crm_id string, object string")
    accounts, leads, outcomes = sync.reset_dirty_flags(accounts, leads, flags)
    assert [r.changed_in_crm for r in accounts.collect()] == [False]
    assert [r.changed_in_crm for r in leads.collect()] == [False]
    assert sorted((r.key, r.success) for r in outcomes.collect()) == [
        ("gone", False), ("x", True), ("y", True)]


def test_sync_stop_before_commit_changes_nothing(spark, sf001, workdir, monkeypatch):
    from caterlink.operators import corrections
    from caterlink.plans import jobs
    store = SnapshotStore(spark, f"{workdir}/sync", base=sf001)

    def crash(*args, **kwargs):
        raise RuntimeError("executor lost and retries exhausted")

    monkeypatch.setattr(corrections, "reassign_client", crash)
    with pytest.raises(RuntimeError):
        jobs.member_number_sync(spark, sf001, store=store)
    assert store.latest()[0] == 0
    monkeypatch.undo()
    jobs.member_number_sync(spark, sf001, store=store)
    _, tables, meta = store.latest()
    assert {"opportunities", "error_ledger", "cafe_orders", "order_lines",
            "checkpoints"} <= set(tables)
    assert meta["job"] == "member_number_sync"
    row = store.read("checkpoints").first()
    assert row.job == "member_number_sync" and row.last_run is not None


class Recorder:
    """A made-up CRM endpoint: in batches of more than 20 rows it refuses sale
    numbers ending in 7 (as if the request grew too large); smaller batches
    are accepted.  Every executor gets its own copy, so it keeps no state."""

    def __call__(self, batch):
        out = []
        for row in batch:
            key = row["sale_key"]
            if key.endswith("7") and len(batch) > 20:
                out.append((False, None, "REQUEST_TOO_LARGE", "batch too large"))
            else:
                out.append((True, "ID" + key, None, None))
        return out


def test_sales_sync_to_live_endpoint(spark, sf01, workdir):
    from caterlink.plans import jobs
    store = SnapshotStore(spark, f"{workdir}/live", base=sf01)
    out = jobs.catering_sales_sync(spark, sf01, store=store, send=Recorder())
    assert out.count() == out.where("success").count() > 0
    assert not store.has("opportunities")
    assert store.read("error_ledger").count() == 0


class Diary(Recorder):
    """The same endpoint, which notes each request in a file of its own."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, batch):
        answers = super().__call__(batch)
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as note:
            json.dump([[row["sale_key"], answer[0]] for row, answer in zip(batch, answers)], note)
        return answers


def test_sales_go_out_once_in_fifties_and_failures_again_in_twenties(spark, sf01, workdir):
    from caterlink.plans import jobs
    store = SnapshotStore(spark, f"{workdir}/live", base=sf01)
    folder = tempfile.mkdtemp(dir=workdir)
    sales = jobs.catering_sales_sync(spark, sf01, store=store, send=Diary(folder)).select("ccd_sales_number")
    requests = []
    for name in os.listdir(folder):
        with open(f"{folder}/{name}") as note:
            requests.append(json.load(note))
    assert 20 < max(map(len, requests)) <= 50
    accepted = Counter(key for request in requests for key, ok in request if ok)
    refused = Counter(key for request in requests for key, ok in request if not ok)
    assert set(accepted) == {r[0] for r in sales.collect()} and set(accepted.values()) == {1}
    assert refused and set(refused.values()) == {1}
    assert all(len(request) <= 20 for request in requests for key, ok in request if ok and key in refused)


def test_failed_sales_return_only_to_the_job_that_sent_them(spark, sf01, workdir):
    from caterlink.plans import jobs
    store = SnapshotStore(spark, f"{workdir}/down", base=sf01)
    jobs.catering_sales_sync(spark, sf01, store=store, send=AlwaysDown())
    assert store.read("error_ledger").count() > 0
    assert jobs.stored_sales(store.read("error_ledger")).count() == 0
    first = jobs.member_number_sync(spark, sf01, store=store, send=AlwaysDown())
    again = jobs.stored_sales(store.read("error_ledger"))
    assert again.count() == first.select("transaction_num").distinct().count() > 0
    assert again.where("business_day is null").isEmpty()


def test_audit_runs_are_appended(spark, workdir):
    store = SnapshotStore(spark, f"{workdir}/audit")
    add = lambda rows, kinds: store.commit({}, partitions={"audit": state.append_audit(
        store, spark.createDataFrame(rows, kinds).coalesce(1))})
    add([("a",), ("b",)], "error_text string")
    before = store.latest()[1]["audit"]["live"]
    add([(5,)], "process_id int")
    assert before.items() < store.latest()[1]["audit"]["live"].items()
    add([(900, "given")], "load_id long, error_text string")
    last = add([("c", True)], "error_text string, failed boolean")
    found = store.read("audit").select("load_id", "error_text", "process_id", "failed").orderBy("load_id")
    assert list(map(tuple, found.collect())) == [
        (0, "a", None, None), (1, "b", None, None), (2, None, 5, None), (900, "given", None, None),
        (901, "c", None, True)]
    assert [r.load_id for r in state.audited_run(store, last).collect()] == [901]


CLIENTS = ("hub_client_id string, crm_id string, client_type string, name string, "
           "addresses array<struct<customer_hub_id:string,crm_id:string,is_delete:boolean>>")


def test_client_changes_copy_new_ids_back(spark):
    # Made-up hub clients: one new prospect with a new address, one known
    # client whose old address is flagged for deletion.
    clients = spark.createDataFrame([
        ("H1", None, "PROSPECT", "New Lead", [("A1", None, False)]),
        ("H2", "ACC2", "CLIENT", "Known Co", [("A2", "ADDR2", True), ("A3", "ADDR3", False)]),
    ], CLIENTS)
    plan = {(r.entity, r.hub_id): (r.object, r.change)
            for r in sync.plan_client_changes(clients).collect()}
    assert plan == {("client", "H1"): ("Lead", "create"), ("client", "H2"): ("Account", "update"),
                    ("address", "A1"): ("Address", "create"),
                    ("address", "A2"): ("Address", "delete"),
                    ("address", "A3"): ("Address", "update")}
    accounts = spark.createDataFrame([("ACC2", "H2", "Old name")], "id string, hub_id string, name string")
    leads = spark.createDataFrame([], "id string, hub_id string, name string")
    addresses = spark.createDataFrame([("ADDR2", "A2", "H2"), ("ADDR3", "A3", "H2")],
                                      "id string, hub_id string, client_hub_id string")
    accounts, leads, addresses, out, outcomes = sync.upsert_clients(
        accounts, leads, addresses, clients, "2025-07-01")
    assert [r.name for r in accounts.collect()] == ["Known Co"]
    assert [r.hub_id for r in leads.collect()] == ["H1"]
    assert sorted(r.hub_id for r in addresses.collect()) == ["A1", "A3"]
    new = {r.hub_client_id: r for r in out.collect()}
    assert new["H1"].crm_id == leads.first().id
    assert new["H1"].addresses[0].crm_id is not None
    assert outcomes.where(~F.col("success")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tests.oracle import rows_of
    from caterlink.plans import merges, sales
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = (rows_of(sales.dcr_sales_to_process(spark, sf001)),
               rows_of(merges.merged_line_members(spark, sf001)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = (rows_of(sales.dcr_sales_to_process(spark, sf001)),
                rows_of(merges.merged_line_members(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_divided_partitions_are_read_alone(spark, workdir, sf001):
    store = SnapshotStore(spark, f"{workdir}/divided", base=sf001)
    before = sorted(map(str, store.read("opportunities").collect()))
    months = [202505, 202506]
    store.divide("opportunities", "close_month", months)
    assert sorted(map(str, store.read("opportunities").collect())) == before
    version = store.latest()[0]
    store.divide("opportunities", "close_month", months)
    assert store.latest()[0] == version
    rows = store.read_parts("opportunities", "close_month", months)
    assert rows.columns == store.read("opportunities").columns
    assert rows.count() == store.read("opportunities").where("year(close_date) = 2025 and month(close_date) in (5, 6)").count() > 0
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 and "Union" not in plan
