"""Requests that the CRM reads from files."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caterlink.operators import requests
from caterlink.operators.snapshots import SnapshotStore
from caterlink.plans import jobs


def test_each_record_is_sent_once_and_failures_again_in_small_requests(spark, workdir):
    rows = spark.range(1000, numPartitions=7).select(F.col("id").cast("string").alias("k"), F.lit('say "hi"\n').alias("note"))
    outcomes = rows.select(F.col("k").alias("key"), (F.col("k") % 10 > 2).alias("success"))
    requests.hand_over(rows, "k", outcomes, "Thing", workdir)
    sent = requests.published(spark, workdir).collect()
    first, again = ([r.records for r in sent if r.attempt == attempt] for attempt in (1, 2))
    assert max(map(len, first)) == 50 and max(map(len, again)) == 20
    assert sum(map(len, first)) == 1000 and sum(map(len, again)) == 300
    records = spark.createDataFrame([(x,) for r in first for x in r], "r string").select(F.from_json("r", "k string, note string").alias("r"))
    assert records.select("r.k").distinct().count() == 1000 and records.select("r.note").distinct().first()[0] == 'say "hi"\n'
    assert {r.object for r in sent} == {"Thing"}


def test_a_write_that_fails_publishes_nothing(spark, workdir):
    rows = spark.range(200, numPartitions=4).select(
        F.when(F.col("id") == 199, F.raise_error(F.lit("lost"))).otherwise(F.col("id").cast("string")).alias("k"))
    with pytest.raises(Exception, match="lost"):
        requests.hand_over(rows, "k", rows.select(F.lit("x").alias("key"), F.lit(True).alias("success")), "Thing", workdir)
    assert not [f for f in os.listdir(workdir) if f.endswith(".list")]
    requests.hand_over(spark.range(3).select(F.col("id").cast("string").alias("k")), "k",
                       spark.createDataFrame([], "key string, success boolean"), "Thing", workdir)
    assert [len(r.records) for r in requests.published(spark, workdir).collect()].count(3) <= 1
    assert sum(len(r.records) for r in requests.published(spark, workdir).collect()) == 3


def test_sales_reach_the_crm_once_and_only_their_months_are_written(spark, workdir, sf01):
    store = SnapshotStore(spark, workdir, base=sf01)
    sent = jobs.sale_requests(spark, sf01, start="2025-06-10", end="2025-06-10", store=store).collect()
    outcomes = {r.ccd_sales_number: r.success for r in store.read("sales_sync_outcomes").collect()}
    assert outcomes and Counter(r.ccd_sales_number for r in sent if r.attempt == 1) == Counter(outcomes)
    assert {r.ccd_sales_number for r in sent if r.attempt == 2} == {k for k, ok in outcomes.items() if not ok}
    live = store.latest()[1]["opportunities"]["live"]
    held = store.read("opportunities").where(F.trim("ccd_sales_number").isin(list(outcomes)))
    assert "202506" in live and len(live) <= 1 + held.count()
    before = SnapshotStore(spark, f"{workdir}/none", base=sf01).read("opportunities")
    inserted = store.read("sales_sync_outcomes").where("action = 'insert'").count()
    assert store.read("opportunities").count() == before.count() + inserted
