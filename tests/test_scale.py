"""Cases that only show beyond a few thousand rows."""

from pyspark.sql import functions as F

from caterlink.functions.columns import whole_number_text
from caterlink.operators import sync
from caterlink.operators.graph import connected_components
from caterlink.operators.ranking import global_row_number
from caterlink.operators.snapshots import SnapshotStore


def test_ranks_of_many_wide_rows_are_complete(spark, workdir):
    wide = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 128).alias("filler"))
    global_row_number(wide, ["key"], "rank").write.parquet(f"{workdir}/ranked")
    ranked = spark.read.parquet(f"{workdir}/ranked")
    found = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (300_000, 300_000, 1, 300_000)
    order = ranked.select("rank", (F.col("key") > F.lag("key").over(_by_rank())).alias("up"))
    assert order.where("not up").isEmpty()


def _by_rank():
    from pyspark.sql import Window
    return Window.orderBy("rank")


def test_long_chain_in_the_worst_order_is_one_component(spark):
    n = 10_000
    chain = spark.range(1, n).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).unionByName(
        spark.createDataFrame([(0, n)], "src long, dst long"))
    found = connected_components(chain)
    assert found.count() == n + 1 and found.where("component != 0").isEmpty()


def test_only_replaced_days_are_written_and_filters_reach_them(spark, workdir):
    store = SnapshotStore(spark, f"{workdir}/days")
    days = spark.range(2000).select((F.col("id") % 200).alias("day"), F.col("id").alias("amount"))
    store.commit({"facts": days})
    changed = list(range(150))
    rows = days.where("day < 150").withColumn("amount", F.col("amount") + 10_000)
    store.commit({}, partitions={"facts": ("day", changed, rows)})
    entry = store.latest()[1]["facts"]
    assert set(entry["live"]) == {str(d) for d in changed}
    facts = store.read("facts")
    assert facts.count() == 2000 and facts.where("amount >= 10000").count() == 1500
    plan = facts.where("amount > 5 and day = 3")._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "day=" in line or "PartitionFilters: [isnotnull(day" in line)
    assert "GreaterThan(amount,5)" in scan and "PartitionFilters: [isnotnull(day" in scan


def test_a_table_whose_first_rows_are_none_reads_as_empty(spark, workdir):
    store = SnapshotStore(spark, f"{workdir}/none")
    store.commit({}, partitions={"sales": ("day", [], spark.createDataFrame([], "day long, amount int"))})
    assert store.read("sales").count() == 0 and store.read("sales").columns == ["day", "amount"]


def test_whole_numbers_of_any_length(spark):
    texts = ["9223372036854775807", "0000000000000000000042", "9223372036854775808", "4.2", " 7 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_number_text("t")).collect()
    assert [r[0] for r in rows] == [9223372036854775807, 42, None, None, 7]


def test_repeated_ids_write_one_record(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "id string, amount int")
    rows = spark.createDataFrame([("a", 5), ("a", 6)], "id string, new int")
    merged, _ = sync.update_by_id(target, rows, {"amount": F.col("new")})
    assert merged.count() == 2
    fresh = spark.createDataFrame([("k", 5), ("k", 5)], "key string, new int")
    assert sync.insert_rows(target, fresh, "key", {"amount": F.col("new")}, entity="Account")[0].count() == 3
