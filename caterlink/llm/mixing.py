"""Mixing sources to target weights by capped water-filling.

Each source's share of the mix follows its weight but stops at a number of
epochs over the source; what it can't take is shared among the others by weight.
A source is then taken in whole repetitions and one fractional one: the
documents that come first in a seeded order, up to the missing number of words,
and a few of the others that fill what is still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..session import ensure_checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
BINS = 4096
FILLERS = 3
BROADCAST_SOURCES = 50_000


def words(text: str) -> Column:
    """The number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def placed(documents: DataFrame, seed: int) -> DataFrame:
    """Each ``row`` with its ``doc_id``, ``source`` and ``place`` in the seeded order,
    from 0 to BINS * BINS - 1.

    The doc_id decides the place.  Rows without one go by their content and, where
    such rows are alike, by a number that comes from their count, so each has a
    place of its own and a run that repeats agrees.
    """
    place = lambda *by: F.pmod(F.xxhash64(F.lit(seed), *by), F.lit(BINS * BINS)).alias("place")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "source")
    nameless = (rows.where("doc_id is null").groupBy("row", "doc_id", "source").count()
                .withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "count"))))
    return rows.where("doc_id is not null").select("*", place("doc_id")).unionByName(
        nameless.select("row", "doc_id", "source", place(F.to_json("row"), "number")))


def _upto(sums: DataFrame, bin_column: str) -> DataFrame:
    """For each source the first bin in which the running sum passes ``need``,
    with the part of ``need`` left for it; no row where all bins are needed."""
    before = F.sum("size").over(Window.partitionBy("source").orderBy(bin_column)) - F.col("size")
    return (sums.withColumn("before", before)
            .where("before <= need and need < before + size")
            .select("source", F.col(bin_column).alias("bin"), (F.col("need") - F.col("before")).alias("need")))


def _beside(rows: DataFrame) -> DataFrame:
    """A table with one row per source, sent whole to the tasks where it is small.
    Otherwise texts would be shuffled by source, and a large source meet in one task."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= BROADCAST_SOURCES else rows


def mixing_plan(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """One row per source of ``documents`` (``doc_id``, ``source``, ``text``).

    Sources in code-point order, null last, get ``weights`` in turn, repeating.
    The mix holds ``share`` times all words, but no source more than ``epochs``
    times its own.  Returns ``source``, ``source_size``, ``target``, ``whole``
    (repetitions of every document), ``cut`` (documents placed before it in the
    seeded order are taken once more) and ``last`` (so is this doc_id).
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sized = placed(documents, seed).select("doc_id", "source", words("row.text").alias("size"), "place").checkpoint()
    bins = (sized.groupBy("source", (F.col("place") / BINS).cast("int").alias("bin"))
            .agg(F.sum("size").alias("size"))).checkpoint()
    # One row per source from here on, so windows over all of them stay small.
    sources = bins.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Sources that reach their cap soonest come first.  The level is what a unit
    # of weight gets after the earlier ones took their caps; it is highest where
    # the capped sources end.
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - before) / F.sum("weight").over(rest)
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    runs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (sources
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
               .withColumn("cap", epochs * F.col("source_size"))
               .withColumn("level", level).withColumn("target", target)
               .withColumn("whole", F.floor(runs))
               .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
               .select("source", "source_size", "target", "whole", "need")).checkpoint()

    # Find where the order must be cut in two steps: a bin, then a place in it.
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    coarse = _upto(bins.alias("b").join(planned.alias("p"), same("b", "p")).select("b.*", "need"), "bin")
    coarse = _beside(coarse)
    fine = (sized.alias("d").join(coarse.alias("c"), same("d", "c") & ((F.col("d.place") / BINS).cast("int") == F.col("c.bin")))
            .groupBy("d.source", "d.place").agg(F.sum("d.size").alias("size"), F.first("need").alias("need")))
    cuts = _upto(fine, "place")
    filled = _beside(cuts.select("source", F.col("bin").alias("cut"), "need",
                                 F.array().cast("array<bigint>").alias("last")))
    for _ in range(FILLERS):  # the largest document that still fits
        largest = (sized.alias("d").join(filled.alias("f"), same("d", "f") & (F.col("d.place") >= F.col("cut")) & (
            F.col("d.size") <= F.col("need")) & (F.col("d.size") > 0) & ~F.array_contains("last", F.col("d.doc_id")))
            .groupBy("d.source").agg(F.max(F.struct("d.size", "d.doc_id")).alias("best")))
        filled = _beside(filled.alias("f").join(largest.alias("l"), same("f", "l"), "left").select(
            "f.source", "cut", (F.col("need") - F.coalesce("best.size", F.lit(0))).alias("need"),
            F.concat("last", F.when(F.col("best").isNull(), F.array().cast("array<bigint>")).otherwise(
                F.array("best.doc_id"))).alias("last")))
    return planned.alias("p").join(filled.alias("f"), same("p", "f"), "left").select(
        "p.source", "source_size", "target", "whole", F.coalesce("cut", F.lit(0)).alias("cut"), "last")


def with_copies(documents: DataFrame, **settings) -> DataFrame:
    """Each ``row`` of ``documents`` with ``copies``, the times the mix takes it, and
    the ``source_size`` and ``target`` of its source.  ``settings`` are those of
    ``mixing_plan``."""
    settings = {"seed": 17} | settings
    again = ((F.col("own.place") < F.col("plan.cut"))
             | F.coalesce(F.array_contains("plan.last", F.col("own.doc_id")), F.lit(False))).cast("int")
    return placed(documents, settings["seed"]).alias("own").join(
        _beside(mixing_plan(documents, **settings)).alias("plan"), F.col("own.source").eqNullSafe(F.col("plan.source"))).select(
        "own.row", (F.col("plan.whole") + again).cast("int").alias("copies"), "plan.source_size", "plan.target")


def mix_sources(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: rows of ``documents``, repeated as often as it takes them.

    Null and empty texts have no words; they follow their source's repetitions.
    Rows that repeat a doc_id are taken alike, those without one each for itself.  An empty table gives an empty mix.
    """
    return with_copies(documents, **settings).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    size = words("row.text")
    return with_copies(documents).select("row.doc_id", size.alias("size"), "source_size", "target",
                                         (size * F.col("copies")).alias("taken"))
