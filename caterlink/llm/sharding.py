"""Sharding by extendible hashing.

The directory is indexed by the leading bits of each row's hash.  Only buckets
over the byte limit are split on another bit, until each shard fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import ensure_checkpoint_dir

BITS = 60
STEP = 8


def assign_shards(documents: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """The shard of each row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes`` (of the text; 0 for null), ``shard`` (its hash
    prefix, empty when all rows fit one shard) and ``depth`` (bits in it).  Every
    shard holds at most ``limit`` bytes unless it holds a single larger text.
    The first 32 bits hash id and text; repeated rows differ in the further bits,
    which hash a row number, so no group of copies is too large to split.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.col("text").cast("string")
    half = lambda h, bits: F.shiftrightunsigned(h, 64 - bits)
    open_rows = documents.select(
        "doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.shiftleft(half(F.xxhash64("doc_id", text), 32), BITS - 32).bitwiseOR(
            half(F.xxhash64(F.monotonically_increasing_id()), BITS - 32)).alias("code")).checkpoint()
    prefix = lambda depth: F.shiftrightunsigned("code", BITS - depth)
    done = []
    for depth in range(0, BITS, STEP):
        width = min(STEP, BITS - depth)
        # Sums at the finest level of this step, then of every prefix above it.
        cells = open_rows.groupBy(prefix(depth + width).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows")).checkpoint()
        fits = []
        for k in range(width + 1):
            own = F.shiftrightunsigned("cell", width - k)
            sums = cells.groupBy(own.alias(f"p{k}")).agg(
                ((F.sum("n_bytes") <= limit) | (F.sum("n_rows") == 1)).alias(f"fits{k}"))
            fits.append((own, sums))
        placed = reduce(lambda frame, k: frame.join(
            fits[k][1], fits[k][0] == F.col(f"p{k}")), range(width + 1), cells.select("cell"))
        chosen = F.coalesce(*(F.when(F.col(f"fits{k}"), depth + k) for k in range(width + 1)),
                            F.lit(BITS if depth + width == BITS else None).cast("int"))
        placed = placed.select("cell", chosen.alias("depth"))
        rows = open_rows.join(placed, prefix(depth + width) == F.col("cell")).drop("cell").checkpoint()
        done.append(rows.where("depth is not null"))
        open_rows = rows.where("depth is null").drop("depth")
        if open_rows.isEmpty():
            break
    bits = F.lpad(F.bin("code"), BITS, "0")
    return reduce(DataFrame.unionByName, done).select(
        "doc_id", "n_bytes", F.substring(bits, F.lit(1), F.col("depth")).alias("shard"), "depth")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
