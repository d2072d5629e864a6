"""A training corpus from raw documents, in five stages.

Each stage takes the documents its predecessor kept and writes its result to the
cluster's shared folder, from where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caterlink.llm import language_id, mixing, near_dedup, packing, repeats
from caterlink.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language that the labels teach."""
    return language_id.in_known_language(docs, language_id.learn_profiles(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its shingles."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    cut = repeats.remove_repeats(docs, carry=True)
    texts = {"text": F.col("kept_text"),
             "n_chars": F.length("kept_text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(texts.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources until they have their share of the mix."""
    return mixing.mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into training sequences, with the text of each piece."""
    return packing.pack_documents(docs, texts=True)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("repeated-passage removal", without_repeated_passages),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table, with their texts.

    Earlier stages cut passages, so ``start`` and ``length`` count words of what
    they left, not of the table's texts.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
