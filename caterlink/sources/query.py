"""Caller-supplied extract queries.

A compare extract normally uses its built-in filter; a caller may pass Spark
SQL instead, run over the CRM tables registered as temporary views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(frames: dict[str, DataFrame]) -> None:
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def extract_by_query(spark: SparkSession, query: str | None,
                     views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run ``query`` (Spark SQL) over the given views; a null or blank query is rejected."""
    if query is None or not str(query).strip():
        raise ValueError("an extract query is required")
    register_views(views or {})
    return spark.sql(query)
