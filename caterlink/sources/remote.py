"""Tables that live in another database, read over JDBC.

Spark splits the read into ``num_partitions`` range queries on a numeric
column, so the remote table is fetched in parallel, and pushes filters and the
column list into the remote SQL.  The result joins to local facts like any
other DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, partition_column: str | None = None,
                 lower_bound: int | None = None, upper_bound: int | None = None,
                 num_partitions: int | None = None, fetch_size: int = 10_000,
                 properties: dict[str, str] | None = None) -> dict[str, str]:
    """The reader options for a partitioned JDBC scan."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs bounds and a partition count")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound),
                    upperBound=str(upper_bound), numPartitions=str(num_partitions))
    opts.update(properties or {})
    return opts


def read_remote_table(spark: SparkSession, url: str, table: str,
                      partition_column: str | None = None, lower_bound: int | None = None,
                      upper_bound: int | None = None, num_partitions: int | None = None,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a remote table, in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc")
    for key, value in jdbc_options(url, table, partition_column, lower_bound, upper_bound,
                                   num_partitions, properties=properties).items():
        reader = reader.option(key, value)
    return reader.load()
