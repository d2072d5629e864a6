"""Scans of the warehouse and CRM tables with their declared schemas.

A table lives either as ``<location>/<name>.parquet`` (a file or a folder of
part files, possibly partitioned) or, when ``location`` is ``catalog:<db>``,
as a catalog table.  The file schema is checked against the declaration before
the scan, so a missing column or a changed type fails loudly instead of turning
into nulls; extra columns are ignored and never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caterlink import schemas


class SchemaMismatch(ValueError):
    """A table's stored columns do not match its declared schema."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` naming the first missing or mistyped column."""
    found = {f.name.lower(): f for f in actual.fields}
    for field in declared.fields:
        got = found.get(field.name.lower())
        if got is None:
            raise SchemaMismatch(f"table {name}: column {field.name} is missing")
        if got.dataType != field.dataType:
            raise SchemaMismatch(
                f"table {name}: column {field.name} is {got.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}")


def read_table(spark: SparkSession, name: str, location: str,
               schema: StructType | None = None) -> DataFrame:
    """Scan one table with its declared schema, refusing a mismatching source."""
    declared = schema or schemas.schema_of(name)
    if location.startswith("catalog:"):
        df = spark.table(f"{location[len('catalog:'):]}.{name}")
        check_schema(name, df.schema, declared)
        return df.select(*declared.fieldNames())
    path = table_path(location, name)
    # Only the footer is read here; the scan below is lazy.
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy access to every table under one location: ``Tables(spark, root).cafe_orders``."""

    def __init__(self, spark: SparkSession, location: str, overrides: dict | None = None):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLE_DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, name, self.location)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by given DataFrames."""
        merged = dict(self._cache)
        merged.update(frames)
        return Tables(self.spark, self.location, merged)


def load_star_schema(spark: SparkSession, location: str,
                     names: tuple[str, ...] = schemas.ALL_TABLES) -> DataFrame:
    """Read every table with its declared schema; one row per table with its counts.

    All counts come from one Spark job (a union of global aggregates), not a
    loop of driver round trips.
    """
    parts = []
    for name in names:
        df = read_table(spark, name, location)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(df.columns)).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, parts)
