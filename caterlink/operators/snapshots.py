"""Tables that a job changes together, over plain Parquet.

A job may rewrite several tables that must change at once (both sales facts; the
merge queue and what its merges changed; any table plus the job's checkpoint).
Each commit writes its rows to new folders, and then one small file that lists the
folders which are live from now on.  That file is the commit: a run that stops
before it changes nothing, and readers always see whole tables.  One writer per
store is assumed, as for the scheduled jobs.

Large tables are cut into partitions that follow the changes, such as business days,
and a commit writes only those it touches.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from caterlink import schemas
from caterlink.sources.tables import read_table

COMMITS = "_commits"
#: Partitions that tables don't have as a column of their own.
DERIVED = {"close_month": "coalesce(year(close_date) * 100 + month(close_date), 0)",
           "order_month": "coalesce(year(order_date) * 100 + month(order_date), 0)",
           "member_range": "coalesce(catering_member_dw_id div 1000000, 0)"}


#: Columns by which single rows are looked up.  Their Bloom filters tell a scan which files to skip.
LOOKED_UP = {"cafe_orders": "cafe_ord_dw_id", "opportunities": "ccd_sales_number"}


def writer_of(name: str, rows: DataFrame) -> DataFrameWriter:
    """Writes a table's files with the Bloom filter of its look-up column, if it has one."""
    key = LOOKED_UP.get(name)
    return rows.write.option(f"parquet.bloom.filter.enabled#{key}", "true") if key else rows.write


def partition_of(rows: DataFrame, column: str) -> Column:
    """The partition that each row belongs to."""
    return F.col(column) if column in rows.columns else F.expr(DERIVED[column])


def partition_values(rows: DataFrame, column: str) -> list:
    """The partitions that ``rows`` belong to, which the calendar or the table's design
    bounds, so they fit the driver."""
    return sorted(r[0] for r in rows.select(partition_of(rows, column)).distinct().collect())


class SnapshotStore:
    """Tables under ``root``; those that no commit has written yet come from ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._latest: tuple[int, dict, dict] | None = None

    def latest(self) -> tuple[int, dict, dict]:
        """``(version, {table: entry}, meta)`` of the last commit, or version 0.

        An entry names the ``folder`` of a whole table (null: as in ``base``) and, where
        partitions were replaced since, their ``column`` and their ``live`` folders.
        """
        if self._latest is None:
            try:
                last = (self.spark.read.schema("version bigint, tables string, meta string")
                        .option("recursiveFileLookup", "true").json(f"{self.root}/{COMMITS}")
                        .orderBy(F.desc("version")).first())
            except AnalysisException:
                last = None
            self._latest = (0, {}, {}) if last is None else (
                last["version"], json.loads(last["tables"]), json.loads(last["meta"]))
        return self._latest

    def has(self, name: str) -> bool:
        return name in self.latest()[1]

    def read(self, name: str, parts: list | None = None) -> DataFrame:
        """A table as last committed.  With ``parts``, partitions that are not among them
        may be left out."""
        entry = self.latest()[1].get(name, {"folder": None})
        live = entry.get("live", {})
        folders = [f for value, f in live.items() if f and (parts is None or value in map(str, parts))]
        replaced = None
        if "live" in entry:
            schema = StructType.fromJson(json.loads(entry["schema"]))
            # The folders share a base path, so filters on the partition prune them.
            replaced = (self.spark.read.schema(StructType([*schema, StructField("run", StringType())]))
                        .option("basePath", f"{self.root}/{name}").parquet(*folders)
                        if folders else self.spark.createDataFrame([], schema)).select(*schema.names)
        if entry["folder"]:
            whole = self.spark.read.parquet(entry["folder"])
        elif self.base is not None and name in schemas.TABLE_DDL:
            whole = read_table(self.spark, name, self.base)
        elif replaced is not None:
            return replaced
        else:
            raise KeyError(f"table {name} has no committed version")
        column = entry.get("column")
        if live:
            # Where all the partitions asked for were replaced, no other file is read.
            gone = (F.lit(True) if parts is not None and {*map(str, parts)} <= {*live} else
                    partition_of(whole, column).cast("string").isin(list(live)))
            replaced = replaced.drop(column) if column not in whole.columns else replaced
            left = whole.where(~F.coalesce(gone, F.lit(False)))
            whole = left.unionByName(replaced, allowMissingColumns=True)
        return whole

    def read_parts(self, name: str, column: str, values: list) -> DataFrame:
        """The rows of some partitions; other folders are not opened."""
        rows = self.read(name, values)
        return rows.where(partition_of(rows, column).isin(values))

    def divide(self, name: str, column: str, values: list) -> None:
        """Give partitions folders of their own, with the rows as they are.  Runs that
        write them again and again then no longer read the rest of the table."""
        live = self.latest()[1].get(name, {}).get("live", {})
        values = [v for v in values if str(v) not in live]
        if values:
            self.commit({}, {"divided": name}, {name: (column, values, self.read_parts(name, column, values))})

    def commit(self, frames: dict[str, DataFrame], meta: dict | None = None,
               partitions: dict[str, tuple[str, list, DataFrame]] | None = None) -> int:
        """Write whole tables and replaced partitions, then make all of them live.

        ``partitions`` maps a table to ``(column, values, rows)``: ``rows`` are all
        that these values of the partition column hold from now on.
        """
        version, entries, _ = self.latest()
        version, entries = version + 1, dict(entries)
        tag = f"v{version:012d}-{uuid.uuid4().hex[:12]}"

        def write_whole(name: str, rows: DataFrame) -> tuple[str, dict]:
            writer_of(name, rows).parquet(f"{self.root}/{name}-{tag}")
            return name, {"folder": f"{self.root}/{name}-{tag}"}

        def write_parts(name: str, column: str, values: list, rows: DataFrame) -> tuple[str, dict]:
            rows = rows.withColumn(column, partition_of(rows, column))
            # Rebalancing gives each partition few files, and a large one several.
            (writer_of(name, rows.withColumn("run", F.lit(tag)).hint("rebalance", column)).mode("append")
             .partitionBy(column, "run").parquet(f"{self.root}/{name}"))
            entry = entries.get(name, {"folder": None})
            live = {str(value): None for value in values} | self._written(name, column, tag)
            return name, {**entry, "column": column, "schema": rows.schema.json(),
                          "live": entry.get("live", {}) | live}

        # The tables are independent, so concurrent Spark jobs write them.
        tasks = [(write_whole, (name, rows)) for name, rows in frames.items()]
        tasks += [(write_parts, (name, *spec)) for name, spec in (partitions or {}).items()]
        with ThreadPoolExecutor(max_workers=max(1, min(len(tasks), 8))) as pool:
            entries.update(pool.map(lambda task: task[0](*task[1]), tasks))
        meta = {"committed_at": _dt.datetime.now().isoformat(), **(meta or {})}
        record = (version, json.dumps(entries, sort_keys=True), json.dumps(meta, default=str))
        (self.spark.createDataFrame([record], "version bigint, tables string, meta string")
         .coalesce(1).write.json(f"{self.root}/{COMMITS}/{tag}"))
        self._latest = (version, entries, json.loads(record[2]))
        return version

    def _written(self, name: str, column: str, tag: str) -> dict[str, str]:
        """The folder of each partition that a commit has written rows to."""
        try:
            files = self.spark.read.parquet(f"{self.root}/{name}/*/run={tag}").inputFiles()
        except AnalysisException:
            return {}
        folders = {file.rsplit("/", 1)[0] for file in files}
        return {folder.split(f"/{column}=")[1].split("/")[0]: folder for folder in folders}
