"""Hand rows to the CRM in requests of bounded size.

The ``crm_requests`` format writes rows as request files: each line is one request
with at most as many records as the CRM takes at a time.  Every task writes a file of
its own, and the commit then publishes a list of these files.  The CRM reads only
what is on a list, so each row reaches it once, also where Spark ran a task again, and
nothing reaches it from a write that failed.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from caterlink.session import ship_by_value

FORMAT = "crm_requests"
BATCH_SIZES = (50, 20)      # records in a request: at first, and when failures are sent again
REQUEST = "object string, attempt int, records array<string>"


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str
    requests: int
    records: int


class RequestFiles(DataSource):
    """Write-only.  Options: ``path``, and ``sizes``, the records in a request by attempt.
    Rows have ``object``, ``attempt`` (from 1) and ``record``, the record as JSON."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> "RequestWriter":
        if overwrite:
            raise ValueError("requests are appended; what the CRM may have read is never replaced")
        return RequestWriter(self.options["path"], json.loads(self.options["sizes"]))


class RequestWriter(DataSourceArrowWriter):
    def __init__(self, path: str, sizes: list[int]):
        self.path, self.sizes = path, sizes

    def _folder(self) -> tuple[fs.FileSystem, str]:
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(folder, recursive=True)
        return system, folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        system, folder = self._folder()
        done = WrittenFile(f"requests-{uuid.uuid4().hex}.json", 0, 0)
        waiting: dict[tuple[str, int], list[str]] = {}
        with system.open_output_stream(f"{folder}/{done.name}") as out:
            def send(kind: tuple[str, int], records: list[str]) -> None:
                head = json.dumps({"object": kind[0], "attempt": kind[1]})
                out.write(f'{head[:-1]}, "records": [{",".join(records)}]}}\n'.encode())
                done.requests += 1
                done.records += len(records)

            for batch in iterator:
                for row in batch.to_pylist():
                    kind = row["object"], row["attempt"]
                    held = waiting.setdefault(kind, [])
                    held.append(row["record"])
                    if len(held) == self.sizes[kind[1] - 1]:
                        send(kind, waiting.pop(kind))
            for kind, held in waiting.items():
                send(kind, held)
        return done

    def commit(self, messages: list[WrittenFile | None]) -> None:
        system, folder = self._folder()
        files = [vars(m) for m in messages if m and m.records]
        name = f"{folder}/published-{uuid.uuid4().hex}"
        # Readers look for the final name only, so they never see half a list.
        with system.open_output_stream(f"{name}.tmp") as out:
            out.write("".join(json.dumps(f) + "\n" for f in files).encode())
        system.move(f"{name}.tmp", f"{name}.list")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        system, folder = self._folder()
        for message in filter(None, messages):
            system.delete_file(f"{folder}/{message.name}")


def hand_over(rows: DataFrame, key: str, outcomes: DataFrame, object_type: str, path: str,
              sizes: tuple[int, int] = BATCH_SIZES) -> None:
    """Publish ``rows`` as requests: all of them in large ones, then those whose key
    failed in ``outcomes`` (``key``, ``success``) again in small ones."""
    record = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("record")
    send = lambda some, attempt: some.select(
        F.lit(object_type).alias("object"), F.lit(attempt).alias("attempt"), record)
    failed = outcomes.where("not success").select(F.col("key").alias(key))
    ship_by_value(sys.modules[__name__])
    rows.sparkSession.dataSource.register(RequestFiles)
    (send(rows, 1).unionByName(send(rows.join(failed, key, "left_semi").select(*rows.columns), 2))
     .write.format(FORMAT).option("sizes", json.dumps(sizes)).mode("append").save(path))


def requests_path(store) -> str:
    """Where a store's jobs hand their requests over."""
    return f"{store.root}/_requests"


def published(spark: SparkSession, path: str) -> DataFrame:
    """The published requests, as the CRM reads them: ``object``, ``attempt``, ``records``."""
    lists = spark.read.schema("name string").option("pathGlobFilter", "published-*.list").json(path)
    names = [r[0] for r in lists.collect()]     # one per task that wrote rows
    if not names:
        return spark.createDataFrame([], REQUEST)
    return spark.read.schema(REQUEST).json([f"{path}/{name}" for name in names])
