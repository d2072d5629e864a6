"""Hand rows to an external receiver in bounded batches, on the executors.

``deliver_in_batches`` runs inside ``mapInPandas``: each task cuts its
partition into batches of at most ``batch_size`` rows, calls ``send`` once per
batch, retries transient faults (``max_attempts`` calls in all) and pairs each
result with its row by position.  Spark may rerun a task, so delivery is at
least once: receivers must be keyed (upserts), and the outcomes should be
written or checkpointed once before anything else reads them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from caterlink.session import ship_by_value

OUTCOME_SCHEMA = ("key string, success boolean, id string, error_code string, "
                  "error_message string, attempts int, batch_no int")


class TransientError(Exception):
    """A fault worth retrying (timeout, expired session, lock).

    Retries test the ``transient`` attribute rather than the class, so any
    receiver's own exception type can opt in.
    """

    transient = True


Result = tuple[bool, str | None, str | None, str | None]   # success, id, code, message
Sender = Callable[[list[dict]], list[Result]]


def send_with_retry(send: Sender, batch: list[dict], max_attempts: int) -> tuple[list[Result], int]:
    """Call ``send`` until it stops raising ``TransientError``; after the last
    attempt every row of the batch fails with the fault's text."""
    for attempt in range(1, max_attempts + 1):
        try:
            results = send(batch)
        except Exception as fault:
            if not getattr(fault, "transient", False):
                raise
            if attempt == max_attempts:
                return [(False, None, "TRANSIENT", str(fault))] * len(batch), attempt
            continue
        if len(results) != len(batch):
            raise ValueError(f"receiver returned {len(results)} results for {len(batch)} rows")
        return list(results), attempt
    return [], max_attempts


def _deliver_partition(send: Sender, key: str, batch_size: int, max_attempts: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[dict] = []
        batch_no = 0

        def flush(rows: list[dict]) -> pd.DataFrame:
            nonlocal batch_no
            batch_no += 1
            results, attempts = send_with_retry(send, rows, max_attempts)
            return pd.DataFrame({
                "key": [None if r[key] is None else str(r[key]) for r in rows],
                "success": [bool(x[0]) for x in results],
                "id": [x[1] for x in results],
                "error_code": [x[2] for x in results],
                "error_message": [x[3] for x in results],
                "attempts": [attempts] * len(rows),
                "batch_no": [batch_no] * len(rows),
            })

        for frame in frames:
            pending.extend(frame.astype(object).where(frame.notna(), None).to_dict("records"))
            while len(pending) >= batch_size:
                yield flush(pending[:batch_size])
                pending = pending[batch_size:]
        if pending:
            yield flush(pending)
    return run


def deliver_in_batches(rows: DataFrame, send: Sender, key: str, batch_size: int = 50,
                       max_attempts: int = 4) -> DataFrame:
    """Outcome per row (``OUTCOME_SCHEMA``), sent in batches of ``batch_size``."""
    if batch_size < 1 or max_attempts < 1:
        raise ValueError("batch_size and max_attempts must be positive")
    ship_by_value(sys.modules[__name__])
    return rows.mapInPandas(_deliver_partition(send, key, batch_size, max_attempts),
                            OUTCOME_SCHEMA)
