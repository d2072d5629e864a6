"""Incremental filters on change times.

Both are plain comparisons with timestamp literals, so Spark pushes them into
the Parquet scan (row-group statistics skip untouched data) and, for tables
partitioned by day, prunes partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caterlink.functions.columns import as_timestamp, midnight_days_before

DEFAULT_OVERLAP = _dt.timedelta(hours=1)


def changed_since(df: DataFrame, col: str, since, until=None,
                  overlap: _dt.timedelta = DEFAULT_OVERLAP) -> DataFrame:
    """Rows with ``col >= since - overlap`` and, if given, ``col <= until``.

    The overlap re-reads the last hour so rows committed late by the previous
    run are not missed; the upserts downstream are idempotent.  Null never
    qualifies.
    """
    lower = as_timestamp(since) - overlap
    cond = F.col(col) >= F.lit(lower)
    if until is not None:
        cond = cond & (F.col(col) <= F.lit(as_timestamp(until)))
    return df.filter(cond)


def modified_last_n_days(df: DataFrame, col: str, as_of, n: int = 7,
                         through_today: bool = True) -> DataFrame:
    """Rows changed since midnight ``n`` days before ``as_of``.

    With ``through_today`` the window also ends at the close of the ``as_of``
    day (exclusive midnight after it), as a "last n days" query does.
    """
    start = midnight_days_before(as_of, n)
    cond = F.col(col) >= F.lit(start)
    if through_today:
        cond = cond & (F.col(col) < F.lit(midnight_days_before(as_of, -1)))
    return df.filter(cond)
