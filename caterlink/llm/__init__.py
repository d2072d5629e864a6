"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface and the query
that applies it to the ``documents`` or ``embeddings`` table.  Work inside tasks
uses numpy on Arrow batches; Spark does all partitioning, joining and grouping.
"""

import sys

from ..session import ship_by_value

# Tasks run this package's functions even where executors lack the package.
ship_by_value(sys.modules[__name__])
