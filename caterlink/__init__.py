"""caterlink: Spark jobs that keep a catering-sales warehouse and a CRM in step.

The library is a set of DataFrame operators (``caterlink.operators``), table
readers (``caterlink.sources``), column helpers (``caterlink.functions``),
scheduled jobs composed from them (``caterlink.plans``) and their continuous
forms (``caterlink.streaming``).  Every operator is a pure function from
DataFrames to DataFrames; only the jobs write.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
