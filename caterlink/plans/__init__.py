"""Runnable jobs and reports: each function takes ``(spark, root)`` where
``root`` is the folder (or ``catalog:<db>``) holding the tables, applies the
job's standard parameters and returns its result DataFrame.  Jobs that change
tables also write them (see ``caterlink.operators.snapshots``).
"""
