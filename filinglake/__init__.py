"""Spark jobs that turn downloaded company filings into validated financial datasets.

``plans`` contains the runnable jobs, which are built from the DataFrame transformations in ``operators``,
``models`` and ``streaming``. ``functions`` contains column expressions, ``sources`` and ``sinks`` contain
readers and writers, and ``scaling`` contains the underlying generic join and ranking utilities.
"""
