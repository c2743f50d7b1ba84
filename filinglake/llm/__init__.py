"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``; other columns are ignored or
passed through. An operator that adds a column overwrites any existing column of that name. ``jobs`` applies each
operator to a directory of tables. Nothing else in the library depends on this package.

Results are lazily evaluated, so an operator that runs Python UDFs cannot restore a session config afterwards. Unless
the user has set ``spark.sql.execution.arrow.maxBytesPerBatch``, the first such operator sets it to 4 MB session-wide.
"""
