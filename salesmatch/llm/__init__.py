"""Corpus preparation for language-model training data, as Spark jobs.

Each module holds one operator with a general interface and, beside it, the
query that applies the operator to a folder of tables. ``tokens`` and
``components`` are shared helpers.
"""
