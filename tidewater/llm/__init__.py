"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a query that runs
it over a folder of tables (``documents.parquet``, ``embeddings.parquet``).
Operators either stay inside Spark's own expressions or run numpy over Arrow
batches inside tasks; grouping, sorting and joining are always Spark's.
"""
