"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and, at its end, the job over a folder
of Parquet tables (a function of ``(spark, location)``).
"""
