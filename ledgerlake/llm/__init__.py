"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator over DataFrames and a job function
``(spark, base)`` that applies it to the tables stored under ``base``.
Nothing else in the library depends on this subpackage.
"""
