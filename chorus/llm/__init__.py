"""Preparation of training text for language models, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies the operators to stored tables.  Nothing outside this package
imports it.
"""
