"""Jobs: each reads the stored tables from a folder and returns a result DataFrame.

A job's first two arguments are the session and the folder that holds the
tables (``<folder>/<table>.parquet``); further keyword arguments are its
parameters with their defaults.
"""
