"""Structured Streaming jobs that keep results current as tables grow.

Every job reads a table as a file stream, checkpoints its progress and state
in a checkpoint folder, and writes each micro-batch into its own
``batch_id=<n>`` folder with overwrite.  A batch replayed after a failure
rewrites exactly its own folder, so restarts neither lose nor double-count
rows.  The current result is a view over the batch folders.
"""
