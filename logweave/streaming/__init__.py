"""Incremental jobs over log folders read as streams.

Logs land as Parquet files; each job reads them with the file stream source and
aggregates them with the same operators as the batch jobs. Spark keeps the
aggregates in its state store and the progress in the checkpoint folder, so a
stopped job goes on where it was, and lines that arrive days late still count.

After every micro-batch the groups that changed are written to
``<out>/changes/batch=<id>``. A batch that is repeated after a failure replaces its
folder with the same rows. All values only move one way (counts and last times grow,
first times fall), so the current value of a group is the largest or smallest
one written for it, whatever the order.
"""
