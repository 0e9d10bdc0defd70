"""Structured Streaming jobs. Each ``start_*`` function takes streams and sinks and returns the running query.

Window and per-order state is held in Spark's built-in streaming aggregations, while customer state is stored in a
table alongside the checkpoint. In both cases, hot keys are either pre-aggregated before the shuffle or split across
tasks, and no rows are serialized to Python.
"""
