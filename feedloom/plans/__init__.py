"""Predefined queries over a directory of stored feeds. Each is a function ``(spark, data_dir) -> DataFrame``.

A plan connects the library's operators and jobs to the tables in :data:`feedloom.sources.feeds.SCHEMAS`. Job plans
run the actual job in scratch storage, replaying the stored feed for streaming jobs, and return the written output.
Where a plan can be expressed in SQL, ``sql/<name>.sql`` provides an equivalent DuckDB query as an independent check.
"""
