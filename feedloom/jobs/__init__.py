"""Idempotent batch jobs. Each takes DataFrames and output tables; reruns never duplicate or corrupt the output."""
