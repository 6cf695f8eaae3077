"""Batch jobs, organized by topic.

A job takes a Spark session and its inputs, as a data directory or DataFrames keyed by table name,
and returns a DataFrame. Jobs that write tables also take an ``output_dir``. If a job can be
expressed in plain SQL, the equivalent query is in an adjacent file of the same name.
"""
