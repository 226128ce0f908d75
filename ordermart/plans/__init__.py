"""Batch jobs: loads, the mart and its reports, the export, merges and checks.

Each module defines functions on DataFrames and tables first, followed by its *queries*: functions
that take ``(spark, data_dir)``, run the job on a data directory and return the result. Queries that
write accept an ``output`` path, which defaults to a new directory in the shared workspace.
"""
