"""Whole jobs over the named Parquet tables of a folder.

Each query function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; functions that
write files take their output folders as arguments, or make fresh ones under the session's
shared folder.
"""
