"""Preparation of language-model training text: cleaning, deduplication, mixing and packing.

Each module holds one operator that takes DataFrames, and a query function of ``(spark, tables_dir)``
that applies it to the stored tables.
"""
