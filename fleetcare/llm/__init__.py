"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames; `jobs` applies them to a folder of tables.
"""
