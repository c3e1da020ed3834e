"""Preparing text corpora for language-model training with Spark.

Each module holds one operator on DataFrames; ``corpus_jobs`` wires them to the
tables of a folder. Nothing else in the library depends on this package.
"""
