"""Preparation of text corpora for language-model training.

Per-document operators are column functions (``docs.select(detect(F.col("text")))``),
so they never clash with the columns a table already has.  Operators that relate
documents to each other take and return DataFrames.
"""
