"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames; `jobs` applies them to the tables in a data directory. The rest of the
library doesn't depend on this package.
"""
