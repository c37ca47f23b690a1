"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and, at its end, the job that runs
it over a folder of tables. Nothing else in the package imports this subpackage.
"""
