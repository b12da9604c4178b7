"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames; `queries` has the jobs that
apply them to the tables of a source folder.
"""
