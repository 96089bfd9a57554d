"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents, and the job that
applies it to the stored tables of a folder. Nothing outside this package
imports it.
"""
