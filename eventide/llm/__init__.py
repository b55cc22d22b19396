"""Preparation of text corpora for language-model training, as Spark jobs over documents and pages.

Every module holds one operator on DataFrames and, below it, the query that applies the operator to the
tables of a data folder.
"""
