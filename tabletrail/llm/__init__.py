"""Preparation of text corpora for training language models.

Operators take DataFrames and column names and return DataFrames; ``queries`` applies
each one to a whole input table. Nothing else in the library depends on this package.
"""
