"""Operators that prepare text corpora for language-model training.

Each module holds one operator, a function of DataFrames. ``queries`` applies them to the
tables of a folder. Nothing else in the library imports this subpackage.
"""
