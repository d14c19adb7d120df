"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs.py`` applies them to the
tables of a data folder. Nothing outside this subpackage imports it.
"""
