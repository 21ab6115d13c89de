"""Preparing text corpora for language-model training.

Each module holds one operation on a ``documents`` table (or a table of
vectors); ``queries`` applies each to a folder of Parquet tables.
"""
