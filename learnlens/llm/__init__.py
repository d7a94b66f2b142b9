"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or vectors;
``jobs`` reads the tables and returns each operator's result per row.
"""
