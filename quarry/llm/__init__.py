"""Preparation of text corpora for language-model training.

Each module holds one operator that takes a DataFrame and returns a DataFrame, and the
job that applies it to the ``documents`` or ``pages`` table of a folder.
"""
