"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or pages, with the
query that applies it to a whole table. Nothing else in the package imports
this subpackage.
"""
