"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface (any table that has
an id and a text column, or vectors); ``queries`` applies them to a data
folder's tables.  Nothing else in the library imports this subpackage.
"""
