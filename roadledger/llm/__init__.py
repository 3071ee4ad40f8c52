"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operation on a table of documents (or vectors); ``queries`` applies them
to whole tables. Nothing else in the library depends on this subpackage.
"""
