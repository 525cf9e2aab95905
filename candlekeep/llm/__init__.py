"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface over a table of
documents, and one job ``name(spark, root)`` that applies it to the whole
``documents`` table of a folder.
"""
