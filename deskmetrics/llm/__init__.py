"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on tables of documents or vectors; ``jobs``
applies them to a folder of tables.
"""
