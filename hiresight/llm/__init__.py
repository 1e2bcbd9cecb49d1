"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator with its own general interface; ``jobs`` applies them with
production parameters to the tables of a folder. Nothing outside this package imports it.
"""
