"""Operators for preparing language-model training corpora.

Every operator takes and returns Spark DataFrames and works on whole tables.
``queries`` applies each of them to the corpus tables of one folder.
"""
