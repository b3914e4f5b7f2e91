"""Preparation of text corpora for language-model training.

Every module holds one operator: a function from DataFrames to a DataFrame that runs as
Spark jobs over whole tables, and a thin job of ``(spark, base_dir)`` that applies it to
the stored table it is meant for.
"""
