"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and one job of
``(spark, data_dir)`` that applies it to a whole table.
"""
