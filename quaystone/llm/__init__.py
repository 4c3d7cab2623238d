"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, plus a function
of ``(spark, tables_dir)`` that applies it to the ``documents`` or ``pages``
table found there.
"""
