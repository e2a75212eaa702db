"""Operators for building language-model training data out of large text tables.

Each module holds one operator with its own general interface, and a thin
query ``name(spark, source_dir)`` that applies it to a whole table.
"""
