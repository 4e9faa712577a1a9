"""Operators for preparing language-model training text.

Each module holds one operator as a function on DataFrames, and a thin query
of ``(spark, base_dir)`` that applies it to a stored table. Nothing else in
the library imports this package.
"""
