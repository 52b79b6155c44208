"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its own general interface and the thin job
``(spark, root) -> DataFrame`` that applies it to a folder of input tables.
"""
