"""Operators that prepare documents for language-model training.

Nothing outside this subpackage imports it. Every operator takes and returns DataFrames; the modules'
``*_query`` functions apply them to a table folder with ``documents.parquet`` in it.
"""
