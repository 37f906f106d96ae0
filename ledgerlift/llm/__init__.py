"""Preparation of text for language-model training: deduplication, filters, tokens, packing.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to a folder
of tables. Nothing else in the package imports this subpackage.
"""
