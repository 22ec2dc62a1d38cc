"""Operators for preparing text corpora: archives, tokens, filters, duplicates, packing.

Every operator takes a DataFrame and returns one; ``jobs`` applies each of them
to a folder of tables.
"""
