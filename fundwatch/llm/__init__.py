"""Preparation of text corpora for language models: cleaning, deduplication, search, mixing,
tokenising, packing and chat formatting.

Operators take and return DataFrames; ``jobs`` applies each one to a folder of tables.
"""
