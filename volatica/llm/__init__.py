"""Operators of a training-data pipeline: filtering, de-duplication, tokenization, search and packing.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them to a folder of landed tables.
"""
