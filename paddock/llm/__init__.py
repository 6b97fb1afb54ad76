"""Preparation of training text: cleaning, deduplication, mixing and sharding.

Each module holds one operator on Spark DataFrames; ``jobs`` applies them to
the tables of a folder. Nothing else in the library depends on this package.
"""
