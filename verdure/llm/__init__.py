"""Preparation of training text and vectors: dedup, filtering, mixing, sharding, tokens.

Operators take and return DataFrames; :mod:`verdure.llm.queries` applies them to a
folder of Parquet tables. Nothing outside this package depends on it.
"""
