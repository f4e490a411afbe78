"""Corpus preparation for language model training: filtering, deduplication, decontamination and tokenization.

Operators take and return DataFrames; ``queries`` applies each to a directory of tables. Spark handles all
partitioning and shuffling, and tasks process their partitions in NumPy, about a megabyte of text at a time.
"""
