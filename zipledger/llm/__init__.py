"""Preparing text corpora for language-model training.

Each module holds one operation over whole tables: filtering, deduplication,
tokenization, packing and search.  Every operation is a Spark job; Python
runs inside tasks on Arrow batches where built-in functions cannot express
the work.  Nothing else in the library imports this package.
"""
