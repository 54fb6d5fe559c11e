"""Preparing text collections for training language models, as Spark jobs.

Each module holds one operation with its own general interface, and beside it
the report over a folder of tables that applies it to the whole collection.
"""
