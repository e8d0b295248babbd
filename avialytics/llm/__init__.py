"""Operators for preparing language-model training text.

Each module holds one operator with its own general interface; ``queries`` applies
them to the tables under a folder.  The operators take and return DataFrames, keep
every row they do not mean to drop, and write intermediate tables only to the
shared folder that ``spark.checkpoint.dir`` names.
"""
