"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own parameters; ``jobs`` applies
them to the tables of a folder. Nothing else in the package imports this one.
"""
