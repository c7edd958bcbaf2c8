"""Preparation of text collections for training language models.

Each module holds one operator with its general interface and, below it, the
job that applies the operator to the tables of a data folder.
"""
