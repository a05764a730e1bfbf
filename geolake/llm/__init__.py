"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies them to the
``documents`` table of a data folder.
"""
