"""Preparation of text and vector corpora for training language models.

Each module holds one operator; ``reports`` applies them to the tables of a
folder.  Nothing else in the library imports this package.
"""
