"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; `queries.py` applies them with
production settings to the tables of a folder. Nothing else in daylog imports
this package.
"""
