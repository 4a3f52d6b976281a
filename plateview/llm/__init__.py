"""Preparing text corpora for training language models.

Each module holds one operator that takes and returns DataFrames: quality
scoring, language identification, near-duplicate and repeated-text removal,
benchmark decontamination, personal-data detection, web archives, nearest
neighbours and tokenisation. ``jobs`` applies them to the tables of a folder.
Nothing else in the library imports this package.
"""
