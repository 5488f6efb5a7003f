"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames: finding personal data, tokenizing, counting tokens,
scoring quality, removing near-duplicates and benchmark passages, nearest neighbours, n-gram
scoring, chat formatting and binary token files. `callfold.llm.jobs` applies them to a folder of
tables. Nothing outside this package imports it.
"""
