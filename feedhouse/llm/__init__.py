"""Preparing text corpora for language-model training.

Filtering, de-duplicating, scanning, mixing, tokenizing and indexing documents
at corpus scale. Every module holds one operator: functions from DataFrame to
DataFrame, with the column names as parameters.
"""
