"""Preparation of text corpora for language-model training.

Each module holds one operation on tables of documents, pages or turns, as
DataFrame functions.  Nothing outside this package imports it.
"""
