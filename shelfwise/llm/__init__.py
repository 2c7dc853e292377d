"""Preparing text corpora for language models.

Each module holds one operation on DataFrames of documents, conversations or pages;
``queries`` applies them to the tables of one folder.
"""
