"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents, conversations or
vectors; ``queries`` applies them to tables in a folder.
"""
