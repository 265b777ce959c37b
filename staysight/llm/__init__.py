"""Preparing text corpora for language-model training: filters, counts, deduplication, mixing.

Every module holds one operator that takes DataFrames with the columns of a document
table (``doc_id``, ``text`` and any others) and returns a DataFrame.  ``queries`` applies
each operator to the tables of a folder.
"""
