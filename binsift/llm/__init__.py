"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents or pages; `jobs`
applies the operations to the tables of a corpus folder.
"""
