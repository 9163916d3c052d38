"""Preparation of language-model training text: quality, safety, duplicate,
licence, mixing and sharding operators over a table of documents.

Nothing else in the library imports this package.
"""
