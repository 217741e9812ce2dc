"""Operators that turn crawled pages and documents into language-model training data.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a folder.  Nothing outside this subpackage imports it.
"""
