"""Operators that turn a crawl of documents into training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a folder.  Nothing outside this package
depends on it.
"""
