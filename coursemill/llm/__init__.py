"""Operators that turn a crawl into training data for language models.

Each module implements one operator as a DataFrame transformation. `queries` applies them to the
tables in a corpus directory. Nothing else in the library depends on this package.
"""
