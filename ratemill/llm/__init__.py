"""Operators that turn crawled pages and raw documents into training data for language models.

Each operator works on any DataFrame, given its column names. ``jobs`` applies them to stored tables.
"""
