"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with a bigint `doc_id` and a string `text`. Each operator selects only the
columns it needs, so extra columns never collide with its own. Filters pass them through unchanged.
"""
