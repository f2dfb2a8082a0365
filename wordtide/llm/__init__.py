"""Operators that turn a text corpus into training data for language models.

They read the document ID from `doc_id` and the content from `text`. Nothing else in the
library depends on this subpackage.
"""
