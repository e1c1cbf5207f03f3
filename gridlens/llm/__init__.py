"""Operators that turn a text corpus into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string. Each input row is a
separate document, even if its `doc_id` is null or duplicated. Operators that add columns overwrite existing
columns of the same name and preserve the rest; other operators read only the columns they specify.
"""
