"""Corpus preparation for language model training: filtering, deduplication, mixing, scoring and token files.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. They read no
other columns unless documented, so other columns may have any name. Null text is treated as an empty string.
"""
