"""Operators and jobs that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Operators that return their input
rows pass all other columns through, regardless of their names, except that an output column
overwrites an input column of the same name.
"""
