"""Operators that prepare a text corpus for training language models.

A *documents* table has `doc_id` (bigint) and `text` columns; some operators also read `lang` or `source`. Other
columns are ignored or passed through, regardless of name. A *word* is a sequence of characters other than ASCII
whitespace. Unless an operator states otherwise, null text is treated as an empty string, duplicate rows are
treated as separate documents, and empty input produces an empty result.
"""
