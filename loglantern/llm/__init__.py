"""Text corpus preprocessing for language model training: extract, filter, deduplicate, pack.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Extra columns, regardless of name,
are ignored by operators that return a report and passed through by those that return documents.

Input text is never truncated, and empty input produces empty output. Unless documented otherwise,
operators produce one result per input row, including duplicate rows and rows with null ids.
"""
