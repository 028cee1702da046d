"""Operators that turn a corpus of documents into training data for language models.

All operators follow these conventions unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Operators that add columns preserve all rows and all other columns, replacing any existing column
  with the same name. Empty input produces empty output.
- Operators that compare documents require integer ids and order by ascending id, nulls last. Rows
  with the same id and text are treated as one document, and each receives its result. Different
  texts with the same id are separate documents, in an arbitrary but deterministic order.
"""
