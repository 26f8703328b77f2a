"""Operators that turn a table of documents into training data for language models.

All take a DataFrame with the columns ``doc_id`` and ``text``, and handle edge cases consistently:

- Null text is treated as an empty string. Input texts are never truncated.
- A null id is a valid id and sorts last.
- Rows with the same id but different text are distinct documents.
- Other columns are never read, regardless of name. When an operator passes them through, its
  output columns replace any input columns of the same name.
- Empty input produces an empty result with the usual schema.

Words and shingles are compared by 64-bit hashes, and whole lines and texts by 128-bit hashes.

Nothing else in the library depends on this package.
"""
