"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame of documents with an integer `doc_id` and a `text`, and follows these rules:

- Null text is treated as empty, and text is never truncated.
- IDs may be null or duplicated. When documents are ordered by ID, nulls sort last and ties are broken
  by content hash, so results do not depend on partitioning.
- Other columns may have any name. A column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""
