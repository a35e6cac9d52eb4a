"""Prepare a text corpus for language-model training: filtering, deduplication, mixing, packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and texts are always processed in full.
- There is one output row per input row, so empty input produces empty output.
- A row is identified by its ID and text. Rows with the same ID and text get the same result.
- Other columns are never read. Operators that return documents pass them through unchanged,
  except that a result column overwrites an input column of the same name.
"""
