"""Text corpus preprocessing for language-model training.

Most operators take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. The others take web
pages or chat turns. All follow these conventions; each module documents its own additions and exceptions:

- Null text is treated as empty, and texts of any length are processed without truncation.
- Reports have one row per input row, including duplicate rows and null IDs, and ignore other columns.
- Filters return the input columns unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
