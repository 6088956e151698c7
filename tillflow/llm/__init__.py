"""Text corpus preprocessing for language model training. See ``README.md`` in this directory for usage.

Every operator takes a documents DataFrame with a long ``doc_id`` and a string ``text``, and processes the full text.
All operators handle edge cases the same way:

- A null ``text`` is treated as an empty string, and a null ``doc_id`` is treated as a regular ID.
- A duplicate row is treated as a separate copy of the document and gets its own result.
- An empty input returns an empty result with the usual schema.
- Operators that add columns preserve the input columns, but overwrite any with the same name as an output column.
"""
