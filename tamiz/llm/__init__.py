"""Operators that turn a raw corpus into training data for language models.

Each takes a DataFrame with `doc_id` and `text` columns; some also need `lang` and `source`. The
following rules apply to all operators, and each docstring covers operator-specific behaviour.

- Null text is treated as empty. Texts are processed whole, so the longest must fit in a task's memory.
- `doc_id` may be null or duplicated. Empty input produces empty output.
- Extra columns may have any name. Operators that report on documents drop them. Operators that
  return documents pass them through, except that output columns overwrite those of the same name.
"""
