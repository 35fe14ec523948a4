"""LLM training data preparation: filtering, deduplication, data mixing and tokenized output.

Operators take a DataFrame of documents with `doc_id` and `text`, and handle edge cases alike:

- Null text is treated as empty, and long text is never truncated.
- Columns that an operator does not use are ignored, regardless of their names.
- The output has one row per input row unless documented otherwise. Rows with the same id and text
  get the same result. Rows with the same id (including null) but different text are distinct.
"""
