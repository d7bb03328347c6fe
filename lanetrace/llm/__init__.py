"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. These
rules apply to all operators; see each operator's docstring for its specific behaviour.

- Null text is treated as empty, and text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Operators that add columns pass the other columns through unchanged, including nulls. An input
  column with the same name as an added column is replaced.
- Results do not depend on row order or partitioning.
"""
