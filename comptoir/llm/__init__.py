"""Text corpus preprocessing for language model training.

Most operators take a DataFrame with ``doc_id`` and ``text`` columns and share these conventions:

- null text is treated as an empty string, and text is never truncated;
- documents are ordered by ``doc_id``, and deduplication keeps the lowest ``doc_id``;
- rows with the same ``doc_id`` count as one document rather than as duplicates, and each row
  receives that document's result;
- rows with a null ``doc_id`` are excluded from document comparisons but kept in the output;
- extra columns do not affect the result, regardless of their names;
- empty input produces an empty result with the usual schema.
"""
