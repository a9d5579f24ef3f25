"""Corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, each operator

- processes every text without truncation, and treats null text as empty;
- returns one row per input row, even for null ids or duplicate rows, and no rows for empty input;
- ignores extra columns, so their names cannot collide with its own. The ``drop_*`` functions,
  which filter documents, return all input columns unchanged.
"""
