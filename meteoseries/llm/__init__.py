"""Corpus preparation for language-model training: extraction, filtering, deduplication, tokenization and sharding.

Documents have an integer `doc_id` column and a `text` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Reports return one row per input row, preserving duplicate rows and null ids.
- Reports ignore extra input columns, and filters pass them through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
