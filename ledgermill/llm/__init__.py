"""Prepare a text corpus for language model training: filtering, deduplication, tokenization and sharding.

Nothing else in the library imports this package. The operators take DataFrames with a BIGINT `doc_id` and a STRING
`text`, and handle edge cases consistently:

- Null text is treated as empty. Invalid UTF-8 bytes are decoded as U+FFFD. Texts are never truncated.
- `doc_id` may be null or duplicated. Rows are identified by ID and text, and rows equal in both get the same result.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. If an operator passes them through, its output columns overwrite any with
  the same name.
"""
