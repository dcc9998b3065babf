"""Text preprocessing for LLM training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents with `doc_id` and `text` columns and follow these rules:

- Null text is treated as empty, and text of any length is processed without truncation.
- A null `doc_id` sorts last. IDs need not be unique: every row is a document, and rows with the
  same ID and text get the same result.
- Other columns may have any name. Columns added by an operator overwrite input columns of the same
  name, and the rest pass through.
- Empty input produces empty output.
"""
