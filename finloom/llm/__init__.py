"""Training data preparation for language models: filtering, deduplication, scoring, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row produces its own result, including duplicates and rows with a null ``doc_id``;
- an empty input produces an empty result with the usual schema;
- only the columns listed in ``keep`` are passed through, and an output column replaces one with the same name.
"""
