"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame with a ``text`` column, plus an integer ``doc_id`` if they compare or sample
documents. Unless documented otherwise, they preserve all input rows (including duplicates) and columns,
and add their output columns, overwriting any input column of the same name. Null text is treated as
empty, and empty input gives empty output.
"""
