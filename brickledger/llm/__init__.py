"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` and process each text in full. Every row is
a separate document, even if it is a duplicate or has no id, and null text is treated as empty.
Nothing else in the library depends on this package.
"""
