"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

* A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
  and carriage return. Null text is treated as empty, and text is never truncated on input.
* Output columns overwrite input columns of the same name. Other input columns do not affect results.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
