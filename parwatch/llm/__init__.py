"""Text corpus preparation for language-model training: cleaning, deduplication, mixing and tokenization.

Nothing else in the library imports this subpackage. Its operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- IDs need not be unique or non-null: null or duplicate IDs never drop or duplicate rows.
- Empty input produces an empty result with the usual schema.
- Extra columns pass through unchanged, unless an output column of the same name replaces them.
"""
