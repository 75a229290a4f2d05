"""Prepare text corpora for language model training: profiling, filtering, deduplication and mixing.

The rest of the library does not depend on this package. All its operators follow these conventions:

- Texts are never truncated. Null text is treated as an empty string.
- IDs may be null or duplicated. Each input row is treated as a separate document.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite input columns of the same name and pass all others through.
  Operators that filter rows leave the input columns unchanged.
"""
