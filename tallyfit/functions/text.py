"""Text normalisation and tokenisation."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches everything except a-z, 0-9 and space. The characters are enumerated because the JVM matches
# them with a table lookup, which is many times faster than using ranges.
NON_ASCII_WORD_PATTERN = f"[^{string.ascii_lowercase}{string.digits} ]+"
# Matches everything except Unicode letters, marks and numbers.
NON_UNICODE_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def normalize_ascii_text(
    text: Column, unwanted: str = NON_ASCII_WORD_PATTERN, replacement: str = ""
) -> Column:
    """Lowercase the text and remove characters matching the ``unwanted`` pattern.

    By default, ``check-in`` becomes ``checkin`` and ``Café`` becomes ``caf``.
    Pass a space as ``replacement`` to treat matches as word separators instead.
    """
    return F.regexp_replace(F.lower(text), unwanted, replacement)


def ascii_terms(
    text: Column, unwanted: str = NON_ASCII_WORD_PATTERN, replacement: str = ""
) -> Column:
    """Split ``normalize_ascii_text`` output on spaces into non-empty tokens, without stop word removal or stemming."""
    return F.array_remove(
        F.split(normalize_ascii_text(text, unwanted, replacement), " "), ""
    )


def unicode_terms(text: Column) -> Column:
    """Split text into lowercase tokens of Unicode letters, marks and numbers."""
    return F.array_remove(F.split(F.lower(text), NON_UNICODE_WORD_PATTERN), "")


def run_boundaries(sorted_terms: Column) -> Column:
    """Return the 0-based offsets at which runs of equal terms start or end in a sorted array."""
    offsets = F.sequence(F.lit(0), F.array_size(sorted_terms))
    return F.filter(
        offsets,
        lambda i: ~F.get(sorted_terms, i - 1).eqNullSafe(F.get(sorted_terms, i)),
    )
