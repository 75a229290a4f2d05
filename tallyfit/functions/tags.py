"""Parse tags stored as a delimited string, such as ``"Rock; pop;"``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"


def raw_pieces(tags: Column, separator: str = SEPARATOR) -> Column:
    """Split on the separator without normalising, keeping empty tokens."""
    return F.split(tags, re.escape(separator))


def split_raw_tags(tags: Column, separator: str = SEPARATOR) -> Column:
    """Split into non-empty raw tags, preserving whitespace and case."""
    return F.array_remove(raw_pieces(tags, separator), "")


def normalize_tag(spelling: Column) -> Column:
    """Trim ASCII spaces and lowercase the tag. A tag containing only spaces becomes an empty string."""
    return F.lower(F.trim(spelling))


def tag_list(tags: Column, separator: str = SEPARATOR) -> Column:
    """Return the normalised tags in their original order, including duplicates."""
    return F.transform(split_raw_tags(tags, separator), normalize_tag)


def parse_tags(tags: Column, separator: str = SEPARATOR) -> Column:
    """Return the distinct normalised tags in order of first appearance."""
    return F.array_distinct(tag_list(tags, separator))
