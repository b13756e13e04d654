"""String helpers for substring extraction, whitespace stripping and escape replacement."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substr,
    substring_index,
    transform,
    when,
)

# All Unicode whitespace (the highest is U+3000), plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_filled(text: Column) -> Column:
    """Return whether the text is neither null nor empty; never null."""
    return coalesce(text != "", lit(False))


def extract_between_markers(text: Column, start: str, end: str) -> Column:
    """Extract the text between the first ``start`` and last ``end``; null if either is missing."""
    # Search from both ends and slice by byte offset to avoid scanning the long middle section.
    prefix_bytes = octet_length(substring_index(text, start, 1)) + len(start.encode())
    suffix_bytes = octet_length(substring_index(text, end, -1)) + len(end.encode())
    content_bytes = octet_length(text) - prefix_bytes - suffix_bytes
    content = substr(text.cast("binary"), prefix_bytes + 1, content_bytes).cast(
        "string"
    )
    return when(content_bytes >= 0, content)


def replace_escapes(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply literal ``(escape, replacement)`` rules in order, each over the whole text.

    Every escape starts with a backslash, so any match, even one produced by an earlier rule, lies
    within a segment that starts with a backslash and contains only characters used in escapes.
    The text is scanned once to split out those segments and the rules are applied only to them,
    which gives the same result as one pass per rule at a fraction of the cost.
    """
    if not all(escape.startswith("\\") for escape, _ in rules):
        raise ValueError("every escape must start with a backslash")
    escape_chars = re.escape(
        "".join(sorted({"\\"}.union(*(escape for escape, _ in rules))))
    )

    def apply_rules(segment: Column) -> Column:
        replaced = segment
        for escape, replacement in rules:
            replaced = replace(replaced, lit(escape), lit(replacement))
        return when(segment.startswith("\\"), replaced).otherwise(segment)

    segments = regexp_extract_all(text, lit(rf"[^\\]+|[{escape_chars}]+"), 0)
    return array_join(transform(segments, apply_rules), "")


def extract_character_escapes(text: Column) -> Column:
    r"""Extract all ``\xNN`` and ``\UNNNNNNNN`` escapes, skipping escaped backslashes."""
    matches = regexp_extract_all(
        text, lit(r"\\(?:\\|x\p{XDigit}{2}|U\p{XDigit}{8})"), 0
    )
    return array_remove(matches, r"\\")
