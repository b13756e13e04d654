"""Reduce arrays and maps to scalar values. All counts are 0 for a null collection."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    exists,
    get,
    greatest,
    isnull,
    lit,
    size,
    when,
)

from offermill.functions.text import strip_text


def collection_size(items: Column) -> Column:
    """Count the entries in an array or map, including null entries."""
    return greatest(size(items), lit(0))


def distinct_size(items: Column) -> Column:
    """Count the distinct elements in an array, treating null as a value."""
    return collection_size(array_distinct(items))


def count_containing(texts: Column, substring: str) -> Column:
    """Count the strings containing ``substring``. An array with a null is treated as invalid: 0."""
    matches = F.filter(texts, lambda text: text.contains(substring))
    return collection_size(when(~exists(texts, isnull), matches))


def first_label(labels: Column) -> Column:
    """Return the first array element with whitespace stripped, or null for an empty array."""
    return strip_text(get(labels, 0))
