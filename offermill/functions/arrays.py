"""Helpers for building array expressions that run natively in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    when,
)

_SCAN_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def scan(
    values: Column, initial_value: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan: ``initial_value`` followed by each running result of ``merge``.

    Appending copies the array, so results are accumulated in chunks to keep long arrays cheap.
    """

    def append_result(acc: Column, value: Column) -> Column:
        return concat(acc, array(merge(element_at(acc, -1), value)))

    def scan_in_chunks(items: Column) -> Column:
        def append_chunk(chunks: Column, chunk_index: Column) -> Column:
            chunk = F.slice(items, chunk_index * _SCAN_CHUNK_SIZE + 1, _SCAN_CHUNK_SIZE)
            results = aggregate(
                chunk, F.slice(element_at(chunks, -1), -1, 1), append_result
            )
            return concat(chunks, array(F.slice(results, 2, _SCAN_CHUNK_SIZE)))

        n_chunks = ceil(size(items) / _SCAN_CHUNK_SIZE).cast("int")
        return flatten(
            aggregate(index_range(n_chunks), array(array(initial_value)), append_chunk)
        )

    return let(values, scan_in_chunks)


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Sum the integer results of applying ``func`` to each array element."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + func(x))
