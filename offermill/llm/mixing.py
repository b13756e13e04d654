"""Temperature mixing: sample each source in proportion to a power of its size.

An exponent of 1 keeps the natural proportions and 0 weights all sources equally. Sampling uses
only DataFrame expressions. Each source's sampling plan is a single row, so documents only need
to be filtered and replicated within their partitions.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from offermill.functions.arrays import index_range
from offermill.functions.numbers import integer_divide
from offermill.llm.documents import unnest_columns, nest_columns
from offermill.operators.joins import join_lookup
from offermill.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)

_BISECTION_STEPS = 50


def word_count(text: Column) -> Column:
    """Count whitespace-separated words as a tokenizer-free measure of text length."""
    return regexp_count(text, lit(r"\S+"))


def solve_exponent(
    n_sources_by_size: Mapping[int, int],
    budget: float,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Find the exponent closest to 1 that meets ``target_entropy`` within ``max_epochs``.

    Entropy is normalized by that of uniform weights. Lowering the exponent increases both the
    entropy and the smallest source's epoch count. If the constraints conflict, ``max_epochs``
    takes precedence.
    """

    def compute_weights(exponent: float) -> dict[int, float]:
        normalizer = math.fsum(
            n * size**exponent for size, n in n_sources_by_size.items()
        )
        return {size: size**exponent / normalizer for size in n_sources_by_size}

    def is_below_target_entropy(exponent: float) -> bool:
        terms = (
            n_sources_by_size[size] * w * math.log(w)
            for size, w in compute_weights(exponent).items()
        )
        return -math.fsum(terms) < target_entropy * math.log(
            sum(n_sources_by_size.values())
        )

    def is_within_max_epochs(exponent: float) -> bool:
        min_size = min(n_sources_by_size)
        return compute_weights(exponent)[min_size] * budget <= max_epochs * min_size

    if len(n_sources_by_size) < 2:
        return 1.0
    return max(_bisect(is_below_target_entropy)[0], _bisect(is_within_max_epochs)[1])


def source_weights(
    sizes: DataFrame, *, budget_share: float, target_entropy: float, max_epochs: float
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` columns, given one ``size`` per source."""
    if not 0 <= target_entropy <= 1 or not 0 <= budget_share <= max_epochs:
        raise ValueError(
            "need 0 <= target_entropy <= 1 and 0 <= budget_share <= max_epochs"
        )
    # Safe to collect: n tokens yield at most sqrt(2n) distinct sizes, regardless of source count.
    n_sources_by_size = dict(sizes.groupBy("size").count().collect())
    total_budget = budget_share * sum(size * n for size, n in n_sources_by_size.items())
    exponent = solve_exponent(
        n_sources_by_size, total_budget, target_entropy, max_epochs
    )
    normalizer = math.fsum(n * size**exponent for size, n in n_sources_by_size.items())
    weight = try_divide(F.pow("size", exponent), lit(normalizer))
    source_budget = least(
        F.round(weight * total_budget), floor(col("size") * max_epochs)
    )
    return sizes.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": source_budget.cast("bigint"),
        }
    )


def mix_sources(
    docs: DataFrame,
    *,
    budget_share: float = 1.0,
    target_entropy: float = 0.99,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget_share`` times the corpus's token count, weighting sources by temperature.

    The exponent comes from :func:`solve_exponent`. ``tokens`` is each document's token count and
    defaults to its word count. Each source's documents are hashed into blocks, which are permuted
    again for every epoch. Full epochs are sampled while they fit in the budget. The final, partial
    epoch ends at the document that reaches the budget, so a source exceeds its budget by less
    than one document.

    Returns one row per sample: the document with ``n_tokens``, ``source_weight``, ``exponent``,
    ``epoch`` (zero-based), ``block`` and ``mix_order``. Sorting by ``mix_order`` interleaves the
    sources' blocks evenly. Existing columns with these names are overwritten.

    A null source is treated as a separate source. Documents with no tokens, such as those with
    null or empty text, are never sampled. Duplicate rows (same id and text) all count toward the
    budget and are included or excluded together. Long documents are never truncated, and empty
    input produces empty output.
    """
    token_count = word_count(col("text")) if tokens is None else tokens
    nested_docs = nest_columns(
        docs,
        draw=xxhash64(lit(seed), "doc_id", "text"),
        source=struct("source"),
        n_tokens=token_count.cast("bigint"),
    )
    doc_sizes = materialize(nested_docs.drop("row")).where(col("n_tokens") > 0)
    # Use sqrt(document count) blocks per source to keep the sorts across and within blocks small.
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("size"), ceil(sqrt(count("*"))).alias("n_blocks")
    )
    weights = source_weights(
        materialize(source_sizes),
        budget_share=budget_share,
        target_entropy=target_entropy,
        max_epochs=max_epochs,
    )
    whole_epochs = integer_divide(col("budget"), col("size")).cast("int")
    sources = materialize_with_stats(weights.withColumn("whole_epochs", whole_epochs))
    plans = materialize_with_stats(
        sources.df.join(
            _find_partial_epoch_cutoffs(doc_sizes, sources, seed), "source", "left"
        )
    )

    sort_key = struct(
        _block_shuffle_key(col("whole_epochs"), seed).alias("turn"), "draw"
    )
    n_copies = col("whole_epochs") + when(sort_key <= col("last"), 1).otherwise(0)
    sampled_docs = join_lookup(
        nested_docs, plans.df, "source", plans.n_bytes, "inner"
    ).withColumn("epoch", explode(index_range(when(col("n_tokens") > 0, n_copies))))
    epoch_progress = (
        col("epoch") + _block_shuffle_key(col("epoch"), seed) / 2.0**64 + 0.5
    )
    return unnest_columns(
        sampled_docs,
        n_tokens=col("n_tokens"),
        source_weight=col("weight"),
        exponent=col("exponent"),
        epoch=col("epoch"),
        block=_block_id(),
        mix_order=epoch_progress * col("size") / col("budget"),
    )


def _find_partial_epoch_cutoffs(
    doc_sizes: DataFrame, sources: MaterializedTable, seed: int
) -> DataFrame:
    """Return the sort key of the last sampled document for each source with a partial epoch."""
    keyed_docs = join_lookup(
        doc_sizes, sources.df, "source", sources.n_bytes, "inner"
    ).select(
        "draw",
        "n_tokens",
        struct(
            "source", _block_shuffle_key(col("whole_epochs"), seed).alias("turn")
        ).alias("block"),
        (col("budget") % col("size")).alias("wanted"),
    )
    block_sizes = keyed_docs.groupBy("block", "wanted").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    cutoff_blocks = materialize_with_stats(
        _find_budget_cutoff_rows(block_sizes, "block.source", "block.turn").drop(
            "n_tokens"
        )
    )
    candidate_docs = (
        join_lookup(
            keyed_docs.drop("wanted"),
            cutoff_blocks.df,
            "block",
            cutoff_blocks.n_bytes,
            "inner",
        )
        .groupBy("block", "wanted", "draw")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    cutoff_docs = _find_budget_cutoff_rows(candidate_docs, "block", "draw")
    return cutoff_docs.select(
        "block.source", struct("block.turn", "draw").alias("last")
    )


def _find_budget_cutoff_rows(df: DataFrame, group: str, order: str) -> DataFrame:
    """Return the first row per group whose cumulative token count reaches the ``wanted`` budget.

    In the result, ``wanted`` is the budget remaining before that row.
    """
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy(group).orderBy(order)
    ) - col("n_tokens")
    with_remaining_budget = df.withColumn("wanted", col("wanted") - preceding_tokens)
    return with_remaining_budget.where(col("wanted").between(1, col("n_tokens")))


def _block_id() -> Column:
    return pmod("draw", "n_blocks")


def _block_shuffle_key(epoch: Column, seed: int) -> Column:
    """Return the sort key of a document's block in the given epoch's permutation."""
    return xxhash64(lit(seed), "source", epoch, _block_id())


def _bisect(predicate: Callable[[float], bool]) -> tuple[float, float]:
    """Bisect [0, 1] for lower and upper bounds on the point where ``predicate`` becomes true."""
    low, high = 0.0, 1.0
    if predicate(low) or not predicate(high):
        return (low, low) if predicate(low) else (high, high)
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return low, high
