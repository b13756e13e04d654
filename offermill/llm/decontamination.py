"""Detect benchmark contamination in documents using SimHash fingerprints of sliding windows.

For each benchmark item size, a window slides over every text one word at a time. A window and an
item of the same size are a candidate pair when their 64-bit fingerprints are within a Hamming
radius, and a match when the weighted Jaccard similarity of their shingles meets the threshold.

Shingles absent from the benchmark get the maximum weight. A window with more such shingles than
the threshold allows cannot match any item, so it is pruned before fingerprinting with no loss of
recall. This leaves only the few text tiles that overlap benchmark content. Tiles are shared among
items of similar size, so long items add no cost for short ones. All steps are DataFrame
expressions.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log1p,
    lower,
    map_from_entries,
    min_by,
    posexplode,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from offermill.functions.arrays import index_range, let, scan, total
from offermill.functions.numbers import integer_divide
from offermill.llm.documents import document_key, exclude_documents
from offermill.llm.simhash import BITS, Ballot
from offermill.operators.joins import join_lookup
from offermill.session import get_shuffle_partitions
from offermill.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)

# A weighted shingle is packed into one long: its hash, with (weight - 1) in the lowest bits.
_WEIGHT_BITS = 4
MAX_WEIGHT = 1 << _WEIGHT_BITS

_MIN_TILE_SIZE = 64

# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff"
    r"\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
)
# The most common characters come first so they skip the slower Unicode class checks.
_WORD_PATTERN = (
    rf"[a-z0-9[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{N}}]"
)


class _Tiling(NamedTuple):
    """Tile layout for items of the given ``sizes``, measured in shingles of ``width`` words."""

    width: int
    sizes: list[int]

    @property
    def stride(self) -> int:
        return max(self.sizes[-1], _MIN_TILE_SIZE) if self.sizes[-1] > 1 else 1

    @property
    def span(self) -> int:
        return self.stride + self.sizes[-1] - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 15,
    n_blocks: int = 4,
    min_item_words: int = 1,
) -> DataFrame:
    """Return the best window for each document and ``(item_id, text)`` benchmark item it contains.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``similarity``,
    ``hamming_distance``, and the window's ``first_word`` (zero-based) and ``n_words``. Ties are
    broken by the earliest window.

    Text is lowercased and tokenized into runs of letters and digits, or into single characters for
    scripts written without spaces. A shingle's weight decreases from ``MAX_WEIGHT`` to 1 as more
    items contain it, so template boilerplate contributes little. The default radius always accepts
    a verbatim copy, and about 97% of windows with a similarity just above 0.8.

    An item with fewer than ``shingle_words`` words is a single shingle, so it matches wherever it
    appears verbatim. If such items cause false positives, exclude them with ``min_item_words``.

    On either side, texts that are null or contain no words never match, and an empty table produces
    no rows. Texts and items are never truncated. Duplicate rows count once, null ids are treated
    like any other id, texts that share an id are distinguished by ``text_hash``, and other columns
    are ignored.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    if shingle_words < 1 or min_item_words < 1:
        raise ValueError("shingle_words and min_item_words must be positive")
    shingle_weights, items = _build_benchmark_index(
        benchmark, shingle_words, min_item_words
    )
    # Items totalling n words have at most sqrt(2n) distinct lengths.
    tilings = _build_tilings(items.totals["lengths"] or [shingle_words], shingle_words)
    tiles = materialize(
        _find_candidate_tiles(docs, shingle_weights, tilings, min_similarity)
    )

    windows = tiles.select("tile", inline(_build_windows(tilings, min_similarity)))
    item_fingerprints = items.df.select("size", "fingerprint", "item")
    candidates = hamming_radius_join(windows, item_fingerprints, radius, n_blocks).join(
        tiles.drop("is_known"), "tile"
    )
    item_shingles = _multiset_to_set(col("shingles")).alias("wanted")
    item_lookup = items.df.select("item", "item_id", "n_words", item_shingles)
    window_shingles = _multiset_to_set(
        F.slice("shingles", col("start") + 1, col("size"))
    )
    scored = join_lookup(
        candidates, item_lookup, "item", items.n_bytes, "inner"
    ).select(
        "tile.doc.*",
        "item_id",
        _weighted_jaccard(window_shingles, col("wanted")).alias("similarity"),
        "hamming_distance",
        (col("tile.first") + col("start")).alias("first_word"),
        "n_words",
    )
    match_details = struct("similarity", "hamming_distance", "first_word", "n_words")
    best_match = min_by(
        match_details, struct(-col("similarity"), "first_word", "n_words")
    )
    return (
        scored.groupBy("doc_id", "text_hash", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "text_hash", "item_id", "best.*")
        .where(col("similarity") >= min_similarity)
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, leaving other rows unchanged."""
    matches = find_contamination(docs, benchmark, **options)
    return exclude_documents(
        docs, document_key(), matches.select(struct("doc_id", "text_hash"))
    )


def hamming_radius_join(
    probes: DataFrame, indexed: DataFrame, radius: int, n_blocks: int
) -> DataFrame:
    """Join rows with equal ``size`` whose ``fingerprint`` values are within a Hamming radius.

    Fingerprints are split into blocks. Any two within the radius differ by at most
    ``radius // n_blocks`` bits in at least one block, so indexing all such variants of each block
    lets an equi-join find every pair. Each pair is returned exactly once, with the remaining
    columns of both sides and ``hamming_distance``.
    """
    if not 2 <= n_blocks <= BITS:
        raise ValueError(f"n_blocks must be from 2 to {BITS}")
    block_radius = radius // n_blocks
    blocks = list(pairwise(BITS * i // n_blocks for i in range(n_blocks + 1)))

    def split_blocks(fingerprint: Column) -> Column:
        shifted = (
            (shiftrightunsigned(fingerprint, low), high - low) for low, high in blocks
        )
        return array(*[bits.bitwiseAND((1 << width) - 1) for bits, width in shifted])

    def build_flip_masks(width: int) -> Column:
        bit_combinations = (
            bits
            for n in range(block_radius + 1)
            for bits in combinations(range(width), n)
        )
        return expr(
            f"array({', '.join(f'{sum(1 << b for b in bits)}L' for bits in bit_combinations)})"
        )

    def explode_blocks(df: DataFrame) -> DataFrame:
        return df.select(
            "*", posexplode(split_blocks(col("fingerprint"))).alias("block", "bits")
        )

    flip_masks = array(*[build_flip_masks(high - low) for low, high in blocks])[
        col("block")
    ]
    # Pack the block index and its bits above the size, which needs at most 24 bits.
    join_key = shiftleft(col("bits") * n_blocks + col("block"), 24) + col("size")
    index = materialize_with_stats(
        explode_blocks(indexed)
        .withColumn("flip", explode(flip_masks))
        .withColumn("bits", col("bits").bitwiseXOR(col("flip")))
        .withColumns({"slot": join_key, "other": col("fingerprint")})
        .drop("size", "fingerprint", "block", "bits", "flip")
    )
    keyed_probes = explode_blocks(probes).withColumn("slot", join_key)
    diff_bits = col("fingerprint").bitwiseXOR(col("other"))
    matching_blocks = [
        when(bit_count(split_blocks(diff_bits)[i]) <= block_radius, i)
        for i in range(n_blocks)
    ]
    return (
        join_lookup(keyed_probes, index.df, "slot", index.n_bytes, "inner")
        .withColumn("hamming_distance", bit_count(diff_bits))
        .where(
            (col("hamming_distance") <= radius)
            & (col("block") == coalesce(*matching_blocks))
        )
        .drop("block", "bits", "slot", "fingerprint", "other")
    )


def _build_benchmark_index(
    benchmark: DataFrame, width: int, min_words: int
) -> tuple[MaterializedTable, MaterializedTable]:
    """Build a ``(shingle, weight)`` table and a table of item shingles and fingerprints."""
    texts = benchmark.select(
        xxhash64("item_id", "text").alias("item"), "item_id", "text"
    )
    shingles = (
        texts.distinct()
        .withColumn("text", _words(col("text")))
        .withColumn("n_words", F.size("text"))
        .where(col("n_words") >= min_words)
        .withColumn(
            "at", explode(index_range(greatest(col("n_words") - width + 1, lit(1))))
        )
        .withColumn("shingle", _hash_shingle(col("text"), col("at"), width))
    )
    item_shingles = materialize_with_stats(
        shingles.drop("text"), n_items=count_if(col("at") == 0)
    )
    n_items = lit(max(item_shingles.totals["n_items"], 1))
    idf = log1p(n_items / count_distinct("item")) / log1p(n_items)
    shingle_weights = materialize_with_stats(
        item_shingles.df.groupBy("shingle").agg(ceil(MAX_WEIGHT * idf).alias("weight"))
    )
    ballot = Ballot()
    votes = aggregate("shingles", ballot.empty(), partial(_add_simhash_vote, ballot))
    fingerprint = let(
        votes, lambda counters: ballot.fingerprint(counters, ballot.empty())
    )
    items = (
        join_lookup(
            item_shingles.df,
            shingle_weights.df,
            "shingle",
            shingle_weights.n_bytes,
            "inner",
        )
        .groupBy("item", "item_id", "n_words")
        .agg(
            collect_list(_pack_weight(col("shingle"), col("weight"))).alias("shingles")
        )
        .withColumns({"size": F.size("shingles"), "fingerprint": fingerprint})
    )
    return shingle_weights, materialize_with_stats(
        items, lengths=collect_set("n_words")
    )


def _build_tilings(lengths: Sequence[int], width: int) -> list[_Tiling]:
    """Build one tiling per item length below ``width``, and one per 4x size bucket for the rest."""
    sizes = sorted(n - width + 1 for n in lengths if n >= width)
    size_buckets = groupby(
        sizes, lambda size: (((size - 1) // _MIN_TILE_SIZE).bit_length() + 1) // 2
    )
    short_tilings = [_Tiling(n, [1]) for n in sorted(lengths) if n < width]
    return short_tilings + [_Tiling(width, list(bucket)) for _, bucket in size_buckets]


def _get_tiling_attribute(
    tilings: Sequence[_Tiling], number: Column, name: str
) -> Column:
    """Return attribute ``name`` of the tiling at index ``number``."""
    return array(*[lit(getattr(tiling, name)) for tiling in tilings])[number]


def _find_candidate_tiles(
    docs: DataFrame,
    shingle_weights: MaterializedTable,
    tilings: Sequence[_Tiling],
    min_similarity: float,
) -> DataFrame:
    """Return the overlapping text tiles with enough benchmark shingles for a window to match."""
    texts = docs.select(document_key().alias("doc"), "text")
    widths = sorted({tiling.width for tiling in tilings})
    hits = join_lookup(
        _explode_shingles(texts, widths),
        shingle_weights.df,
        "shingle",
        shingle_weights.n_bytes,
        "inner",
    )
    tiling_attr = partial(_get_tiling_attribute, tilings, col("tiling"))
    tile_start = (
        integer_divide(col("at"), tiling_attr("stride")) * tiling_attr("stride")
    ).cast("int")
    offset = col("at") - col("first")
    candidates = materialize_with_stats(
        hits.withColumn("tiling", explode(index_range(lit(len(tilings)))))
        .where(col("width") == tiling_attr("width"))
        .withColumn(
            "first", explode(array(tile_start, tile_start - tiling_attr("stride")))
        )
        .where((col("first") >= 0) & (offset < tiling_attr("span")))
        .groupBy("doc", "tiling", "first")
        .agg(map_from_entries(collect_set(struct(offset, "weight"))).alias("weights"))
        .where(F.size("weights") / tiling_attr("sizes")[0] >= min_similarity)
        .groupBy("doc")
        .agg(collect_list(struct("tiling", "first", "weights")).alias("tiles"))
    )

    def extract_tiles(words: Column) -> Column:
        def extract_tile(tile: Column) -> Column:
            width, span = (
                _get_tiling_attribute(tilings, tile["tiling"], name)
                for name in ("width", "span")
            )

            def build_shingle(i: Column) -> Column:
                position = tile["first"] + i
                shingle_hash = coalesce(
                    *[
                        when(width == n, _hash_shingle(words, position, n))
                        for n in widths
                    ]
                )
                # A window may extend past the end of the text; pad with hashes that never match.
                shingle_hash = when(
                    position + width <= F.size(words), shingle_hash
                ).otherwise(xxhash64(position))
                return _pack_weight(
                    shingle_hash, coalesce(tile["weights"][i], lit(MAX_WEIGHT))
                )

            offsets = index_range(span)
            key_fields = [tile[name].alias(name) for name in ("tiling", "first")]
            return struct(
                struct("doc", *key_fields).alias("tile"),
                transform(offsets, build_shingle).alias("shingles"),
                transform(offsets, lambda i: tile["weights"][i].isNotNull()).alias(
                    "is_known"
                ),
            )

        return transform("tiles", extract_tile)

    candidate_texts = join_lookup(
        texts, candidates.df, "doc", candidates.n_bytes, "inner"
    )
    tiles = candidate_texts.select(inline(let(_words(col("text")), extract_tiles)))
    # Tiles are small but expensive to fingerprint, so the partitions must not be coalesced.
    return tiles.repartition(
        get_shuffle_partitions(docs.sparkSession), "tile"
    ).dropDuplicates(["tile"])


def _build_windows(tilings: Sequence[_Tiling], min_similarity: float) -> Column:
    """Return a tile's ``(start, size, fingerprint)`` windows, using the narrowest safe counters."""
    tiling_attr = partial(_get_tiling_attribute, tilings, col("tile.tiling"))
    spans = sorted(tiling.span for tiling in tilings)
    max_span_by_ballot = {
        Ballot.holding(MAX_WEIGHT * (span + 1)): span for span in spans
    }
    windows_for = partial(
        _fingerprint_windows,
        tiling_attr("sizes"),
        tiling_attr("stride"),
        min_similarity,
    )
    return coalesce(
        *[
            when(tiling_attr("span") <= n, windows_for(b))
            for b, n in max_span_by_ballot.items()
        ]
    )


def _fingerprint_windows(
    sizes: Column, stride: Column, min_similarity: float, ballot: Ballot
) -> Column:
    """Fingerprint the windows that start within one stride, using prefix sums of SimHash votes."""
    prefix_sums = struct(
        scan(
            col("is_known"), lit(0), lambda acc, is_known: acc + is_known.cast("int")
        ).alias("known"),
        scan(col("shingles"), ballot.empty(), partial(_add_simhash_vote, ballot)).alias(
            "votes"
        ),
    )

    def build_all_windows(prefix: Column) -> Column:
        def build_windows_of_size(size: Column) -> Column:
            def is_candidate(start: Column) -> Column:
                n_known = prefix["known"][start + size] - prefix["known"][start]
                return n_known / size >= min_similarity

            def build_window(start: Column) -> Column:
                fingerprint = ballot.fingerprint(
                    prefix["votes"][start + size], prefix["votes"][start]
                )
                return struct(
                    start.alias("start"),
                    size.alias("size"),
                    fingerprint.alias("fingerprint"),
                )

            return transform(F.filter(index_range(stride), is_candidate), build_window)

        return flatten(transform(sizes, build_windows_of_size))

    return let(prefix_sums, build_all_windows)


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _hash_shingle(words: Column, position: Column, width: int) -> Column:
    """Hash ``width`` words from ``position``. If fewer remain, hash them as a narrower shingle."""
    return xxhash64(*[get(words, position + i) for i in range(width)])


def _explode_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``text`` into one ``shingle`` row per ``width`` and word position (``at``)."""
    words = col("text")
    position = col("at")
    width = col("width")
    shingle_hash = coalesce(
        *[when(width == n, _hash_shingle(words, position, n)) for n in widths]
    )
    return (
        texts.withColumn("text", _words(words))
        .withColumn("width", explode(lit(widths)))
        .withColumn("at", explode(index_range(F.size(words) - width + 1)))
        .withColumn("shingle", shingle_hash)
        .drop("text")
    )


def _pack_weight(shingle: Column, weight: Column) -> Column:
    return shingle.bitwiseAND(-MAX_WEIGHT).bitwiseOR(weight - 1)


def _unpack_weight(weighted_shingle: Column) -> Column:
    return weighted_shingle.bitwiseAND(MAX_WEIGHT - 1) + 1


def _add_simhash_vote(
    ballot: Ballot, counters: Column, weighted_shingle: Column
) -> Column:
    return ballot.vote(
        counters, xxhash64(weighted_shingle), _unpack_weight(weighted_shingle)
    )


def _multiset_to_set(shingles: Column) -> Column:
    """Convert a multiset to a set by tagging each duplicate shingle with its occurrence index."""

    def tag_duplicates(sorted_shingles: Column) -> Column:
        def tag_shingle(shingle: Column, i: Column) -> Column:
            occurrence_bits = shiftleft(
                i + 1 - array_position(sorted_shingles, shingle), _WEIGHT_BITS
            )
            is_duplicate = get(sorted_shingles, i - 1) == shingle
            return when(is_duplicate, shingle.bitwiseXOR(occurrence_bits)).otherwise(
                shingle
            )

        return transform(sorted_shingles, tag_shingle)

    return let(sort_array(shingles), tag_duplicates)


def _weighted_jaccard(window: Column, item: Column) -> Column:
    def compute_similarity(window_shingles: Column) -> Column:
        intersection_weight = total(
            array_intersect(window_shingles, item), _unpack_weight
        )
        return intersection_weight / total(
            array_union(window_shingles, item), _unpack_weight
        )

    return let(window, compute_similarity)
