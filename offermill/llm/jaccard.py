"""An exact Jaccard self-join on word shingles, as its links or as the groups that they form.

1. Documents with too many shingles of their own cannot link, and equal sets are searched once.
2. The other sets are cut into blocks of bounded size, with similar ones mostly side by side. Each
   block has inverted lists, on which DivideSkip finds the sets that overlap a query enough.
3. Every set searches its own block, and the block that has most of one of its rarest shingles. That
   joins up even a huge group of near copies with work in proportion to its size. A task that keeps
   searching in vain, as among variants of a template, hands the rest of its queries to step 4.
4. Any link that is still missing joins two groups through a shingle in the prefix of both sets. So
   for each such shingle, the sets outside its largest group search the blocks that hold it. A block
   that proved costly has its queries spread over more tasks, in proportion to that cost.

For groups, a pair that is already connected is never compared, so their links are never all listed.
For links, step 3 is left out and each set is a group of its own in step 4.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offermill.functions.numbers import integer_divide
from offermill.llm.batches import (
    SMALL_BATCH_CONF,
    search_sorted,
    lengths_to_offsets,
    release_memory,
    split_batches,
    to_list_array,
)
from offermill.llm.divide_skip import InvertedIndex
from offermill.llm.documents import deduplicate_by_id, exclude_documents
from offermill.llm.shingles import count_exclusive_shingles, shingle_sets
from offermill.operators.graph import connected_components, replace_with_root
from offermill.operators.joins import join_lookup
from offermill.operators.ordering import with_running_totals
from offermill.session import session_options
from offermill.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)

# A set takes at least this much of a block, which bounds the number of sets in one.
_MIN_SET_COST = 64

# One task answers queries of this many times a block's size; a busier block is copied.
_QUERY_BLOCKS_PER_TASK = 4

# The steps that a task may search in vain, per shingle of a full block.
_STEPS_PER_SHINGLE = 50

# This many of the sets that dispute a shingle meet its blocks under one salt.
_EXTERNAL_QUERIES_PER_SALT = 1000

_MAX_BLOCKS = 2**40

# A search gives merges of groups ``a`` and ``b``, and the visits that it has left undone.
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["a", "b", "doc_id", "size", "block", "weight"], pa.int64())
)


@dataclass(frozen=True)
class _JoinConfig:
    width: int
    threshold: Fraction
    block_shingles: int


@dataclass(frozen=True)
class SimilarityJoin:
    """All links of a corpus, with documents of equal shingle sets folded into one class.

    ``members`` is ``(doc_id, n_shingles, class_id)``, where a class is named by its smallest id.
    ``pairs`` is ``(class_a, class_b, n_shared, similarity)``, once each and the smaller id first.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """The members with ``n_links``, the number of other documents that each links with."""
        sizes = materialize_with_stats(
            self.members.groupBy("class_id").count().where(col("count") > 1)
        )
        both_ways = array(array("class_a", "class_b"), array("class_b", "class_a"))
        ends = self.pairs.select(explode(both_ways).alias("ends")).select(
            col("ends")[0].alias("own"), col("ends")[1].alias("class_id")
        )
        outside = join_lookup(ends, sizes.df, "class_id", sizes.n_bytes).select(
            col("own").alias("class_id"), coalesce("count", lit(1)).alias("n")
        )
        inside = sizes.df.select("class_id", (col("count") - 1).alias("n"))
        links = materialize_with_stats(
            outside.union(inside).groupBy("class_id").agg(F.sum("n").alias("n_links"))
        )
        return join_lookup(self.members, links.df, "class_id", links.n_bytes).fillna(
            0, "n_links"
        )


def similarity_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    block_shingles: int = 100_000,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: each document's set size and group of near copies.

    Two documents link when the Jaccard similarity of their :func:`shingle_sets` reaches
    ``min_similarity``, compared in integers. ``component_id`` is the smallest id that links lead
    to, the document's own included. ``block_shingles`` sizes a task and never changes the result.

    A text that is null or has no words links with nothing. Rows that share an id are one document,
    with the greatest of their texts. A row without an id gets its size and no component. A very
    long text is shingled whole, an empty table gives no rows, and other columns are ignored.
    """
    settings = _build_config(shingle_words, min_similarity, block_shingles)
    members, distinct_sets = _group_identical_sets(docs, settings)
    grouped = _apply_merges(members, _merge_components(distinct_sets, settings))
    return grouped.select(
        "doc_id", col("size").alias("n_shingles"), col("group").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the document with the smallest id of each of the :func:`similarity_groups`."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    later = similarity_groups(docs, **options).where(
        col("doc_id") != col("component_id")
    )
    return exclude_documents(docs, col("doc_id"), later.select("doc_id"))


def similarity_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    block_shingles: int = 100_000,
) -> SimilarityJoin:
    """Every link behind :func:`similarity_groups`, with the same options and odd rows.

    Copies cost nothing, but the work grows with the links between different texts. Where only the
    groups matter, :func:`similarity_groups` is far cheaper.
    """
    settings = _build_config(shingle_words, min_similarity, block_shingles)
    members, sets = _group_identical_sets(docs, settings)
    visits = materialize_with_stats(
        _find_candidate_blocks(
            _build_cross_block_prefixes(sets, settings), settings
        ).distinct()
    )

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_links(pa.Table.from_batches(batches), settings.threshold)

    found = _build_search_tasks(sets, visits, settings, at_home=True).applyInArrow(
        search_block, "class_a long, class_b long, n_shared long, similarity double"
    )
    classes = members.toDF("doc_id", "n_shingles", "class_id")
    return SimilarityJoin(classes, materialize(found.distinct()))


def _build_config(
    shingle_words: int, min_similarity: float, block_shingles: int
) -> _JoinConfig:
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    if shingle_words < 1 or block_shingles < 1:
        raise ValueError("shingle_words and block_shingles must be positive")
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    return _JoinConfig(shingle_words, threshold, block_shingles)


def _group_identical_sets(
    docs: DataFrame, settings: _JoinConfig
) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, size, group)`` by equal sets, and one set in its block per group that may link."""
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    with session_options(docs.sparkSession, SMALL_BATCH_CONF):
        sets = materialize(
            _add_shingle_features(deduplicate_by_id(texts, "doc_id", "text"), settings)
        )

    blocks = materialize_with_stats(_assign_blocks(sets, settings))
    homes = blocks.df.select("doc_id", "block")
    searched = join_lookup(
        sets.drop("digest", "anchor"), homes, "doc_id", blocks.n_bytes, "inner"
    )

    firsts = blocks.df.select("digest", col("doc_id").alias("group"))
    members = join_lookup(
        sets.select("doc_id", "size", "digest"), firsts, "digest", blocks.n_bytes
    )
    group = coalesce("group", "doc_id").alias("group")
    return members.select("doc_id", "size", group), searched.withColumn(
        "group", col("doc_id")
    )


def _add_shingle_features(texts: DataFrame, settings: _JoinConfig) -> DataFrame:
    """Every document's ``size``; and its ``shingles``, ``digest`` and ``anchor`` if it may link."""
    private = materialize_with_stats(
        count_exclusive_shingles(texts.where(col("doc_id").isNotNull()), settings.width)
    )
    part, whole = settings.threshold.as_integer_ratio()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], settings.width)
            sizes = np.array([len(own) for own in sets])
            shareable = sizes - batch["n_private"].fill_null(0).to_numpy()
            has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            may_link = has_id & (whole * shareable >= part * sizes)
            sets = [own if keep else own[:0] for own, keep in zip(sets, may_link)]
            digests = [
                xxhash.xxh3_128_digest(own) if len(own) else None for own in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "anchor": pa.array(
                        [own[0] if len(own) else None for own in sets], pa.int64()
                    ),
                    "shingles": to_list_array(
                        np.concatenate(sets), lengths_to_offsets(sizes * may_link)
                    ),
                }
            )

    columns = "doc_id long, size long, digest binary, anchor long, shingles array<long>"
    return join_lookup(texts, private.df, "doc_id", private.n_bytes).mapInArrow(
        describe, columns
    )


def _assign_blocks(sets: DataFrame, settings: _JoinConfig) -> DataFrame:
    """``(digest, doc_id, block)``. Blocks follow the smallest hash, which near copies share."""
    distinct = (
        sets.where(col("digest").isNotNull())
        .groupBy("digest", "anchor", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    filled = with_running_totals(distinct, ["anchor", "doc_id"], filled=_set_cost())
    block = integer_divide(col("filled") - _set_cost(), settings.block_shingles)
    return filled.select("digest", "doc_id", block.alias("block"))


def _merge_components(
    sets: DataFrame, settings: _JoinConfig
) -> list[MaterializedTable]:
    """Tables that, applied in turn, lead each ``group`` to the smallest id of its component."""
    prefixes = _build_cross_block_prefixes(sets, settings)
    elsewhere = prefixes.where(col("fullest_block") != col("block"))
    nearby = elsewhere.groupBy("doc_id", "size").agg(
        F.min("fullest_block").alias("block")
    )
    merges, undone = _search(
        sets, nearby.withColumn("weight", lit(1)), settings, at_home=True
    )
    remaining = _find_candidate_blocks(
        materialize(_apply_merges(prefixes, merges)), settings
    )
    later, _ = _search(
        _apply_merges(sets, merges), remaining.union(undone), settings, at_home=False
    )
    return merges + later


def _build_cross_block_prefixes(sets: DataFrame, settings: _JoinConfig) -> DataFrame:
    """The shingles at which a set's overlap with a set of another block can begin.

    Only shingles of several blocks count, from the rarest on. ``rest`` is the number of them from
    this one to the last, and so the most that an overlap beginning here can hold.
    """
    postings = sets.repartition("block").select(
        "block", explode("shingles").alias("shingle")
    )
    held = materialize_with_stats(postings.groupBy("block", "shingle").count())
    # The count and the block are packed into one number, which keeps the aggregation hashed.
    fullest = pmod(F.min(col("block") - col("count") * _MAX_BLOCKS), lit(_MAX_BLOCKS))
    crossing = materialize_with_stats(
        held.df.groupBy("shingle")
        .agg(
            F.sum("count").alias("n"),
            when(count("*") > 1, fullest).alias("fullest_block"),
        )
        .dropna()
    )
    by_block = join_lookup(
        held.df.drop("count"), crossing.df, "shingle", crossing.n_bytes, "inner"
    )

    def cut_prefixes(members: pa.Table, shingles: pa.Table) -> pa.Table:
        prefixes = _build_block_prefixes(members, shingles, settings.threshold)
        release_memory()
        return prefixes

    columns = "doc_id long, size long, block long, shingle long, fullest_block long, rest long"
    paired = sets.groupBy("block").cogroup(by_block.groupBy("block"))
    prefixes = materialize(paired.applyInArrow(cut_prefixes, columns))
    held.release()
    return prefixes.withColumn("group", col("doc_id"))


def _build_block_prefixes(
    members: pa.Table, crossing: pa.Table, threshold: Fraction
) -> pa.Table:
    commonest_first = crossing.sort_by([("n", "descending"), ("shingle", "ascending")])
    sizes = members["size"].to_numpy()
    postings = pc.list_flatten(members["shingles"])
    places = pc.index_in(postings, commonest_first["shingle"]).fill_null(-1).to_numpy()
    owners = np.repeat(np.arange(len(sizes)), sizes)[places >= 0]
    places = places[places >= 0]
    places = places[np.lexsort((places, owners))]
    rest = np.arange(len(owners)) - np.searchsorted(owners, owners) + 1
    in_prefix = threshold.denominator * rest >= threshold.numerator * sizes[owners]
    columns = {
        name: members[name].take(owners[in_prefix])
        for name in ("doc_id", "size", "block")
    }
    for name in ("shingle", "fullest_block"):
        columns[name] = commonest_first[name].take(places[in_prefix])
    return pa.table(columns | {"rest": rest[in_prefix]})


def _find_candidate_blocks(prefixes: DataFrame, settings: _JoinConfig) -> DataFrame:
    """``(doc_id, size, block, weight)`` for each other block where a set may find a new group."""
    part, whole = settings.threshold.as_integer_ratio()
    can_reach = (part + whole) * col("rest") >= part * (col("size") + col("smallest"))
    disputed = materialize_with_stats(
        prefixes.groupBy("shingle", "group")
        .agg(count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            count("*").alias("n_groups"),
            F.max(struct("n", "group"))["group"].alias("largest"),
            F.min("size").alias("smallest"),
            integer_divide(F.sum("n") - F.max("n"), _EXTERNAL_QUERIES_PER_SALT).alias(
                "last_salt"
            ),
        )
        .where(col("n_groups") > 1)
    )
    rows = join_lookup(prefixes, disputed.df, "shingle", disputed.n_bytes, "inner")
    outsiders = rows.where((col("group") != col("largest")) & can_reach).drop(
        "smallest"
    )
    hosts = rows.groupBy("shingle", "last_salt", col("block").alias("host")).agg(
        F.min("size").alias("smallest"),
        when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
    )
    is_new = (col("host") != col("block")) & ~col("group").eqNullSafe(col("only_group"))
    outsiders = outsiders.withColumn(
        "salt", pmod(xxhash64("doc_id"), col("last_salt") + 1)
    )
    hosts = hosts.withColumn("salt", explode(sequence(lit(0), "last_salt")))
    visits = outsiders.join(hosts, ["shingle", "salt"]).where(is_new & can_reach)
    return visits.select(
        "doc_id", "size", col("host").alias("block"), lit(1).alias("weight")
    )


def _search(
    sets: DataFrame, visits: DataFrame, settings: _JoinConfig, *, at_home: bool
) -> tuple[list[MaterializedTable], DataFrame]:
    """Let sets query the blocks that they visit; gives the merges, and the visits left undone.

    ``at_home`` they also query their own, and only then may a task leave some queries undone.
    """
    visits = materialize_with_stats(
        visits.groupBy("doc_id", "size", "block").agg(F.max("weight").alias("weight"))
    )
    if not visits.n_rows and not at_home:
        return [], visits.df
    patience = _STEPS_PER_SHINGLE * settings.block_shingles if at_home else np.inf

    def search_block(rows: pa.Table) -> pa.Table:
        outcomes = _run_search_task(rows, settings.threshold, patience)
        release_memory()
        return outcomes

    tasks = _build_search_tasks(sets, visits, settings, at_home=at_home)
    outcomes = tasks.applyInArrow(
        search_block, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
    )
    outcomes = materialize(outcomes) if at_home else outcomes
    merged = outcomes.select("a", "b").dropna()
    undone = outcomes.drop("a", "b").dropna()
    return [connected_components(merged)], undone


def _build_search_tasks(
    sets: DataFrame, visits: MaterializedTable, settings: _JoinConfig, *, at_home: bool
) -> GroupedData:
    """Each block's indexed sets with a bounded share of its queries."""
    work = F.sum(_set_cost()) * F.max("weight")
    per_task = _QUERY_BLOCKS_PER_TASK * settings.block_shingles
    last_shift = least(integer_divide(work, per_task), count("*") - 1)
    shifts = materialize_with_stats(
        visits.df.groupBy("block").agg(last_shift.alias("last_shift"))
    )

    indexed = (
        join_lookup(
            sets, shifts.df, "block", shifts.n_bytes, "left" if at_home else "inner"
        )
        .withColumn("shift", explode(sequence(lit(0), zeroifnull("last_shift"))))
        .withColumns(
            {"is_indexed": lit(True), "is_query": (col("shift") == 0) & at_home}
        )
    )
    routes = visits.df.select("doc_id", "block")
    visitors = join_lookup(
        sets.drop("block"), routes, "doc_id", visits.n_bytes, "inner"
    )
    queries = (
        join_lookup(visitors, shifts.df, "block", shifts.n_bytes, "inner")
        .withColumn("shift", pmod(xxhash64("doc_id"), col("last_shift") + 1))
        .withColumns({"is_indexed": lit(False), "is_query": lit(True)})
    )
    return indexed.unionByName(queries).groupBy("block", "shift")


class _SearchTask:
    """The rows of one search task, with inverted lists over those that are its ``members``."""

    def __init__(self, rows: pa.Table):
        names = "doc_id", "size", "is_indexed", "is_query"
        self.ids, self.sizes, is_indexed, is_query = (
            rows[name].to_numpy() for name in names
        )
        postings = pc.list_flatten(rows["shingles"]).to_numpy()
        self.sets = np.split(postings, np.cumsum(self.sizes)[:-1])
        self.members = np.flatnonzero(is_indexed)
        # Members ask first, so that a visitor finds them in few groups.
        self.queries = (order := np.lexsort((self.ids, ~is_indexed)))[is_query[order]]
        self.index = InvertedIndex([self.sets[row] for row in self.members])

    def query(
        self, row: int, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A row's lists, the overlap that it needs with each member, and the members to look for.

        Two members meet only when the one with the smaller id asks.
        """
        part, whole = threshold.as_integer_ratio()
        own_id = self.ids[row]
        member_ids = self.ids[self.members]
        is_member = own_id in member_ids
        required = -(-part * (self.sizes[row] + self.index.sizes) // (part + whole))
        wanted = (member_ids > own_id) | (not is_member)
        return self.index.lists_of(self.sets[row], is_member), required, wanted


def _find_links(rows: pa.Table, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Each query's links."""
    task = _SearchTask(rows)
    for row in task.queries:
        own_id = task.ids[row]
        found = task.members[list(task.index.search(*task.query(row, threshold)))]
        if len(found):
            shared = np.array(
                [search_sorted(task.sets[row], task.sets[n])[0].sum() for n in found]
            )
            yield pa.record_batch(
                {
                    "class_a": np.minimum(own_id, task.ids[found]),
                    "class_b": np.maximum(own_id, task.ids[found]),
                    "n_shared": shared,
                    "similarity": shared
                    / (task.sizes[row] + task.sizes[found] - shared),
                }
            )


def _run_search_task(rows: pa.Table, threshold: Fraction, patience: float) -> pa.Table:
    """Answer queries until those that merged nothing have taken more than ``patience`` steps.

    The others come back with a ``weight``: how many tasks a full load of such queries would need.
    """
    task = _SearchTask(rows)
    before = rows["group"].to_numpy()
    groups = before.copy()
    waiting = task.queries
    n_wasted = 0
    load = 0
    while len(waiting) and n_wasted <= patience:
        row = waiting[0]
        waiting = waiting[1:]
        n_steps = task.index.n_steps
        if not _merge_matching_groups(task, groups, row, threshold):
            n_wasted += task.index.n_steps - n_steps
        load += max(task.sizes[row], _MIN_SET_COST)

    merged = pa.table({"a": before[before != groups], "b": groups[before != groups]})
    weight = 1 + _QUERY_BLOCKS_PER_TASK * n_wasted // max(_STEPS_PER_SHINGLE * load, 1)
    undone = rows.select(["doc_id", "size", "block"]).take(waiting)
    undone = undone.append_column("weight", [np.full(len(waiting), weight)])
    return pa.concat_tables([merged, undone], promote_options="default").cast(
        _SEARCH_RESULT_SCHEMA
    )


def _merge_matching_groups(
    task: _SearchTask, groups: np.ndarray, row: int, threshold: Fraction
) -> bool:
    """Merge a query's group with every other that it links to, and say whether there was any."""
    (lists, required, wanted), members, has_merged = (
        task.query(row, threshold),
        task.members,
        False,
    )
    wanted &= groups[members] != groups[row]
    while n_wanted := np.count_nonzero(wanted):
        for found in task.index.search(lists, required, wanted):
            lower, higher = sorted(groups[[row, members[found]]])
            groups[groups == higher], has_merged = lower, True
            wanted[:found] = False
            wanted &= groups[members] != lower
            # A search goes on after a hit, and starts anew only once its lists would be halved.
            if 2 * np.count_nonzero(wanted) <= n_wanted:
                break
        else:
            break
    return has_merged


def _apply_merges(rows: DataFrame, merges: list[MaterializedTable]) -> DataFrame:
    for roots in merges:
        rows = replace_with_root(rows, "group", roots)
    return rows


def _set_cost() -> Column:
    return greatest("size", lit(_MIN_SET_COST))
