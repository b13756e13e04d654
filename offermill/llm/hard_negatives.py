"""Hard negative mining for contrastive training.

A hard negative is a row from another class that scores just below a positive. Rows that score
nearly as high as the positive are often mislabelled, and rows far below it give no training signal,
so negatives are selected from a score window below each positive. Both the positive and negative
searches are exact. They scan bounded shards column by column, one block of anchors at a time.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, struct

from offermill.llm.vectors import (
    as_matrix,
    top_k_per_group,
    assign_shards,
    search_shards,
    materialize_valid_vectors,
)
from offermill.llm.vertical_scan import UNBOUNDED_SCORE_WINDOW, ColumnScan
from offermill.sources.scratch import MaterializedTable, materialize_with_stats

_POSITIVE_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "vec_id", "score"], pa.int64())
)
_NEGATIVE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["anchor_id", "positive_id", "positive_score", "vec_id", "score"], pa.int64()
    )
)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    *,
    min_percent: int = 50,
    max_percent: int = 95,
    shard_components: int = 2**21,
    block_components: int = 2**19,
) -> DataFrame:
    """Mine ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` triplets.

    Both inputs need a ``vec_id``, an integer ``vector`` and a ``label``. Rows are ranked by
    descending inner product with the anchor, with ties broken by the smaller id. An anchor's
    positives are the top ``n_positives`` other rows with the same label. Each positive is paired
    with up to ``n_negatives`` top rows, ranked from 1, that have a different label and score from
    ``min_percent`` to ``max_percent`` of the positive's score. A positive that scores below zero
    has an empty score window.

    Rows with a null id, label, vector or component are dropped. Rows are deduplicated by id,
    keeping the greatest vector and label. Shorter vectors are zero-padded, other columns are
    ignored, and an empty table produces no rows. Components large enough that a score could
    overflow 64 bits raise an error. ``shard_components`` and ``block_components`` bound the task
    size and never affect the result.
    """
    if n_positives < 1 or n_negatives < 1 or not 0 <= min_percent <= max_percent <= 100:
        raise ValueError(
            "the counts must be positive, and the percentages rise within 0 to 100"
        )
    corpus = _filter_valid_vectors(vectors)
    anchors = _filter_valid_vectors(anchors)
    width = max(corpus.totals["width"], anchors.totals["width"])
    shards = assign_shards(corpus, shard_components)

    def find_positives(block: pa.Table, shard: pa.Table) -> Iterator[tuple]:
        ids = shard["vec_id"].to_numpy()
        scan = ColumnScan(as_matrix(shard["vector"], width))
        for anchor_id, anchor, has_same_label in _iter_anchors(block, shard, width):
            is_candidate = has_same_label & (ids != anchor_id)
            ((top_indices, scores),) = scan.best_in_windows(
                anchor, is_candidate, [UNBOUNDED_SCORE_WINDOW], n_positives
            )
            yield from ((anchor_id, *hit) for hit in zip(ids[top_indices], scores))

    def find_negatives(block: pa.Table, shard: pa.Table) -> Iterator[tuple]:
        ids = shard["vec_id"].to_numpy()
        scan = ColumnScan(as_matrix(shard["vector"], width))
        for i, (anchor_id, anchor, has_same_label) in enumerate(
            _iter_anchors(block, shard, width)
        ):
            positives = [
                (p["vec_id"], p["score"]) for p in block["positives"][i].as_py()
            ]
            windows = [
                (-(-min_percent * s // 100), max_percent * s // 100)
                for _, s in positives
            ]
            results = scan.best_in_windows(
                anchor, ~has_same_label, windows, n_negatives
            )
            for positive, (top_indices, scores) in zip(positives, results):
                yield from (
                    (anchor_id, *positive, *hit)
                    for hit in zip(ids[top_indices], scores)
                )

    def scan_shards(
        queries: MaterializedTable,
        find_matches: Callable[..., Iterator],
        schema: pa.Schema,
    ) -> DataFrame:
        def search_shard(block: pa.Table, shard: pa.Table) -> dict[str, np.ndarray]:
            return dict(
                zip(
                    schema.names,
                    np.fromiter(find_matches(block, shard), (np.int64, len(schema))).T,
                )
            )

        return search_shards(queries, *shards, search_shard, schema, block_components)

    positives = (
        top_k_per_group(
            scan_shards(anchors, find_positives, _POSITIVE_SCHEMA),
            ["anchor_id"],
            n_positives,
        )
        .groupBy("anchor_id")
        .agg(collect_list(struct("vec_id", "score")))
        .toDF("vec_id", "positives")
    )
    anchors_with_positives = materialize_with_stats(
        anchors.df.join(positives, "vec_id"), width=lit(width)
    )
    anchors.release()
    negatives = scan_shards(anchors_with_positives, find_negatives, _NEGATIVE_SCHEMA)
    return top_k_per_group(negatives, ["anchor_id", "positive_id"], n_negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _filter_valid_vectors(df: DataFrame) -> MaterializedTable:
    vector = col("vector").cast("array<bigint>")
    return materialize_valid_vectors(df, vector, label=col("label").cast("string"))


def _iter_anchors(block: pa.Table, shard: pa.Table, width: int) -> Iterator[tuple]:
    """Iterate over each anchor's id, vector and boolean mask of shard rows with the same label."""
    unique_labels = pc.unique(shard["label"])
    shard_labels, anchor_labels = (
        pc.index_in(t["label"], unique_labels).fill_null(-1).to_numpy()
        for t in (shard, block)
    )
    label_masks = (shard_labels == label for label in anchor_labels)
    return zip(
        block["vec_id"].to_pylist(), as_matrix(block["vector"], width), label_masks
    )
