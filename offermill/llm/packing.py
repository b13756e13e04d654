"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Documents are split only if they exceed the sequence length, and into as few segments as possible.
Each task packs its partition in shards of bounded size, which avoids shuffles and key skew. With
thousands of segments per shard, global packing would offer negligible savings.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offermill.llm.batches import (
    lengths_to_offsets,
    ranges,
    segment_sums,
    split_batches,
    to_list_array,
)
from offermill.llm.documents import sanitize_text
from offermill.llm.tokenizer import ColumnEncoder, Vocabulary
from offermill.sources.tables import write_table

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, id_type string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)

_TOKENS_PER_OUTPUT_BATCH = 2**18


class CapacityTree:
    """Max segment tree that indexes open sequences by remaining capacity for best-fit lookups."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._n_leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence_id: int, remaining: int) -> None:
        """Add a sequence with the given remaining capacity."""
        self._with_room[remaining].append(sequence_id)
        self._refresh(remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best fit for ``size`` as (sequence ID, remaining capacity), or return None."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._greatest[2 * node] < size)
        remaining = node - self._n_leaves
        sequence_id = self._with_room[remaining].pop()
        self._refresh(remaining)
        return sequence_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._n_leaves + remaining
        subtree_max = remaining if self._with_room[remaining] else 0
        while node and self._greatest[node] != subtree_max:
            self._greatest[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._greatest[node ^ 1])


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each segment a zero-based sequence ID, placing equal-size segments in input order."""
    tree, n_sequences = CapacityTree(capacity), 0
    assignments = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist()):
        sequence_id, remaining = tree.take_tightest(size) or (n_sequences, capacity)
        n_sequences = max(n_sequences, sequence_id + 1)
        tree.add(sequence_id, remaining - size)
        assignments[segment] = sequence_id
    return assignments


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    length: int = 2048,
    shard_tokens: int = 2**23,
) -> DataFrame:
    """Pack documents into one row per sequence of ``length`` IDs, using every token exactly once.

    - ``input_ids`` and ``position_ids`` are binary arrays of ``length`` values with NumPy dtype
      ``id_type``. Positions reset to 0 for each segment. After the first ``n_tokens``, IDs are
      padded with the end-of-sequence (EOS) token and positions with 0.
    - ``cu_seqlens`` holds cumulative segment lengths starting at 0, as attention kernels expect.
    - ``doc_ids`` and ``doc_offsets`` give each segment's source document and token offset in it.

    Every document ends with EOS, so a null or empty text produces just that token. Duplicate rows
    are each packed, null IDs are preserved, and other columns are ignored. Which documents share a
    sequence depends on the input partitioning. Texts longer than ``length`` are split across
    sequences, and empty input gives empty output.
    """
    if not 0 < length <= np.iinfo(vocabulary.id_type).max + 1:
        raise ValueError(
            f"positions up to {length} do not fit the type {vocabulary.id_type}"
        )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        for shard in _iter_tokenized_shards(
            batches, broadcast_vocab.value, shard_tokens
        ):
            for batch in _pack_shard(shard, length, broadcast_vocab.value.end_id):
                yield batch.add_column(
                    0, "sequence_id", pa.array(next_id + np.arange(len(batch)))
                )
                next_id += len(batch)

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())
    return texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def write_packed(
    docs: DataFrame, path: str, vocabulary: Vocabulary, **options: int
) -> DataFrame:
    """Write the output of :func:`pack_sequences` to a new Parquet table and read it back."""
    return write_table(pack_sequences(docs, vocabulary, **options), path)


def as_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Decode token or position IDs of one or more sequences for a data loader, one row each."""
    content = b"".join(sequences[column].to_pylist())
    return np.frombuffer(content, sequences["id_type"][0].as_py()).reshape(
        len(sequences), -1
    )


@dataclass(frozen=True)
class _Shard:
    """Documents packed together, stored as concatenated tokens and per-document token counts."""

    doc_ids: pa.Array
    tokens: np.ndarray
    sizes: np.ndarray


def _iter_tokenized_shards(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[_Shard]:
    encoder = ColumnEncoder(vocabulary)
    batches = split_batches(batches)
    while True:
        doc_ids, tokens, sizes = [], [], []
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"])
            # Copy the IDs, since a zero-copy slice would keep the whole batch of texts in memory.
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            tokens.append(np.insert(token_ids, offsets[1:], vocabulary.end_id))
            sizes.append(np.diff(offsets) + 1)
            if sum(map(len, tokens)) >= shard_tokens:
                break
        if not doc_ids:
            return
        yield _Shard(
            pa.concat_arrays(doc_ids), np.concatenate(tokens), np.concatenate(sizes)
        )


def _pack_shard(shard: _Shard, length: int, pad_id: int) -> Iterator[pa.RecordBatch]:
    n_segments = -(-shard.sizes // length)
    doc_indices = np.repeat(np.arange(len(n_segments)), n_segments)
    doc_offsets = ranges(np.zeros_like(n_segments), n_segments) * length
    sizes = np.minimum(shard.sizes[doc_indices] - doc_offsets, length)
    starts = lengths_to_offsets(sizes)

    assignments = best_fit_decreasing(sizes, length)
    segment_order = np.lexsort((-sizes, assignments))
    sequence_offsets = lengths_to_offsets(np.bincount(assignments))
    batch_size = max(_TOKENS_PER_OUTPUT_BATCH // length, 1)
    for batch_start in range(0, len(sequence_offsets) - 1, batch_size):
        bounds = sequence_offsets[batch_start : batch_start + batch_size + 1]
        segments = segment_order[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        segment_sizes = sizes[segments]
        n_tokens = segment_sums(segment_sizes, bounds)
        token_mask = np.arange(length) < n_tokens[:, None]
        tokens = shard.tokens[ranges(starts[segments], segment_sizes)]
        positions = ranges(np.zeros_like(segment_sizes), segment_sizes).astype(
            tokens.dtype
        )
        ends = np.cumsum(segment_sizes) - np.repeat(
            lengths_to_offsets(n_tokens)[:-1], np.diff(bounds)
        )
        cu_seqlens = np.insert(ends, bounds[:-1], 0).astype(np.int32)
        yield pa.record_batch(
            {
                "n_tokens": n_tokens.astype(np.int32),
                "id_type": pa.repeat(tokens.dtype.str, len(n_tokens)),
                "input_ids": _to_padded_rows(tokens, token_mask, pad_id),
                "position_ids": _to_padded_rows(positions, token_mask, 0),
                "cu_seqlens": to_list_array(
                    cu_seqlens, bounds + np.arange(len(bounds))
                ),
                "doc_ids": to_list_array(
                    shard.doc_ids.take(doc_indices[segments]), bounds
                ),
                "doc_offsets": to_list_array(doc_offsets[segments], bounds),
            }
        )


def _to_padded_rows(values: np.ndarray, mask: np.ndarray, pad_value: int) -> pa.Array:
    matrix = np.full(mask.shape, pad_value, values.dtype)
    matrix[mask] = values
    return pa.array([row.tobytes() for row in matrix], pa.binary())
