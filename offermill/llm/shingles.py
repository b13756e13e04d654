"""Build word shingle sets and count the shingles that are exclusive to each document."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from offermill.llm.batches import (
    search_sorted,
    lengths_to_offsets,
    ranges,
    release_memory,
    split_batches,
    to_list_array,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Exclusive shingles are only counted in the lowest 40% of the hash range. That is twice the
# fraction that must be exclusive to prune a document at a similarity threshold of 0.8.
_HASH_SAMPLE_THRESHOLD = int(-0.1 * 2**64)
_TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024
_COMPACTION_THRESHOLD = 2**21


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single shingle, and a null or blank text yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    unique_tokens = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )
    token_indices = encoded.indices.to_numpy()
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    n_words = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])

    # Zero-pad each text so that a short text still forms one full shingle.
    starts = lengths_to_offsets(n_words + width - 1)
    word_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_hashes[ranges(starts[:-1], n_words)] = hashes[token_indices[is_word]]
    shingles = np.zeros(starts[-1], np.uint64)
    for i in range(width):
        shingles = _mix_hashes(shingles ^ word_hashes[i : i + len(shingles)])
    counts = np.maximum(n_words - width + 1, n_words > 0)
    signed = shingles.view(np.int64)
    return [
        _sorted_unique(signed[start : start + n])
        for start, n in zip(starts.tolist(), counts.tolist())
    ]


def count_exclusive_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, n_private)``, a lower bound on each document's exclusive shingle count.

    Ids must be unique and non-null. Shingles are shuffled as arrays, bucketed by hash, and the
    counts are shuffled as arrays, bucketed by id. Shingles are deduplicated within each batch
    before the shuffle, so a common passage does not skew any bucket.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(n_bytes // _TEXT_BYTES_PER_BUCKET, parallelism)
    bucket_schema = (
        "bucket long, shingles array<long>, owners array<long>, shared array<long>"
    )

    def count_exclusive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _counts_by_bucket(_find_exclusive_owners(batches), n_buckets)
        release_memory()

    return (
        texts.mapInArrow(
            partial(_bucket_shingles, width=width, n_buckets=n_buckets), bucket_schema
        )
        .groupBy("bucket")
        .applyInArrow(
            count_exclusive, "bucket long, owners array<long>, counts array<long>"
        )
        .groupBy("bucket")
        .applyInArrow(_sum_counts, "doc_id long, n_private long")
    )


def _bucket_shingles(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        samples = [
            hashes[hashes < _HASH_SAMPLE_THRESHOLD]
            for hashes in shingle_sets(batch["text"], width)
        ]
        owners = np.repeat(
            batch["doc_id"].to_numpy(), [len(sample) for sample in samples]
        )
        shingles, owners, shared = _compact_shingles(
            np.concatenate(samples), owners, np.empty(0, np.int64)
        )
        # Sort by owner within each bucket, since runs of the same id compress well.
        order = np.lexsort((owners, shingles % n_buckets))
        shingles, owners = shingles[order], owners[order]
        shared = shared[np.argsort(shared % n_buckets)]
        buckets = _sorted_unique(np.concatenate([shingles, shared]) % n_buckets)
        exclusive_offsets, shared_offsets = (
            np.searchsorted(hashes % n_buckets, [*buckets, n_buckets])
            for hashes in (shingles, shared)
        )
        yield pa.record_batch(
            {
                "bucket": buckets,
                "shingles": to_list_array(shingles, exclusive_offsets),
                "owners": to_list_array(owners, exclusive_offsets),
                "shared": to_list_array(shared, shared_offsets),
            }
        )


def _find_exclusive_owners(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    chunks, n_pending = [], 0
    for batch in batches:
        chunks.append(
            [batch[c].flatten().to_numpy() for c in ("shingles", "owners", "shared")]
        )
        n_pending += len(chunks[-1][0]) + len(chunks[-1][2])
        if n_pending > _COMPACTION_THRESHOLD:
            chunks = [_compact_shingles(*map(np.concatenate, zip(*chunks)))]
            n_pending = 0
    return _compact_shingles(*map(np.concatenate, zip(*chunks)))[1]


def _counts_by_bucket(owners: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    doc_ids, counts = np.unique(owners, return_counts=True)
    buckets = _mix_hashes(doc_ids.view(np.uint64)).view(np.int64) % n_buckets
    order = np.argsort(buckets, kind="stable")
    bucket_ids, lengths = np.unique(buckets, return_counts=True)
    list_arrays = [
        to_list_array(values[order], lengths_to_offsets(lengths))
        for values in (doc_ids, counts)
    ]
    return pa.record_batch([bucket_ids, *list_arrays], ["bucket", "owners", "counts"])


def _sum_counts(partial_counts: pa.Table) -> pa.Table:
    owners, counts = (
        pc.list_flatten(partial_counts[name]) for name in ("owners", "counts")
    )
    sums = (
        pa.table({"doc_id": owners, "n": counts})
        .group_by("doc_id")
        .aggregate([("n", "sum")])
    )
    return sums.rename_columns({"n_sum": "n_private"})


def _compact_shingles(
    shingles: np.ndarray, owners: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Move duplicated or already shared shingles from the exclusive set to the shared set."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    shared = _sorted_unique(
        np.concatenate([shared, shingles[1:][shingles[1:] == shingles[:-1]]])
    )
    is_shared, _ = search_sorted(shared, shingles)
    return shingles[~is_shared], owners[~is_shared], shared


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    product = hashes * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
