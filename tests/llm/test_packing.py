from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offermill.llm import batches
from offermill.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_sequences,
    write_packed,
)
from offermill.llm.tokenizer import ColumnEncoder
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns


def validate_and_extract_segments(sequences, end_id):
    """Validate position IDs and padding; return a Counter of ``(doc_id, offset, ids)`` segments."""
    segments = []
    ids = as_matrix(sequences)
    positions = as_matrix(sequences, "position_ids")
    for row, row_ids, row_positions in zip(
        sequences.to_pylist(), ids.tolist(), positions.tolist()
    ):
        bounds, n = list(pairwise(row["cu_seqlens"])), row["n_tokens"]
        assert row_positions[:n] == [
            pos for start, end in bounds for pos in range(end - start)
        ]
        assert set(row_ids[n:]) <= {end_id} and not any(row_positions[n:])
        segment_tokens = [tuple(row_ids[start:end]) for start, end in bounds]
        segments += zip(row["doc_ids"], row["doc_offsets"], segment_tokens, strict=True)
    return Counter(segments)


def expected_segments(rows, vocabulary, length):
    encode = vocabulary.encoding().encode_ordinary
    encoded = [
        (doc_id, (*encode(text or ""), vocabulary.end_id)) for doc_id, text in rows
    ]
    return Counter(
        (doc_id, offset, ids[offset : offset + length])
        for doc_id, ids in encoded
        for offset in range(0, len(ids), length)
    )


@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
@settings(deadline=None)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, sizes = case
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + size <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    actual_loads = np.bincount(
        best_fit_decreasing(np.array(sizes, int), capacity), sizes
    )
    assert sorted(actual_loads) == sorted(bin_loads)


def test_column_encoder_matches_full_text_encoding(vocabulary, rng):
    symbols = [*"  \n\t\r\x0b\x1c\x85\xa0  　aé1.'s«漢😀", "<|endoftext|>", "'ll"]
    texts = [
        None,
        "",
        *("".join(rng.choices(symbols, k=rng.randrange(25))) for _ in range(5000)),
    ]
    encode = vocabulary.encoding().encode_ordinary
    encoder = ColumnEncoder(vocabulary)
    expected = [encode(text or "") for text in texts]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert encoder.count(pa.array(texts)[1:]).tolist() == list(map(len, expected[1:]))
    assert encoder.count(pa.array([None, ""])).tolist() == [0, 0]


def test_write_packed_stores_each_token_once_with_minimal_padding(
    spark, folder, vocabulary, rng
):
    rows = [(n, generate_text(rng, rng.randint(1, 60), "west")) for n in range(400)]
    rows += [(1000, None), (1001, ""), (None, "no id"), rows[0], (0, "other text")]
    rows += [(1002, generate_text(rng, 30_000)), (1003, " a" * 127), (1004, " a" * 128)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).repartition(2)
    sequences = write_packed(
        docs_df, f"{folder}/packed", vocabulary, length=128
    ).toArrow()

    assert validate_and_extract_segments(
        sequences, vocabulary.end_id
    ) == expected_segments(rows, vocabulary, 128)
    assert len(sequences["sequence_id"].unique()) == len(sequences)
    assert sum(sequences["n_tokens"].to_pylist()) > 0.99 * 128 * len(sequences)


def test_packs_partition_in_multiple_shards(spark, vocabulary, rng, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    rows = [(n, generate_text(rng, rng.randint(1, 60))) for n in range(200)]
    docs_df = make_documents_df(spark, rows).coalesce(1)
    sequences = pack_sequences(
        docs_df, vocabulary, length=100, shard_tokens=1500
    ).toArrow()
    assert validate_and_extract_segments(
        sequences, vocabulary.end_id
    ) == expected_segments(rows, vocabulary, 100)
    assert sequences["sequence_id"].to_pylist() == list(range(len(sequences)))


def test_handles_empty_input_and_rejects_position_id_overflow(spark, vocabulary):
    assert pack_sequences(make_documents_df(spark, []), vocabulary).isEmpty()
    with pytest.raises(ValueError, match="positions"):
        pack_sequences(make_documents_df(spark, []), vocabulary, length=2**16 + 1)
