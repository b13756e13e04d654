"""Vectorized byte-level BPE tokenization of text columns, using a published vocabulary."""

import base64
import hashlib
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from offermill.llm.batches import (
    from_bytes,
    lengths_to_offsets,
    ranges,
    segment_sums,
    to_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that splits the text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary from a rank file. The id after the last token is the end-of-document id."""

    version: str
    ranks: dict[bytes, int]
    end_id: int

    @classmethod
    def load(
        cls, name: str = DEFAULT_VOCABULARY, folder: str | None = None
    ) -> "Vocabulary":
        """Load a rank file from ``folder`` or ``TOKENIZER_DIR``. Only the driver needs the file."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        content = path.read_bytes()
        pairs = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        return cls(version, ranks, max(ranks.values()) + 1)

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian unsigned dtype that holds every token id."""
        return np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build a tiktoken encoding for individual texts, without special tokens."""
        return tiktoken.Encoding(
            self.version,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class ColumnEncoder:
    """Produces the same ids as encoding each text separately, but runs BPE once per distinct word.

    There is always a token boundary before a space followed by a non-whitespace character, so
    texts can be split into words there, and the words can be concatenated in any order.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._id_type = vocabulary.id_type
        self._encoding = vocabulary.encoding()
        self._token_bytes = np.zeros(vocabulary.end_id, np.int64)
        self._token_bytes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text, or zero for a null text."""
        _, lengths, word_indices, word_offsets = self._encode_words(texts)
        return segment_sums(lengths[word_indices], word_offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, lengths, word_indices, word_offsets = self._encode_words(texts)
        starts = lengths_to_offsets(lengths)[word_indices]
        lengths = lengths[word_indices]
        return ids[ranges(starts, lengths)], lengths_to_offsets(lengths)[word_offsets]

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the distinct words' token ids and counts, word indices, and per-text offsets."""
        data, offsets = to_bytes(texts)
        is_boundary = _is_word_start(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()

        # Encode the distinct words in concatenated chunks. Only a text's first word starts a chunk.
        dict_bytes, dict_offsets = to_bytes(words.dictionary)
        can_concat = _is_word_start(dict_bytes)[dict_offsets] & (
            np.diff(dict_offsets, append=dict_offsets[-1]) > 1
        )
        chunks = from_bytes(
            dict_bytes, np.append(0, dict_offsets[~can_concat])
        ).to_pylist()
        ids = np.concatenate(
            [self._encoding.encode_to_numpy(chunk) for chunk in chunks]
        )
        lengths = np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), dict_offsets)
        )
        word_offsets = np.searchsorted(boundaries, offsets)
        return (
            ids.astype(self._id_type),
            lengths,
            words.indices.to_numpy(),
            word_offsets,
        )


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Flag the offsets where a space precedes non-whitespace. The mask includes the end offset."""
    is_start = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_start[space_offsets] = ~_IS_WHITESPACE_LEAD_BYTE[data[space_offsets + 1]]
    return is_start
