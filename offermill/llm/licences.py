"""Detect license notices by classifying each paragraph, then confirming with template matching."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from offermill.llm.batches import (
    from_bytes,
    lengths_to_offsets,
    iter_text_slices,
    to_bytes,
)
from offermill.llm.documents import unnest_columns, sanitize_text, nest_columns
from offermill.llm.licence_model import LicenceModel, softmax
from offermill.llm.licence_notices import PROPRIETARY, UNKNOWN

# A newline ends a paragraph if it follows sentence-ending punctuation or precedes a blank line.
# Other newlines are treated as line wrapping.
_PARAGRAPH_END_RE = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)")

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "family": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
            "template_match": pa.float64(),
            "confirmed": pa.bool_(),
        }
    )
)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    *,
    min_probability: float = 0.5,
    min_template_match: float = 0.7,
) -> DataFrame:
    """Add ``licence``, ``licence_probability`` and ``notices`` columns to each document.

    ``notices`` lists the paragraphs assigned to a license family with at least ``min_probability``,
    along with their code point offsets. A notice is ``confirmed`` if it also contains at least a
    ``min_template_match`` fraction of the phrases in one of that family's templates. ``licence`` is
    the family of the first confirmed notice that grants rights, because a document states its own
    license before citing others. It falls back to the first confirmed proprietary notice, then to
    ``unknown`` with a null probability.

    Null or empty texts have no notices, long texts are not truncated, and empty input gives empty
    output. Rows are processed independently, so duplicates and null IDs are preserved. Existing
    columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(from_arrow_type(_NOTICES_TYPE))
    def find_notices(texts: pa.Array) -> pa.Array:
        detect_args = broadcast_model.value, min_probability, min_template_match
        return pa.concat_arrays(
            [
                _detect_notices(texts[rows], *detect_args)
                for rows in iter_text_slices(texts)
            ]
        )

    candidates = transform(
        F.filter("notices", lambda notice: notice["confirmed"]),
        lambda notice: struct(
            (notice["family"] != PROPRIETARY).alias("grants"),
            (-notice["start"]).alias("earliness"),
            notice["probability"].alias("probability"),
            notice["family"].alias("family"),
        ),
    )
    best_notice = array_max(candidates)
    return unnest_columns(
        nest_columns(docs, notices=find_notices(sanitize_text())),
        licence=coalesce(best_notice["family"], lit(UNKNOWN)),
        licence_probability=best_notice["probability"],
        notices=col("notices"),
    )


def _detect_notices(
    texts: pa.Array, model: LicenceModel, min_probability: float, min_match: float
) -> pa.Array:
    paragraphs, first_paragraphs = _split_paragraphs(texts)
    features, offsets = model.features.extract(paragraphs)
    probabilities = softmax(model.logits(features, offsets))
    labels = probabilities.argmax(axis=1)
    confidence = probabilities.max(axis=1)
    char_offsets = lengths_to_offsets(pc.utf8_length(paragraphs).to_numpy())

    notices = [[] for _ in range(len(texts))]
    for i in np.flatnonzero((labels > 0) & (confidence >= min_probability)):
        text_idx = np.searchsorted(first_paragraphs, i, side="right") - 1
        family = model.families[labels[i]]
        start, end = char_offsets[i : i + 2] - char_offsets[first_paragraphs[text_idx]]
        score = model.template_match(family, features[offsets[i] : offsets[i + 1]])
        notices[text_idx].append(
            (family, start, end, confidence[i], score, score >= min_match)
        )
    return pa.array(notices, _NOTICES_TYPE)


def _split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly; return all paragraphs and the index of each text's first one."""
    data, offsets = to_bytes(texts)
    content = data.data
    boundaries = []
    first_paragraphs = []
    for start, end in pairwise(offsets.tolist()):
        first_paragraphs.append(len(boundaries))
        boundaries += [
            start,
            *(start + m.end() for m in _PARAGRAPH_END_RE.finditer(content[start:end])),
        ]
    return from_bytes(data, np.array([*boundaries, len(data)])), np.array(
        first_paragraphs
    )
