"""Normalize free-form labels into ASCII column names."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StringType

# ASCII transliterations for Latin letters that have no Unicode decomposition.
_TRANSLITERATIONS = {"œ": "oe", "æ": "ae", "ß": "ss", "ø": "o", "ł": "l", "đ": "d"}


def _transliterate(char: str) -> str:
    if unicodedata.category(char).startswith("M"):
        return ""
    replacement = _TRANSLITERATIONS.get(char.lower(), char)
    return replacement.upper() if char.isupper() else replacement


def clean_name(label: str) -> str:
    """Strip accents and surrounding whitespace, and replace non-alphanumerics with ``_``.

    To minimize name collisions, plain spaces become underscores even when leading or trailing,
    and consecutive underscores are not collapsed.
    """
    transliterated = "".join(map(_transliterate, unicodedata.normalize("NFKD", label)))
    return re.sub("[^A-Za-z0-9]", "_", transliterated.replace(" ", "_").strip())


def clean_names(labels: Column) -> Column:
    """Apply :func:`clean_name` to a column, as a UDF because Spark lacks Unicode normalization."""

    def clean_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [label and clean_name(label) for label in batch.to_pylist()], pa.string()
        )

    return arrow_udf(clean_batch, StringType())(make_valid_utf8(labels))
