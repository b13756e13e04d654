"""Extract, repair, parse and validate the product hits in a page's script text.

The steps share a ``payload`` column. None of them shuffles, and only payloads that Spark fails to
parse leave the JVM.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnull,
    least,
    lit,
    make_valid_utf8,
    posexplode_outer,
    struct,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from offermill import shop
from offermill.functions import strict_json, unlimited_json
from offermill.functions.text import (
    extract_between_markers,
    extract_character_escapes,
    replace_escapes,
)
from offermill.schemas import INT, STRING, make_struct
from offermill.session import limit_arrow_batch_size
from offermill.sources.scratch import materialize_with_stats

ACCEPTED = "accepted"
NO_PAYLOAD = "no_payload"
BAD_JSON = "bad_json"
NO_HITS_LIST = "no_hits_list"

HIT_ID_SCHEMA = make_struct(objectID=STRING)
ERROR_CONTEXT_CHARS = 40


def extract_results_array(pages: DataFrame, text_col: str = "payload") -> DataFrame:
    """Set ``payload`` to the results array in the script text, or null if a marker is missing."""
    results = extract_between_markers(
        col(text_col), shop.RESULTS_START_MARKER, shop.RESULTS_END_MARKER
    )
    return pages.withColumn("payload", results)


def repair_escapes(pages: DataFrame, condition: Column | None = None) -> DataFrame:
    """Fix the malformed escapes from saved page files in ``payload``, by default in every row."""
    repaired = replace_escapes(col("payload"), shop.REPAIR_RULES)
    if condition is not None:
        repaired = when(condition, repaired).otherwise(col("payload"))
    return pages.withColumn("payload", repaired)


def extract_file_payloads(files: DataFrame) -> DataFrame:
    """Add the repaired results array of each saved file's ``file_text`` as ``payload``."""
    return repair_escapes(extract_results_array(files, "file_text"))


def parse_payloads(
    pages: DataFrame, hit_schema: DataType = HIT_ID_SCHEMA, original: str | None = None
) -> DataFrame:
    """Parse ``payload`` and add ``outcome`` and the first result's ``hits``.

    Each hit is decoded with ``hit_schema``. A syntax error anywhere in the payload rejects the page
    and leaves ``hits`` null; size and nesting depth never cause a rejection. If ``original`` names
    the column with the raw page text, ``original_text`` is added, null unless the page is rejected.
    """
    strict_json.allow_duplicate_keys(pages.sparkSession)
    limit_arrow_batch_size(pages.sparkSession)
    payload = col("payload")
    document = col("_document")
    hits_type = ArrayType(hit_schema)
    raw_hits = when(
        col("_is_whole"), strict_json.document_get(document, "[0].hits", hits_type)
    )
    parsed = (
        pages.withColumn("_document", strict_json.parse_document(payload))
        .withColumn("_is_whole", strict_json.is_valid_document(document, payload))
        .withColumn("_undecoded", raw_hits)
    )
    # Rows are buffered while the Python fallback parser runs, so accepted pages keep only their hits.
    native_result = _with_pushdown_barrier(
        _is_valid=when(payload.isNotNull(), col("_is_whole")),
        _hits=strict_json.decode("_undecoded", hits_type),
        _refused=when(document.isNull(), payload),
        _original=when(isnull("_undecoded"), col(original) if original else None),
    )
    fallback_result = unlimited_json.read_document(
        col("_refused"), [0, "hits"], hits_type
    )
    hits = coalesce("_hits", "_reread.value")
    outcome = (
        when(isnull("_is_valid"), NO_PAYLOAD)
        .when(~col("_is_valid") & isnull("_reread"), BAD_JSON)
        .when(hits.isNull(), NO_HITS_LIST)
        .otherwise(ACCEPTED)
    )
    extra_cols = (
        {"original_text": when(hits.isNull(), col("_original"))} if original else {}
    )
    return (
        parsed.select(*pages.columns, native_result)
        .withColumn("_reread", fallback_result)
        .select(
            *pages.columns,
            _with_pushdown_barrier(outcome=outcome, hits=hits, **extra_cols),
        )
    )


def is_rejected() -> Column:
    """Return a predicate that matches the rows rejected by :func:`parse_payloads`."""
    return col("outcome") != ACCEPTED


def with_hit_ids(pages: DataFrame) -> DataFrame:
    """Add ``hit_ids``, the offer ids of a page in order; null for a rejected page."""
    return (
        parse_payloads(pages).withColumn("hit_ids", col("hits.objectID")).drop("hits")
    )


def find_syntax_errors(
    pages: DataFrame, context_chars: int = ERROR_CONTEXT_CHARS
) -> DataFrame:
    """Return pages with malformed JSON, adding ``error``, ``error_pos`` and the surrounding text.

    Spark does not report the offset of a parse error, so only these pages are reparsed in Python.
    """

    def locate_errors(payloads: pa.Array) -> pa.Array:
        errors = [_find_first_json_error(payload) for payload in payloads.to_pylist()]
        return pa.array(
            errors, pa.struct([("error", pa.string()), ("error_pos", pa.int32())])
        )

    error_info = arrow_udf(locate_errors, make_struct(error=STRING, error_pos=INT))(
        make_valid_utf8("payload")
    )
    position = col("error_pos")
    n_before = least(position, lit(context_chars))
    return (
        parse_payloads(pages)
        .where(col("outcome") == BAD_JSON)
        .withColumn("located", error_info)
        .select(*pages.columns, "located.*")
        .withColumn("text_before", substr("payload", position - n_before + 1, n_before))
        .withColumn("text_after", substr("payload", position + 1, lit(context_chars)))
    )


def count_unrepaired_escapes(pages: DataFrame) -> DataFrame:
    """Count each escape sequence remaining in ``payload`` and the files that contain it."""
    return (
        pages.select(
            "file_name",
            explode(extract_character_escapes(col("payload"))).alias("escape"),
        )
        .groupBy("escape", "file_name")
        .count()
        .groupBy(col("escape").alias("escape_text"))
        .agg(
            F.sum("count").alias("n_occurrences"),
            F.count("*").alias("n_files"),
            F.min("file_name").alias("first_file"),
        )
    )


def field_census(pages: DataFrame) -> DataFrame:
    """For each top-level hit field, count the hits missing it and its occurrences by JSON type."""
    fields = (
        parse_payloads(pages, MapType(STRING, strict_json.TYPE_NAME))
        .select(explode("hits").alias("hit"))
        .where(col("hit").isNotNull())
        .select(posexplode_outer("hit").alias("pos", "field_name", "type"))
    )
    type_counts = {
        f"n_{name}": count_if(col("type") == name) for name in strict_json.JSON_TYPES
    }
    # Count each hit under its first key to get the total without parsing again.
    field_stats = materialize_with_stats(
        fields.groupBy("field_name").agg(
            F.count("*").alias("n_present"),
            count_if(coalesce("pos", lit(0)) == 0).alias("n_first"),
            *[count.alias(name) for name, count in type_counts.items()],
        ),
        n_hits=F.sum("n_first"),
    )
    n_absent = lit(field_stats.totals["n_hits"]) - col("n_present")
    return field_stats.df.where(col("field_name").isNotNull()).select(
        "field_name", n_absent.alias("n_absent"), *type_counts
    )


def _with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns in a single-row generator to block predicate pushdown.

    A filter on a plain column would be pushed down, duplicating the repair and parse expressions.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )


def _find_first_json_error(payload: str) -> tuple[str, int | None]:
    # Python accepts NaN and Infinity, which are invalid JSON. Mask them to fail at the same offset.
    masked = re.sub("NaN|Infinity", lambda match: "?" * len(match[0]), payload)
    try:
        json.loads(masked, parse_int=str)
    except json.JSONDecodeError as error:
        return error.msg, error.pos
    except RecursionError:
        pass
    return "Too large or too deeply nested", None
