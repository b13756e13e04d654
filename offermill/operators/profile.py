"""Exact column profiles of any table.

Each profile starts from one scan that counts every ``(column, value)`` pair. Counts are partially
aggregated before the shuffle and the shuffle key includes the value, so neither a skewed value nor
a high-cardinality column ends up in a single task.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    desc,
    format_string,
    initcap,
    length,
    lit,
    rint,
    row_number,
    rpad,
    size,
    sort_array,
    stack,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import BinaryType, BooleanType, DataType, IntegralType

from offermill.functions.aggregates import weighted_count_if
from offermill.functions.columns import (
    FLOAT_TYPES,
    TIME_TYPES,
    columns_of_type,
    named,
    quoted,
    scalar_columns,
)
from offermill.functions.numbers import nan_to_null
from offermill.operators.joins import join_null_safe
from offermill.operators.ordering import exact_medians, with_global_row_number
from offermill.operators.records import union_by_name
from offermill.schemas import DOUBLE, TIMESTAMP_NTZ, LONG, STRING, STRING_ARRAY
from offermill.session import (
    session_options,
    get_shuffle_partitions,
    get_capped_size_option,
)
from offermill.sources.scratch import materialize, materialize_with_stats
from offermill.sources.tables import create_name_table

REPORT_WIDTH = 120

# A report line is 'column | nulls | uniques | type | description'.
_TYPE_WIDTH = 14
_SEPARATOR = ", "
_MIN_ENTRY_LENGTH = len(" (0%)")

# A distinct value takes a few bytes in a file or a shuffle, but about a hundred in a task that
# counts or sorts it. Spark coalesces shuffle partitions that are smaller than the advisory size.
_TASK_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 1024 * 1024,
}
_MIN_PARTITIONS = 256


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` for each distinct value of each column, grouped by ``by``.

    Floats are in ``value_number`` and all other values in ``value_text``. A column's missing
    values, NaN included, share one row where both are null.
    """
    # Group values in their native types so that only distinct values are cast to strings.
    dtypes = [_widen_type(df.schema[name].dataType) for name in columns]
    slots = {
        dtype: f"_slot{n}"
        for n, dtype in enumerate(dict.fromkeys([DOUBLE, STRING, *dtypes]))
    }
    null_slots = {slot: lit(None).cast(dtype) for dtype, slot in slots.items()}
    stack_args = []
    for index, (name, dtype) in enumerate(zip(columns, dtypes)):
        value = (
            quoted(name)
            if df.schema[name].dataType == dtype
            else named(name).cast(dtype)
        )
        slot_values = null_slots | {
            slots[dtype]: nan_to_null(value) if dtype == DOUBLE else value
        }
        stack_args += [lit(index), *slot_values.values()]

    text_values = [
        _format_value(col(slot), dtype)
        for dtype, slot in slots.items()
        if dtype != DOUBLE
    ]
    return (
        df.select(
            *by, stack(lit(len(columns)), *stack_args).alias("_column", *null_slots)
        )
        .groupBy(*by, "_column", *null_slots)
        .agg(count("*").alias("n"))
        .select(
            *by,
            lit(list(columns))[col("_column")].alias("column_name"),
            coalesce(*text_values).alias("value_text"),
            col(slots[DOUBLE]).alias("value_number"),
            "n",
        )
    )


def count_nulls_and_uniques(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``n_nulls`` and exact ``n_uniques`` per column (default: all scalars)."""
    columns = columns or scalar_columns(df)
    return _group_by_column(value_counts(df, columns), columns).agg(
        *_count_aggregates()
    )


def compute_float_ranges(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``n_values``, minimum, exact median and maximum for each float column."""
    columns = columns or columns_of_type(df, *FLOAT_TYPES)
    counts = materialize(value_counts(df, columns))
    ranges = _group_by_column(counts, columns).agg(
        weighted_count_if(col("value_number").isNotNull()).alias("n_values"),
        F.min("value_number").alias("min_value"),
        F.max("value_number").alias("max_value"),
    )
    return ranges.join(_compute_medians(counts), "column_name", "left").select(
        "column_name",
        "n_values",
        "min_value",
        col("median").alias("median_value"),
        "max_value",
    )


def compute_time_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``n_values``, earliest and latest for each table's date and timestamp columns."""
    ranges = [
        table.agg(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            count(named(name)).alias("n_values"),
            F.min(named(name)).cast(TIMESTAMP_NTZ).alias("earliest"),
            F.max(named(name)).cast(TIMESTAMP_NTZ).alias("latest"),
        )
        for table_name, table in tables.items()
        for name in columns_of_type(table, *TIME_TYPES)
    ]
    return union_by_name(ranges)


def rank_values(df: DataFrame) -> DataFrame:
    """Rank the values of each non-float column by frequency, with row counts and row shares."""
    float_cols = columns_of_type(df, *FLOAT_TYPES)
    counts = value_counts(
        df, [name for name in scalar_columns(df) if name not in float_cols]
    )
    text = col("value_text")
    ranked = with_global_row_number(
        counts, ["column_name", text.isNull(), desc("n"), text], "position"
    )
    # Safe to broadcast: there is only one row per column of the table.
    column_stats = ranked.groupBy("column_name").agg(
        F.min("position").alias("first_position"), F.sum("n").alias("all_rows")
    )
    return (
        ranked.where(text.isNotNull())
        .join(broadcast(column_stats), "column_name")
        .select(
            "column_name",
            text,
            col("n").alias("n_rows"),
            (col("n") / col("all_rows")).alias("row_share"),
            (col("position") - col("first_position") + 1).alias("value_rank"),
        )
    )


def describe_top_values(
    counts: DataFrame, budget: int, by: Sequence[str] = ()
) -> DataFrame:
    """From :func:`value_counts`, the leading values as ``'a (62%), b (12%)'``, and ``n_shown``.

    The list stops at the first entry that would pass ``budget`` characters. That bounds how many
    values can matter, so each task passes on only that many.
    """
    group_cols = [*by, "column_name"]
    max_entries = max(budget + len(_SEPARATOR), 0) // (
        _MIN_ENTRY_LENGTH + len(_SEPARATOR)
    )
    text = col("value_text")
    frequency_window = Window.partitionBy(*group_cols).orderBy(
        text.isNull(), desc("n"), text
    )
    ranked_value = when(text.isNotNull(), struct("rank", text, "n"))
    top_values = (
        counts.withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") <= max(max_entries, 1))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(ranked_value)).alias("leaders"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("n").alias("total"))

    def format_entry(value: Column) -> Column:
        percent = rint(value["n"] * 100 / col("total")).cast("int")
        return concat(value["value_text"], lit(" ("), percent, lit("%)"))

    def fits_budget(_: Column, index: Column) -> Column:
        return (
            length(array_join(F.slice("entries", 1, index + 1), _SEPARATOR)) <= budget
        )

    return (
        join_null_safe(top_values, totals, group_cols)
        .withColumn("entries", transform("leaders", format_entry))
        .withColumn("shown", F.filter("entries", fits_budget))
        .select(
            *group_cols,
            array_join("shown", _SEPARATOR).alias("description"),
            size("shown").alias("n_shown"),
        )
    )


def summarize(df: DataFrame, width: int = REPORT_WIDTH) -> DataFrame:
    """Return one summary row per column of a flat table, sized for a report of ``width``.

    Floats are described by their range and median, dates and timestamps by their range, and all
    other columns, integers included, by their most frequent values.

    The result is computed eagerly, using small partitions to limit the data per task.
    """
    if not isinstance(df, DataFrame):
        raise TypeError(f"expected a Spark DataFrame, not {type(df).__name__}")
    if not df.columns or scalar_columns(df) != df.columns:
        raise ValueError("expected a flat table with at least one column")

    with session_options(df.sparkSession, _small_task_options(df.sparkSession)):
        return materialize(_build_summary(df, width))


def format_summary_report(df: DataFrame, width: int = REPORT_WIDTH) -> str:
    """Format the output of :func:`summarize` as text, with the columns in table order."""
    rows = sorted(
        summarize(df, width).collect(),
        key=lambda row: df.columns.index(row.column_name),
    )
    name_width, nulls_width, uniques_width = _compute_field_widths(
        df.columns, rows[0].n_rows
    )
    format_line = f"{{:>{name_width}}} | {{:>{nulls_width}}} | {{:>{uniques_width}}} | {{:>{_TYPE_WIDTH}}} | {{}}".format
    lines = [
        format_line(
            row.column_name,
            row.n_nulls,
            row.n_uniques,
            row.column_type,
            row.description,
        )
        for row in rows
    ]
    header = format_line("column", "nulls", "uniques", "type", "description")
    return "\n".join(
        [f"{rows[0].n_rows:,} rows, {len(rows):,} columns", header, *lines]
    )


def compute_key_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's null rate in both tables and count the values found in only one."""
    tagged_dfs = [
        table.select(*map(named, columns), lit(is_new).alias("_is_new"))
        for table, is_new in ((old_df, False), (new_df, True))
    ]
    counts = (
        value_counts(union_by_name(tagged_dfs), columns, by=["_is_new"])
        .groupBy("column_name", "value_text", "value_number")
        .agg(
            weighted_count_if(~col("_is_new")).alias("n_old"),
            weighted_count_if(col("_is_new")).alias("n_new"),
        )
    )
    n_old, n_new = col("n_old"), col("n_new")
    is_unseen = ~_is_null_value() & (n_old == 0)
    return _group_by_column(counts, columns).agg(
        try_divide(weighted_count_if(_is_null_value(), "n_old"), F.sum(n_old)).alias(
            "old_null_share"
        ),
        try_divide(weighted_count_if(_is_null_value(), "n_new"), F.sum(n_new)).alias(
            "new_null_share"
        ),
        count_if(is_unseen).alias("n_unseen_values"),
        count_if(~_is_null_value() & (n_new == 0)).alias("n_lost_values"),
        weighted_count_if(is_unseen, "n_new").alias("n_unseen_rows"),
    )


def _small_task_options(spark: SparkSession) -> dict[str, str]:
    """Return Spark options that scale the task count, rather than task size, with the input."""
    options = {
        option: get_capped_size_option(spark, option, n)
        for option, n in _TASK_SIZE_LIMITS.items()
    }
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    n_partitions = int(
        spark.conf.get(initial_partitions_key, None) or get_shuffle_partitions(spark)
    )
    return options | {initial_partitions_key: str(max(n_partitions, _MIN_PARTITIONS))}


def _build_summary(df: DataFrame, width: int) -> DataFrame:
    counts = materialize_with_stats(value_counts(df, df.columns), n_cells=F.sum("n"))
    n_rows = (counts.totals["n_cells"] or 0) // len(df.columns)
    budget = (
        width
        - sum(_compute_field_widths(df.columns, n_rows))
        - _TYPE_WIDTH
        - 4 * len(" | ")
    )

    float_cols = columns_of_type(df, *FLOAT_TYPES)
    time_cols = columns_of_type(df, *TIME_TYPES)
    name = col("column_name")
    time_text = when(name.isin(time_cols), col("value_text"))
    stats = _group_by_column(counts.df, df.columns).agg(
        *_count_aggregates(),
        F.min("value_number").alias("min"),
        F.max("value_number").alias("max"),
        coalesce(F.min(time_text), lit("NaT")).alias("earliest"),
        coalesce(F.max(time_text), lit("NaT")).alias("latest"),
    )
    top_values = describe_top_values(
        counts.df.where(~name.isin(float_cols + time_cols)), budget
    )
    stats = stats.join(top_values, "column_name", "left")

    time_range = format_string("[%s to %s]", "earliest", "latest")
    description = when(name.isin(time_cols), _first_within_length([time_range], budget))
    if float_cols:
        stats = stats.join(_compute_medians(counts.df), "column_name", "left")
        description = description.when(name.isin(float_cols), _describe_floats(budget))
    column_types = create_map(*[lit(item) for pair in df.dtypes for item in pair])
    return stats.select(
        name,
        column_types[name].alias("column_type"),
        "n_rows",
        "n_nulls",
        "n_uniques",
        description.otherwise(coalesce("description", lit(""))).alias("description"),
    )


def _compute_field_widths(columns: Sequence[str], n_rows: int) -> tuple[int, int, int]:
    """Return the report's name, nulls and uniques field widths, each wide enough for its header."""
    n_digits = len(str(n_rows))
    name_width = max(map(len, ["column", *columns]))
    return name_width, max(n_digits, len("nulls")), max(n_digits, len("uniques"))


def _widen_type(kind: DataType) -> DataType:
    if isinstance(kind, FLOAT_TYPES):
        return DOUBLE
    return LONG if isinstance(kind, IntegralType) else kind


def _format_value(value: Column, kind: DataType) -> Column:
    text = value.cast("string")
    if isinstance(kind, BooleanType):
        return initcap(text)
    if isinstance(kind, BinaryType):
        return F.hex(value)
    if isinstance(kind, TIME_TYPES):
        full_length = len("2024-01-31 00:00:00.000000")
        return when(text.contains("."), rpad(text, full_length, "0")).otherwise(text)
    return text


def _group_by_column(counts: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group by column name, ensuring that each column has a group even if the table is empty."""
    names = create_name_table(counts.sparkSession, "column_name", columns)
    return union_by_name([counts, names]).groupBy("column_name")


def _is_null_value() -> Column:
    return col("value_text").isNull() & col("value_number").isNull()


def _count_aggregates() -> list[Column]:
    return [
        weighted_count_if(lit(True)).alias("n_rows"),
        weighted_count_if(_is_null_value()).alias("n_nulls"),
        count_if(~_is_null_value()).alias("n_uniques"),
    ]


def _compute_medians(counts: DataFrame) -> DataFrame:
    return exact_medians(counts, ["column_name"], "value_number", "n")


def _describe_floats(budget: int) -> Column:
    # Format in Python because Java rounds a double's shortest decimal form, not its exact value.
    # The UDF processes only one row per column.
    def format_floats(rows: pa.Array) -> pa.Array:
        texts = [
            ["nan" if x is None else f"{x:.1f}" for x in row]
            for row in rows.to_pylist()
        ]
        return pa.array(texts, pa.list_(pa.string()))

    texts = arrow_udf(format_floats, STRING_ARRAY)(array("min", "median", "max"))
    full_description = format_string(
        "[min=%s, q50%%=%s, max=%s]", texts[0], texts[1], texts[2]
    )
    return _first_within_length(
        [full_description, format_string("q50%%=%s", texts[1])], budget
    )


def _first_within_length(texts: Sequence[Column], budget: int) -> Column:
    return coalesce(*[when(length(text) <= budget, text) for text in texts], lit(""))
