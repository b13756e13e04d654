"""Read and write Parquet tables, each stored as ``NAME.parquet`` in a data folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from offermill.schemas import TABLE_SCHEMAS, STRING, make_struct
from offermill.sources.filesystem import size_in_bytes

SMALL_TABLE_BYTES_PER_CORE = 8 * 1024 * 1024
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# By default, a file stream ignores files more than a week older than its newest file.
UNLIMITED_FILE_AGE = "36500d"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema, if any. See also :func:`repartition_if_small`."""
    path = f"{data_dir}/{name}.parquet"
    table = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    ).parquet(path)
    return repartition_if_small(table, path) if spread else table


def repartition_if_small(table: DataFrame, path: str) -> DataFrame:
    """Repartition the table at ``path`` across all cores if it is too small for a split per core.

    Use this when processing costs far more than reading: pages compress so well that the input to
    an expensive parse can fit in a single split. Larger tables are never shuffled.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    is_small = (
        size_in_bytes(table.sparkSession, path) < cores * SMALL_TABLE_BYTES_PER_CORE
    )
    return table.repartition(cores) if is_small else table


def read_table_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files under a folder in size-limited micro-batches."""
    batch_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(folder)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fail if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_name_table(
    spark: SparkSession, column: str, names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame with one string column, such as the column names a report must cover."""
    return create_small_table(
        spark, [(name,) for name in names], make_struct(**{column: STRING})
    )
