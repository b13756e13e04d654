"""Scratch space on the cluster's shared storage, for results that are read more than once.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike a cache, they
survive executor loss. Unlike an RDD checkpoint, they support column pruning and give the optimizer
accurate size statistics, which also stops size estimates from exploding in iterative jobs.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import BinaryType, StringType, StructType

from offermill.functions.columns import NESTED_TYPES, quoted
from offermill.sources.filesystem import TempCheckpoint, TempFolder

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table and the metrics collected while writing it."""

    df: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any]
    folder: TempFolder

    def release(self) -> None:
        """Delete the table's files immediately. The table must not be read afterwards."""
        self.folder.remove()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unconfigured."""
    return spark.conf.get("spark.checkpoint.dir", None) or _ensure_checkpoint_folder(
        spark
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that lasts until its :func:`scratch_scope` or the application ends."""
    return _create_temp_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Free a block's or function's scratch space on exit. Results must be stored elsewhere."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, truncating its lineage."""
    return _write_and_read_back(_create_temp_folder(df.sparkSession), df)


def materialize_with_stats(df: DataFrame, **aggregates: Column) -> MaterializedTable:
    """Materialize a DataFrame, collecting its size and any named aggregates in the same pass."""
    observation = Observation()
    folder = _create_temp_folder(df.sparkSession)
    metrics = {"n_rows": count("*"), "n_bytes": F.sum(row_size_bytes(df)), **aggregates}
    observed_df = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    stored_df = _write_and_read_back(folder, observed_df)
    stats = observation.get
    return MaterializedTable(
        stored_df, stats.pop("n_rows"), stats.pop("n_bytes") or 0, stats, folder
    )


def checkpoint(spark: SparkSession, cached_rdd: RDD) -> TempCheckpoint:
    """Mark a cached RDD so its first job checkpoints it to shared storage, truncating lineage."""
    _ensure_checkpoint_folder(spark)
    return TempCheckpoint(spark, cached_rdd)


def row_size_bytes(df: DataFrame) -> Column:
    """Estimate each row's uncompressed size, measuring arrays and maps as strings."""
    return expr(_row_size_sql(df.schema, ""))


def _ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the SparkContext's checkpoint directory, setting it first if necessary."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not shared_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(TempFolder(spark, shared_dir or tempfile.gettempdir()).path)
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> TempFolder:
    folder = TempFolder(spark, shared_folder(spark))
    if scope := _current_scope.get():
        scope.callback(folder.remove)
    return folder


def _write_and_read_back(folder: TempFolder, df: DataFrame) -> DataFrame:
    df.write.parquet(path := f"{folder.path}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _row_size_sql(schema: StructType, prefix: str) -> str:
    terms = [f"{8 + 16 * len(schema)}L"]
    for field in schema:
        path = prefix + quoted(field.name)
        if isinstance(field.dataType, StructType):
            terms.append(_row_size_sql(field.dataType, f"{path}."))
        elif isinstance(field.dataType, (StringType, BinaryType, *NESTED_TYPES)):
            terms.append(f"coalesce(octet_length(cast({path} AS string)), 0)")
    return " + ".join(terms)
