"""Folders of immutable Parquet parts, the storage layer for all restartable jobs."""

import posixpath
import uuid
from collections.abc import Callable, Sequence
from itertools import batched, count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from offermill.sources.filesystem import glob

# Part numbers are zero-padded to this many digits. Each compaction tier drops the last digit.
_PART_NUMBER_DIGITS = 10
_PARTS_PER_MERGE = 10


class PartFolder:
    """Numbered Parquet parts, each visible only after it is committed.

    Every write attempt goes to a new subfolder and is committed once Spark adds the ``_SUCCESS``
    marker. Readers therefore never see partial output from an interrupted job, and nothing is
    ever overwritten or deleted. A folder supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def finished(self, prefix: str = "") -> dict[int, str]:
        """Map committed part numbers to paths, optionally filtered by zero-padded number prefix."""
        folders = map(
            posixpath.dirname, glob(self.spark, f"{self.path}/part-{prefix}*/_SUCCESS")
        )
        return {
            int(posixpath.basename(folder).split("-")[1]): folder for folder in folders
        }

    def finished_from(self, start: int) -> list[str]:
        """Return committed part paths from ``start`` up to the first gap, listing ten at a time."""
        paths, listed_parts = [], {}
        for number in count(start):
            if number == start or number % 10 == 0:
                listed_parts = self.finished(f"{number:0{_PART_NUMBER_DIGITS}d}"[:-1])
            if number not in listed_parts:
                return paths
            paths.append(listed_parts[number])

    def last_number(self) -> int:
        """Return the highest committed part number, or -1 if there is none."""
        return max(self.finished(), default=-1)

    def write(self, df: DataFrame, number: int | None = None) -> bool:
        """Write a part, by default the next one. Skip it and return False if already committed."""
        if number is None:
            number = self.last_number() + 1
        part_prefix = f"{self.path}/part-{number:0{_PART_NUMBER_DIGITS}d}"
        if glob(self.spark, f"{part_prefix}-*/_SUCCESS"):
            return False
        writer = self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{part_prefix}-{uuid.uuid4().hex}")
        return True

    def read(self, after: int = -1) -> DataFrame:
        """Read all parts numbered above ``after``. Use this when parts are incremental."""
        return self.read_paths(
            [path for n, path in self.finished().items() if n > after]
        )

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the parts at ``paths``, or return an empty DataFrame if there are none."""
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._no_rows()
        )

    def read_last(self) -> DataFrame:
        """Read the latest part with its stored schema. Use this when parts are full snapshots."""
        committed = self.finished()
        return (
            self.spark.read.parquet(committed[max(committed)])
            if committed
            else self._no_rows()
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _no_rows(self) -> DataFrame:
        nulls = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*nulls).limit(0)


class TieredParts:
    """Parts numbered consecutively from 0, with tiered compaction to limit read amplification.

    Every ten parts are compacted into one part of the next tier. With n parts, a reader opens at
    most 9 log10(n) and each row is rewritten log10(n) times. ``merge`` may reduce rows, but must
    give the same result whether it is applied incrementally or to all rows at once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        folder_type: Callable[..., PartFolder] = PartFolder,
    ):
        self.parts = folder_type(spark, path, schema)
        self.merge = merge
        upper_tiers = (
            folder_type(spark, f"{path}.tiers/{n}", schema)
            for n in range(1, _PART_NUMBER_DIGITS)
        )
        self._tiers = [self.parts, *upper_tiers]

    def write(self, df: DataFrame, number: int) -> bool:
        """Write a part. If it is already committed, return False without evaluating ``df``."""
        is_new = self.parts.write(df, number)
        if (number + 1) % _PARTS_PER_MERGE == 0:
            self._merge_tiers()
        return is_new

    def next_number(self) -> int:
        """Return the next part number, which equals the count of committed parts."""
        start, paths = self._unmerged()[0]
        return start + len(paths)

    def paths(self) -> list[str]:
        """Return the smallest set of part paths, across all tiers, that covers every row."""
        return [path for _, tier_paths in self._unmerged() for path in tier_paths]

    def read(self) -> DataFrame:
        """Read all parts and merge their rows."""
        return self.merge(self.parts.read_paths(self.paths()))

    def superseded(self) -> list[str]:
        """Return the paths that :meth:`read` no longer needs, for use in retention cleanup."""
        tiers = zip(self._tiers, self._unmerged())
        return [
            p
            for tier, (start, _) in tiers
            for n, p in tier.finished().items()
            if n < start
        ]

    def _unmerged(self) -> list[tuple[int, list[str]]]:
        """Return each active tier's first uncompacted part number and its paths from there on."""
        n_tiers = 1 + len(glob(self.parts.spark, f"{self.parts.path}.tiers/*"))
        tiers, start = [], 0
        for tier in reversed(self._tiers[:n_tiers]):
            tiers.insert(0, (start, paths := tier.finished_from(start)))
            start = (start + len(paths)) * _PARTS_PER_MERGE
        return tiers

    def _merge_tiers(self) -> None:
        for level, next_tier in enumerate(self._tiers[1:]):
            start, paths = self._unmerged()[level]
            full_groups = [
                group
                for group in batched(paths, _PARTS_PER_MERGE)
                if len(group) == _PARTS_PER_MERGE
            ]
            if not full_groups:
                return
            for number, group in enumerate(
                full_groups, start=start // _PARTS_PER_MERGE
            ):
                next_tier.write(
                    self.merge(next_tier.read_paths(group)).hint("rebalance"), number
                )
