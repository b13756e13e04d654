"""A hash-bucketed key index for a growing table, so small batches read only matching buckets."""

import math
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from offermill.sources.filesystem import exists, glob
from offermill.sources.parts import PartFolder, TieredParts

KEYS_PER_BUCKET = 20_000

# Number of hash slots, which also bounds the distinct slots collected per batch. Each part's bucket
# count is a power of two that divides it, so a batch's slots determine its buckets in every part.
N_SLOTS = 2**18


class KeyIndex:
    """An index of selected source columns, compacted into tiers and bucketed by the first column.

    Each part's bucket count targets ``KEYS_PER_BUCKET`` keys per bucket. A key lookup therefore
    reads one bucket from each of O(log n) parts, regardless of the number of keys. The index is
    derived from its source, so the next call recovers from a crash between the two writes.
    """

    def __init__(self, source: PartFolder, schema: StructType):
        self._source, self._key = source, schema.names[0]
        factory = partial(_BucketedParts, key=self._key)
        self._tiers = TieredParts(
            source.spark, f"{source.path}.keys", schema, folder_type=factory
        )

    def catch_up(self) -> int:
        """Index any new source parts and return the total number of source parts."""
        start = self._tiers.next_number()
        for part_number, path in enumerate(
            paths := self._source.finished_from(start), start=start
        ):
            keys = self._source.read_paths([path]).select(
                self._tiers.parts.schema.names
            )
            self._tiers.write(keys, part_number)
        return start + len(paths)

    def slots(self) -> Column:
        """Return an aggregate that collects the key's distinct hash slots for :meth:`read`."""
        return collect_set(_bucket_id(self._key, N_SLOTS))

    def read(self, slots: Collection[int] | None = None) -> DataFrame:
        """Read all indexed rows or, given ``slots``, a superset of the rows in those slots."""
        self.catch_up()
        paths = self._tiers.paths()
        if slots is not None:
            paths = [bucket for part in paths for bucket in self._buckets(part, slots)]
        return self._tiers.parts.read_paths(paths)

    def _buckets(self, part_path: str, slots: Collection[int]) -> list[str]:
        """Return the paths in a part that cover ``slots``, without listing its other buckets."""
        spark = self._source.spark
        for folder in glob(spark, f"{part_path}/n_buckets=*"):
            n_buckets = int(folder.rpartition("=")[2])
            bucket_paths = {f"{folder}/bucket={slot % n_buckets}" for slot in slots}
            if 2 * len(bucket_paths) <= n_buckets:
                return [path for path in sorted(bucket_paths) if exists(spark, path)]
        return [part_path]


class _BucketedParts(PartFolder):
    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        super().__init__(spark, path, schema)
        self._key = key

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else super().read_paths(paths)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        target_buckets = max(math.ceil(df.count() / KEYS_PER_BUCKET), 1)
        n_buckets = min(2 ** (target_buckets - 1).bit_length(), N_SLOTS)
        partition_cols = {
            "n_buckets": lit(n_buckets),
            "bucket": _bucket_id(self._key, n_buckets),
        }
        return (
            df.withColumns(partition_cols)
            .hint("rebalance", "bucket")
            .write.partitionBy(*partition_cols)
        )


def _bucket_id(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), n_buckets)
