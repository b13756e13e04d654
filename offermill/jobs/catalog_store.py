"""Storage for a catalog's versions, change log and rejected records."""

from pyspark.sql import DataFrame, SparkSession

from offermill.operators import catalog
from offermill.operators.compaction import (
    categorical_report,
    downcast_integer_columns,
    with_categorical_metadata,
)
from offermill.operators.records import conform_to_schema
from offermill.schemas import CATALOG, CATALOG_CHANGES, CATALOG_CHUNKS, REJECTED_PAGES
from offermill.sources.parts import PartFolder


class CatalogStore:
    """Versioned catalog store. Each load adds a version; readers see the latest committed one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = PartFolder(spark, f"{folder}/catalog", CATALOG)
        self.rejected_pages = PartFolder(
            spark, f"{folder}/rejected_pages", REJECTED_PAGES
        )
        self.rejected_rows = PartFolder(
            spark, f"{folder}/rejected_rows", CATALOG_CHUNKS
        )
        self._changes = PartFolder(spark, f"{folder}/changes", CATALOG_CHANGES)

    def has_catalog(self) -> bool:
        """Return whether at least one version has been committed."""
        return bool(self.versions.finished())

    def read(self) -> DataFrame:
        """Read the current catalog, including its categorical column metadata."""
        return self.versions.read_last()

    def publish(self, offers: DataFrame, narrow: bool = False) -> DataFrame:
        """Validate ``offers``, tag its categorical columns and publish it as the current version.

        The input is scanned twice, so it should be materialized. A single aggregation over its
        string columns both checks that ``object_id`` is unique and detects categorical columns.
        With ``narrow``, each integer column is downcast to the smallest type that fits its values.
        """
        catalog.validate_schema(offers)
        column_stats = {
            row.column_name: row for row in categorical_report(offers).collect()
        }
        id_stats = column_stats["object_id"]
        if (
            n_duplicates := id_stats.n_rows
            - id_stats.n_uniques
            - min(id_stats.n_nulls, 1)
        ):
            raise catalog.InvalidCatalogError(
                f"{n_duplicates} rows repeat an object_id"
            )
        categorical_cols = {
            name for name, row in column_stats.items() if row.is_categorical
        }
        output_df = downcast_integer_columns(offers) if narrow else offers
        self.versions.write(with_categorical_metadata(output_df, categorical_cols))
        return self.read()

    def changes(self, version: int | None = None) -> DataFrame:
        """Return the offers added, updated or removed in a version (default: the current one).

        If the publishing job did not record the changes, they are computed by diffing against the
        previous version and then persisted.
        """
        version_paths = self.versions.finished()
        version = max(version_paths, default=0) if version is None else version
        if version not in version_paths:
            raise LookupError(f"the catalog has no version {version}")
        if version not in self._changes.finished():
            read_parquet = self.versions.spark.read.parquet
            previous_df = (
                read_parquet(version_paths[version - 1])
                if version
                else self.versions.read_paths([])
            )
            self.record_changes(
                catalog.diff_catalogs(
                    previous_df, read_parquet(version_paths[version])
                ),
                version,
            )
        return self._changes.read_paths([self._changes.finished()[version]])

    def record_changes(self, diff_df: DataFrame, version: int) -> None:
        """Persist the changed rows from :func:`catalog.diff_catalogs` for a published version."""
        changed_df = diff_df.where(diff_df["change_type"] != catalog.UNCHANGED)
        self._changes.write(conform_to_schema(changed_df, CATALOG_CHANGES), version)
