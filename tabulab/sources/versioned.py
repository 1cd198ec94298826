"""A partitioned Parquet table with atomic partition replacement and idempotent merges."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.runtime import stage
from tabulab.sources.files import (
    is_folder,
    escape_glob_path,
    create_literal_df,
    read_latest_version,
    write_version,
)

_MANIFEST_SCHEMA = (
    "version int, delivery string, folder string, partitions array<string>"
)


@dataclass(frozen=True)
class VersionedTable:
    """A copy-on-write table: each merge writes affected partitions to a new folder, then a new manifest.

    A manifest is a single file with one entry per delivery (input batch), listing the partitions
    still active in that delivery's folder. Readers only need the latest manifest, so an interrupted
    merge is invisible and safe to retry, and older manifests may expire. Data is never overwritten
    or deleted. The table is empty until the first merge. Concurrent writers are not supported, and
    the partition column must be a non-null, low-cardinality date or integer, such as a month.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._current(self._manifest())

    def merge(
        self,
        delivery_id: str,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> bool:
        """Upsert ``rows`` and return True, or return False if ``delivery_id`` was already merged.

        ``rows`` must have one row per key. ``merge_fn`` reduces existing and new rows to one row per key.
        """
        manifest = self._manifest()
        version, already_merged = manifest.agg(
            F.count("*"), F.count_if(F.col("delivery") == delivery_id)
        ).first()
        if already_merged:
            return False
        partition_col = F.col(self.partition_column).cast("string").alias("part")
        rows = stage(rows)
        affected_partitions = [
            row.part for row in rows.select(partition_col).distinct().collect()
        ]
        if version:
            rows = merge_fn(
                self._current(manifest, affected_partitions).unionByName(rows)
            )
        folder = f"data/{version}-{uuid.uuid4().hex}"
        writer = rows.select("*", partition_col).hint("rebalance", "part").write
        writer.partitionBy("part").parquet(f"{self.path}/{folder}")
        unaffected_partitions = F.filter(
            "partitions", lambda part: ~part.isin(affected_partitions)
        )
        entry = create_literal_df(
            self.spark,
            [(version, delivery_id, folder, affected_partitions)],
            _MANIFEST_SCHEMA,
        )
        new_manifest = manifest.withColumn(
            "partitions", unaffected_partitions
        ).unionByName(entry)
        write_version(new_manifest.coalesce(1), self.path, "manifest", version)
        return True

    def _manifest(self) -> DataFrame:
        if (
            latest_manifest := read_latest_version(self.spark, self.path, "manifest")
        ) is not None:
            return latest_manifest
        # Legacy tables that predate manifests store the same entries in a log, one file per entry.
        if is_folder(self.spark, f"{self.path}/log"):
            return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
                escape_glob_path(f"{self.path}/log")
            )
        return create_literal_df(self.spark, [], _MANIFEST_SCHEMA)

    def _current(
        self, manifest: DataFrame, only: Collection[str] | None = None
    ) -> DataFrame:
        active_entries = sorted(
            manifest.filter("size(partitions) > 0").collect(),
            key=lambda entry: entry.version,
        )
        folder_by_partition = {
            part: entry.folder for entry in active_entries for part in entry.partitions
        }
        paths = [
            escape_glob_path(f"{self.path}/{folder}/part={part}")
            for part, folder in folder_by_partition.items()
            if only is None or part in only
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
