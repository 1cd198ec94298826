"""Loaders for the corpus tables in a folder: ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.runtime import partition_count
from tabulab.sources.files import table_path


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one Parquet table from the folder, as stored."""
    return spark.read.parquet(table_path(folder, table))


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table with enough partitions to keep every core busy."""
    return ensure_min_partitions(load(spark, folder, "documents"))


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition stored documents if they have fewer partitions than cores; otherwise return them as is.

    Row order after a shuffle is nondeterministic. Partitions are sorted so that a task retried after
    executor loss forms the same text blocks as before.
    """
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    if partition_count(docs) >= num_cores:
        return docs
    sort_cols = [name for name in ("doc_id", "text") if name in docs.columns]
    return docs.repartition(num_cores).sortWithinPartitions(*sort_cols)


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
