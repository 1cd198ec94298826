"""Streaming file sources and sinks that resume after any interruption without data loss or duplicates."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabulab.sources.files import (
    CSV_MULTILINE_CONF,
    csv_read_options,
    is_folder,
    is_parquet,
    escape_glob_path,
    read_latest_version,
    write_version,
)
from tabulab.sources.schemas import FREE_TEXT_TABLES, SCHEMAS

FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files arriving at ``path``, using the same format and schema as ``read_input``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # A non-glob path must be a folder, and partition discovery needs one. Convert a file path to a glob.
    source = path if is_folder(spark, path) else re.sub(r"([^/]+)/*\Z", r"{\1}", path)
    if is_parquet(path):
        return reader.parquet(source)
    # Future files cannot be scanned for embedded line breaks, so default multiline parsing by table.
    multi_line = spark.conf.get(CSV_MULTILINE_CONF, None) or table in FREE_TEXT_TABLES
    return reader.options(**csv_read_options(multi_line)).csv(source)


def write_stream_snapshots(
    agg_df: DataFrame, output: str, name: str, interval: str | None = None
) -> DataFrame:
    """Write a streaming aggregate as a new version of ``output/name`` after each micro-batch.

    ``read_latest_version`` always returns the latest complete snapshot. The aggregate is held in
    Spark's checkpointed state, so a replayed batch writes the same rows. Triggers at ``interval``
    until stopped; if no interval is given, processes the available files and returns.
    """

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        write_version(batch_df, output, name, batch_id)

    _run_streaming_query(
        agg_df.writeStream.outputMode("complete").foreachBatch(write_snapshot),
        output,
        name,
        interval,
    )
    latest_df = read_latest_version(agg_df.sparkSession, output, name)
    return (
        agg_df.sparkSession.createDataFrame([], agg_df.schema)
        if latest_df is None
        else latest_df
    )


def append_stream(
    rows: DataFrame, output: str, name: str, interval: str | None = None
) -> DataFrame:
    """Append each row to ``output/name`` exactly once, triggering as in ``write_stream_snapshots``."""
    # Spark ignores the sink's commit log when reading a glob path, which would duplicate retried rows.
    if escape_glob_path(output) != output:
        raise ValueError(
            f"The output folder {output} must not have any of the characters []{{}}*?\\."
        )
    writer = rows.writeStream.format("parquet").option("path", f"{output}/{name}")
    _run_streaming_query(writer, output, name, interval)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output}/{name}")


def _run_streaming_query(
    writer: DataStreamWriter, output: str, name: str, interval: str | None
) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{output}/{name}_checkpoint"
    )
    writer.start().awaitTermination()
