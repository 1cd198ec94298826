"""Readers and writers for Parquet and for CSV with headers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulab.runtime import run_concurrently, new_scratch_path
from tabulab.sources.schemas import FREE_TEXT_TABLES, SCHEMAS

# RFC 4180: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the size of each output file.
_CSV_ROWS_PER_FILE = 2_000_000
# Set to true or false to override multiline detection for all inputs.
CSV_MULTILINE_CONF = "spark.tabulab.csvMultiLine"
# _COMMITTED marks a version as complete. Legacy versions have only Hadoop's optional _SUCCESS marker.
_COMMIT_MARKERS = ("_COMMITTED", "_SUCCESS")
# Marks a folder as written by ``write_csv``, which never produces unbalanced quotes.
_EXPORT_MARKER = "_EXPORTED"


def table_path(folder: str, table: str) -> str:
    """Return the path of the named Parquet table in ``folder``."""
    return f"{folder}/{table}.parquet"


def load_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load an input table from a folder of Parquet tables."""
    return read_input(spark, table_path(folder, table), table)


def is_parquet(path: str) -> bool:
    """Return whether a file or folder path has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def read_input(
    spark: SparkSession, path: str, table: str, schema: str | None = None
) -> DataFrame:
    """Read a table with the given or declared schema, as Parquet for ``.parquet`` paths and CSV otherwise."""
    schema = schema or SCHEMAS[table]
    if is_parquet(path):
        return spark.read.schema(schema).parquet(path)
    return read_csv(spark, path, schema, free_text=table in FREE_TEXT_TABLES)


def read_and_stage_input(
    spark: SparkSession, path: str, table: str, schema: str | None = None
) -> DataFrame:
    """Like ``read_input``, for jobs that scan the table many times.

    CSV is parsed once and staged as Parquet, so later scans benefit from column pruning.
    """
    df = read_input(spark, path, table, schema)
    return df if is_parquet(path) else stage_columnar(df)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    free_text: bool = False,
    **options: str,
) -> DataFrame:
    """Read a CSV file or folder with headers. Empty fields are null; the schema is inferred if omitted.

    Fails on a header that does not match the schema, a line with the wrong number of fields, or an
    unparseable value. By default each line is one record, so an unbalanced quote corrupts only its
    own line and files remain splittable. Multiline values are detected only if ``free_text`` is set
    or the folder was written by ``write_csv``.
    """
    fs, marker = _get_hadoop_fs(spark, f"{path}/{_EXPORT_MARKER}")
    may_be_multiline = free_text or fs.exists(marker)
    multi_line = spark.conf.get(CSV_MULTILINE_CONF, None) or (
        may_be_multiline and _has_multiline_values(spark, path)
    )
    reader = spark.read.options(**csv_read_options(multi_line) | options)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def csv_read_options(multi_line: bool | str) -> dict[str, str]:
    """Return the batch and streaming reader options that match the output of ``write_csv``."""
    return CSV_DIALECT | {
        "multiLine": str(multi_line),
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "positiveInf": "Infinity",
        "negativeInf": "-Infinity",
    }


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write CSV files with headers to ``folder/name``, overwriting any previous run, and read them back."""
    path = _claim_table_path(df.sparkSession, folder, name)
    writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
    writer.mode("overwrite").csv(path)
    fs, marker = _get_hadoop_fs(df.sparkSession, f"{path}/{_EXPORT_MARKER}")
    fs.createNewFile(marker)
    reader = df.sparkSession.read.options(
        **csv_read_options("string" in dict(df.dtypes).values())
    )
    return reader.csv(escape_glob_path(path), schema=df.schema.toNullable())


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table to ``folder/name``, overwriting any previous run, and read it back."""
    path = _claim_table_path(df.sparkSession, folder, name)
    writer = df.write
    if partition_by:
        # Rebalance to avoid many small files per partition while still splitting skewed partitions.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by ``write_table`` in this or an earlier session."""
    return spark.read.parquet(escape_glob_path(f"{folder}/{name}"))


def stage_columnar(df: DataFrame) -> DataFrame:
    """Like ``stage``, but write Parquet to allow column pruning. The files are deleted when Spark exits."""
    folder = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(folder)
    fs, hadoop_path = _get_hadoop_fs(df.sparkSession, folder)
    fs.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(folder))


def write_version(df: DataFrame, folder: str, name: str, version: int) -> None:
    """Write a full snapshot as a new table version. Readers see the previous one until it is committed."""
    path = f"{folder}/{name}/{version:012d}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    fs, marker = _get_hadoop_fs(df.sparkSession, f"{path}/{_COMMIT_MARKERS[0]}")
    fs.createNewFile(marker)


def read_latest_version(
    spark: SparkSession, folder: str, name: str
) -> DataFrame | None:
    """Read the latest committed version of a table, or return None if there is none."""
    fs, pattern = _get_hadoop_fs(spark, escape_glob_path(f"{folder}/{name}") + "/*")
    sorted_statuses = fs.globStatus(pattern) or []
    for index in reversed(range(len(sorted_statuses))):
        path = sorted_statuses[index].getPath()
        if any(fs.exists(path.suffix(f"/{marker}")) for marker in _COMMIT_MARKERS):
            return spark.read.parquet(escape_glob_path(path.toString()))
    return None


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat a name such as ``run[1]`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder rather than a file or a glob pattern."""
    fs, hadoop_path = _get_hadoop_fs(spark, path)
    return fs.isDirectory(hadoop_path)


def write_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, and return the written tables by name."""

    def write_report(name: str) -> DataFrame:
        return write_table(reports[name](), folder, name)

    return dict(
        zip(
            reports,
            run_concurrently(spark, (partial(write_report, name) for name in reports)),
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so no Python tasks run."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Detect multiline values, whose first and last lines each contain an odd number of quotes.

    Returns False if any file has an odd number of such lines: it contains an unclosed quote, which
    would consume the rest of the file in multiline mode.
    """
    quote_count = "octet_length(value) - octet_length(replace(value, '\"'))"
    unbalanced_counts = (
        spark.read.text(path)
        .where(f"({quote_count}) % 2 = 1")
        .groupBy("_metadata.file_path")
        .count()
    )
    return bool(
        unbalanced_counts.select(F.bool_and(F.col("count") % 2 == 0)).first()[0]
    )


def _claim_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table path that is safe to overwrite: either new or previously written by this library.

    The ownership marker is created before the write and stored outside the table, so an interrupted
    run can be retried.
    """
    path = f"{folder}/{name}"
    fs, marker = _get_hadoop_fs(spark, f"{folder}/_tabulab/{name}")
    if not fs.exists(marker):
        if fs.exists(_get_hadoop_fs(spark, path)[1]):
            raise FileExistsError(f"{path} exists and was not written by this library.")
        fs.createNewFile(marker)
    return path


def _get_hadoop_fs(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``.

    PySpark has no public API for these, so its version is pinned.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
