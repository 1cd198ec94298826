"""Utilities for Spark sessions, checkpointing to shared storage and running concurrent jobs."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_folder_lock = threading.Lock()


def build_session(
    app_name: str, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works without them."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state grows with the input, so keep it off the executor heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (overrides or {})
    )
    return builder.getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster."
                )
            folder = tempfile.mkdtemp(prefix="tabulab-")
        if urlparse(folder).path.rstrip("/") + "/" not in (sc.getCheckpointDir() or ""):
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for the files of a single run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with ``stage``, then delete the shuffle files created while computing it."""
    with _with_shuffle_cleanup(df) as df_copy:
        return stage(df_copy)


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a small result as an Arrow table, then delete the shuffle files created while computing it."""
    with _with_shuffle_cleanup(df) as df_copy:
        return df_copy.toArrow()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context for repeated reads, such as those of an iterative fit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def partition_count(staged_df: DataFrame) -> int:
    """Return the number of partitions in a staged DataFrame, which is the number of tasks per scan."""
    return staged_df.rdd.getNumPartitions()


def target_partition_count(spark: SparkSession) -> int:
    """Return a partition count that fully utilises the cluster for small but compute-heavy rows.

    Spark sizes shuffle partitions by bytes, so it would coalesce such rows into a few tasks.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def _with_shuffle_cleanup(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a copy of ``df`` with its own shuffle dependencies, and clean them up afterwards.

    Spark would otherwise keep the shuffle files until the dependencies are garbage collected.
    """
    yield (df_copy := df.select("*"))
    df_copy.rdd.cleanShuffleDependencies(blocking=True)
