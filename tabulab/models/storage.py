"""Model persistence: one Parquet table per model, with the settings in its schema metadata.

Each save atomically adds a new version, so jobs that are scoring with an older version are
unaffected.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession

from tabulab.sources.files import read_latest_version, write_version

# Increment this whenever the layout of a stored table or of its packed nodes changes.
FORMAT_VERSION = 2


def save_model(
    model_df: DataFrame, folder: str, name: str, kind: str, settings: dict
) -> None:
    """Save a model of the given ``kind`` as ``folder/name``. The settings must be JSON-serialisable."""
    metadata = {
        "kind": kind,
        "format": FORMAT_VERSION,
        "settings": json.dumps(settings),
    }
    write_version(
        model_df.withMetadata(model_df.columns[0], metadata),
        folder,
        name,
        time.time_ns(),
    )


def load_model(
    spark: SparkSession, folder: str, name: str, kind: str
) -> tuple[DataFrame, dict]:
    """Load the table and settings of the latest version saved as ``folder/name``."""
    model_df = read_latest_version(spark, folder, name)
    if model_df is None:
        raise FileNotFoundError(f"No model was saved as {folder}/{name}.")
    metadata = model_df.schema[0].metadata
    if (metadata.get("kind"), metadata.get("format")) != (kind, FORMAT_VERSION):
        raise ValueError(
            f"{folder}/{name} is not a {kind} model in format {FORMAT_VERSION}."
        )
    return model_df, json.loads(metadata["settings"])
