"""Analysis pipelines built from the operators and models.

Each study has cleaning rules, queries and one job that reads input files and writes to an output folder.
A query takes ``(spark, folder)``, where the folder holds the input tables as ``<name>.parquet``.
Queries that can be expressed in plain SQL have reference SQL in a ``sql`` folder next to their code.
"""

from pathlib import Path


def get_reference_sql() -> dict[str, str]:
    """Return the reference DuckDB SQL by query name. It reads from views named after the input tables."""
    files = sorted(Path(__file__).parents[1].glob("**/sql/*.sql"))
    return {file.stem: file.read_text("utf-8") for file in files}
