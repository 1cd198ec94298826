"""Helpers shared by the tests."""

from contextlib import contextmanager
from importlib import import_module
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pytest import approx

import tabulab
from tabulab.plans import get_reference_sql
from tabulab.sources.files import create_literal_df, load_table, table_path, write_csv

NAN, INF = float("nan"), float("inf")
NO_SUCCESS_FILES = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_shuffle_files(spark):
    """Return the names of the local session's shuffle data files."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file.name
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def table(spark, schema, *rows):
    """Create a DataFrame from row tuples. Single-column rows may be passed as bare values."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return create_literal_df(spark, tuples, schema)


def from_pandas(spark, pdf):
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def evaluate_expression(spark, expression, schema, *rows):
    """Evaluate a column expression on each row and return the results in input order."""
    return [row[0] for row in table(spark, schema, *rows).select(expression).collect()]


def collect_sorted(df):
    """Collect all rows as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is None, x) for x in row]
    )


def approx_row(*values, rel=1e-7):
    """Build an expected row whose floats are compared within a tolerance."""
    return tuple(
        approx(x, rel=rel, abs=rel / 100) if isinstance(x, float) else x for x in values
    )


def to_pandas(df, *sort_cols):
    """Collect all rows into a pandas DataFrame sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols)).reset_index(drop=True)


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir, query_name):
    """Run a query's reference SQL and return the result as a pandas DataFrame."""
    return run_sql(data_dir, get_reference_sql()[query_name]).to_pandas()


def read_pandas_table(data_dir, name):
    """Read an input table into a pandas DataFrame."""
    return pd.read_parquet(table_path(data_dir, name))


def export_csv(spark, data_dir, name, output_dir):
    """Export an input table to CSV and return the output path."""
    write_csv(load_table(spark, data_dir, name), str(output_dir), name)
    return f"{output_dir}/{name}"


def get_query_function(name):
    """Look up a query function in the package that contains the SQL file of the same name."""
    root = Path(tabulab.__file__).parent
    (package_dir,) = {file.parents[1] for file in root.glob(f"**/sql/{name}.sql")}
    package_name = ".".join(package_dir.relative_to(root.parent).parts)
    modules = [
        import_module(f"{package_name}.{file.stem}")
        for file in package_dir.glob("[a-z]*.py")
    ]
    return next(getattr(module, name) for module in modules if hasattr(module, name))


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-11, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [(a, b) for a, b in pairs if a != b][:5] == [], name
