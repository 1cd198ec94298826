"""Apply plain Python functions to columns as Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabulab.functions.names import as_column


def apply_scalar_udf(func: Callable, return_type: str, column: Column | str) -> Column:
    """Apply a single-argument function to a column, passing nulls as None.

    The function must be pure: it is called once per distinct value in a batch.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return pa.array(map(func, values.to_pylist()), arrow_type)
        encoded = values.dictionary_encode(null_encoding="encode")
        results = pa.array(map(func, encoded.dictionary.to_pylist()), arrow_type)
        return results.take(encoded.indices)

    return F.arrow_udf(apply, return_type)(as_column(column))


def apply_row_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply a function row by row. Nulls are passed as None, and nullable integers stay integers."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(values.to_pylist() for values in arrays)), arrow_type
        )

    return F.arrow_udf(apply, return_type)(*map(as_column, columns))
