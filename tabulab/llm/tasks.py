"""Helpers for running vectorized text functions in Spark tasks, in blocks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulab.functions.names import as_column
from tabulab.llm.arrays import slices_by_size

BLOCK_BYTES = 4 * 2**20


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for the operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def broadcast_factory(factory: Callable[[], object]) -> Callable[[], object]:
    """Broadcast a factory and return a getter that builds and caches the object once per Python worker.

    Whatever ``factory`` captures is copied to every executor, so its size must be bounded.
    """
    broadcast_state = SparkSession.active().sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> object:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
            del state["recipe"]
        return state["built"]

    return get_or_create


def apply_text_udf(
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    text: Column | str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply the function built by ``factory`` to blocks of texts. It must return one value per text."""
    get_function = broadcast_factory(factory)

    @F.arrow_udf(result_type)
    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slices_by_size(pc.binary_length(texts).to_numpy(), block_bytes):
                yield get_function()(texts[rows])

    return apply_to_blocks(sanitize_text(text))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in blocks of about ``block_bytes`` of ``text``, never splitting a text."""
    for batch in batches:
        for rows in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[rows]


def combine_counts(
    counts: Iterable[pa.Table], max_rows: int = 1_000_000
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's tables (map-side combine), summing column ``n`` grouped by all other columns."""

    def sum_by_key(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        keys = [name for name in tables[0].column_names if name != "n"]
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"}).to_batches()

    buffered = []
    for table in counts:
        buffered.append(table)
        if sum(map(len, buffered)) > max_rows:
            yield from sum_by_key(buffered)
            buffered = []
    if buffered:
        yield from sum_by_key(buffered)


def expand_struct(df: DataFrame, struct_col: Column, schema: str) -> DataFrame:
    """Add each field of a struct as a column. Spark still computes the struct only once."""
    return df.withColumns(
        {name: struct_col[name] for name in StructType.fromDDL(schema).names}
    )
