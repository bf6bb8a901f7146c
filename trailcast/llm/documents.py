"""Shared helpers for the corpus operators. A document table has ``doc_id``, ``text`` and optional extra columns.

Null text is always treated as empty. Ids may be null or duplicated, so rows are keyed by id and text hash.
Extra columns are nested in a single struct to avoid name collisions with intermediate columns.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from trailcast.functions import ColumnOrName

ColumnFunction = Callable[[ColumnOrName], Column]

_NULL_ID_SENTINEL = 2**63 - 1
# Number of values converted to Python objects at a time.
_SLICE_ROWS = 256


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def row_key() -> Column:
    """Build a key that identifies a row up to exact duplicates. Keys sort by ``doc_id``, nulls last."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def doc_id_from_key(key: Column) -> Column:
    return F.nullif(key["id"], F.lit(_NULL_ID_SENTINEL))


def nest_documents(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``doc`` struct and add the row ``key``."""
    return docs.select(F.struct("*").alias("doc"), row_key().alias("key"))


def unnest_documents(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add the given columns, replacing fields of the same name."""
    fields = {
        name.lower(): F.col("doc")[name].alias(name)
        for name in df.schema["doc"].dataType.names
    }
    return df.select(
        *(
            fields | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )


def slice_batches(batches: Iterable, max_rows: int = _SLICE_ROWS) -> Iterator:
    """Split Arrow arrays or record batches into slices of at most ``max_rows`` rows.

    Python workers are reused across tasks, so unused Arrow memory is released after each slice.
    """
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)
            pa.default_memory_pool().release_unused()


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_rows: int = _SLICE_ROWS
) -> ColumnFunction:
    """Create an Arrow UDF that processes ``max_rows`` values at a time, bounding memory regardless of batch size.

    The UDF is marked non-deterministic only to keep the optimiser from evaluating it more than once.
    """

    @F.arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, slice_batches(batches, max_rows))

    return map_slices.asNondeterministic()


def value_udf(func: Callable, return_type: str) -> ColumnFunction:
    """Wrap a scalar Python function in a ``sliced_udf``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return sliced_udf(
        lambda values: pa.array(list(map(func, values.to_pylist())), arrow_type),
        return_type,
    )
