"""Arrow UDF helpers that pass texts to Python workers in size-bounded chunks."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filinglake.session import limit_arrow_batch_size
from filinglake.shipping import ship_library

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 8192

ColumnBatch = Mapping[str, Sequence | np.ndarray | pa.Array]


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Split ``texts`` into UTF-8 chunks that exceed ``max_bytes`` by at most one text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    weights = np.maximum(
        pc.binary_length(texts).to_numpy(), -(-max_bytes // CHUNK_ROWS)
    )
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // max_bytes, prepend=-1)
    )
    for start, stop in pairwise([*chunk_starts, len(texts)]):
        yield slice(start, stop), texts[start:stop].to_pylist()


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., ColumnBatch],
    schema_ddl: str,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct matching ``schema_ddl`` per text.

    ``func`` receives a chunk of texts and the matching rows of any extra columns, and returns the struct's fields.
    """
    _configure_session(spark)
    schema = arrow_schema(schema_ddl)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_cols = batch.flatten()
            results = [
                to_record_batch(
                    func(chunk, *(col[row_slice] for col in extra_cols)), schema
                ).to_struct_array()
                for row_slice, chunk in iter_text_chunks(texts, max_bytes)
            ]
            yield (
                pa.concat_arrays(results)
                if results
                else pa.array([], pa.struct(schema))
            )
        _release_memory()

    struct_udf = F.arrow_udf(apply, StructType.fromDDL(schema_ddl))
    return lambda *columns: struct_udf(F.struct(*columns))


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_rows: int = CHUNK_ROWS,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF of ``return_type`` that calls ``func`` on non-empty chunks of up to ``max_rows`` values."""
    _configure_session(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(batch[start : start + max_rows])
                for start in range(0, len(batch), max_rows)
            )

    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches, producing any number of rows matching ``schema_ddl``."""
    _configure_session(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (to_record_batch(columns, schema) for columns in func(batches))
        _release_memory()

    return df.mapInArrow(apply, schema_ddl)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterable[pa.RecordBatch]], ColumnBatch],
    schema_ddl: str,
) -> DataFrame:
    """Stream each ``key`` group's batches through ``func``, producing any number of rows matching ``schema_ddl``."""
    _configure_session(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(func(batches), schema)

    return df.groupBy(key).applyInArrow(apply, schema_ddl)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from a mapping of column names to lists or arrays."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def rows_to_columns(rows: Sequence[Mapping]) -> ColumnBatch:
    """Transpose a non-empty sequence of rows with the same keys into columns."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to the executors, and limit the Arrow batch size unless the user has configured it."""
    ship_library(spark)
    limit_arrow_batch_size(spark)


def _release_memory() -> None:
    """Release a finished task's memory to the OS. The Python worker is reused and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
