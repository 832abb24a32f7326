"""Helpers for running vectorized NumPy and Arrow code in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from stockyard.llm.documents import to_utf8_bytes

_CHUNK_BYTES = 1 << 19


def map_texts(
    text: Column, func: Callable[[list[bytes]], Iterable], result_type: str
) -> Column:
    """Apply `func` to chunks of UTF-8 encoded texts in an Arrow UDF. It must return one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value for chunk in chunk_texts(texts) for value in func(chunk)], arrow_type
        )

    # Mark the UDF as nondeterministic so that the optimizer does not inline it into filters and evaluate it again.
    return arrow_udf(apply, spark_type).asNondeterministic()(to_utf8_bytes(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield each output batch as columns in `schema` order."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch([*columns], schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(apply, spark_schema)


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of `batch_size` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        table = pa.Table.from_batches(buffer)
        while len(table) >= batch_size:
            yield table[:batch_size]
            table = table[batch_size:]
        buffer = table.to_batches() if len(table) else []
    if buffer:
        yield pa.Table.from_batches(buffer)


def chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Group whole texts into chunks small enough for their intermediate arrays to fit in the CPU cache."""
    chunk, chunk_bytes = [], 0
    for text in texts:
        chunk.append(text.as_py())
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
