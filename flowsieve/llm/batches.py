"""Run NumPy code over a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from flowsieve.llm.columns import whole_text
from flowsieve.session import ship_package

# Intermediate arrays use dozens of bytes per byte of text and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Values = pa.Array | np.ndarray | list
Columns = Sequence[Values]
TextFunction = Callable[[pa.Array], Values]
"""A vectorized function that returns one result per input text."""


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size in bytes, unless already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices covering up to ``max_bytes`` of text each. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        limit = (end_offsets[start - 1] if start else 0) + max_bytes
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` of the text column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch.column(column))
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by an integer key into one batch per key."""
    current_group: list[pa.RecordBatch] = []
    last_key = None
    for batch in batches:
        keys, starts, counts = np.unique(
            batch.column(key).to_numpy(), return_index=True, return_counts=True
        )
        for value, start, count in zip(keys.tolist(), starts.tolist(), counts.tolist()):
            if current_group and value != last_key:
                yield pa.concat_batches(current_group)
                current_group = []
            current_group.append(batch.slice(start, count))
            last_key = value
    if current_group:
        yield pa.concat_batches(current_group)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in schema order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _as_array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(to_record_batches, schema)


def apply_in_slices(
    func: TextFunction, texts: pa.Array, result_type: pa.DataType
) -> pa.Array:
    """Apply a function to about ``SLICE_BYTES`` of text at a time."""
    results = [
        _as_array(func(texts[row_slice]), result_type)
        for row_slice in slice_by_bytes(texts)
    ]
    return pa.chunked_array(results, result_type).combine_chunks()


def make_non_inlined_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so Catalyst won't inline it into filters or expressions."""
    prepare_workers(spark)
    return arrow_udf(func, result_type).asNondeterministic()


def make_text_udf(
    spark: SparkSession, func: TextFunction, result_type: str
) -> Callable[[Column | str], Column]:
    """Wrap a vectorized text function as a UDF over a text column."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    udf = make_non_inlined_udf(
        spark, lambda texts: apply_in_slices(func, texts, arrow_type), result_type
    )
    return lambda column: udf(whole_text(column))


def _as_array(values: Values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
