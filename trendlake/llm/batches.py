"""Helpers for running Python functions over Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from trendlake.shipping import ship_package

# Intermediate arrays are many times larger than the input text, so Spark's batches are split to this size first.
MAX_SLICE_BYTES = 2 << 20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited slices of a column.

    The UDF is marked non-deterministic only to stop Catalyst from re-evaluating it for a filter on its result.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, _split_batches(batches, MAX_SLICE_BYTES))

    ship_package(spark)
    return arrow_udf(process_batches, from_arrow_type(return_type)).asNondeterministic()


def make_row_udf(
    spark: SparkSession, func: Callable[[object], object], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Like ``make_batch_udf``, for a ``func`` that takes one value and is already vectorized within each text."""
    return make_batch_udf(
        spark,
        lambda values: pa.array(map(func, values.to_pylist()), return_type),
        return_type,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
    slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the size-limited Arrow batches of each partition. It may return any number of rows."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(_split_batches(batches, slice_bytes)),
        from_arrow_schema(schema),
    )


def to_record_batch(records: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(schema)))


def _split_batches(batches: Iterable[Batch], max_bytes: int) -> Iterator[Batch]:
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            middle = len(batch) // 2
            yield from _split_batches((batch[:middle], batch[middle:]), max_bytes)
        elif len(batch):
            yield batch
