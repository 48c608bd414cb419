"""Helpers for running Python functions on bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from funnelhouse.functions.columns import ColumnOrName
from funnelhouse.llm.texts import encode_utf8

_ROWS_PER_BATCH = 1_000


def apply_text_udf(
    func: Callable[[bytes], object], text: ColumnOrName, result_type: str
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes in an Arrow UDF, treating null as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return apply(encode_utf8(text))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator function that consumes and yields tuples.

    Spark caps the byte size of input batches. Output is flushed at least once per input batch, so
    long texts do not accumulate in memory.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_number = 0

        def iter_input_rows() -> Iterator[tuple]:
            nonlocal batch_number
            for batch in batches:
                batch_number += 1
                yield from _iter_tuples(batch)

        for _, results in groupby(func(iter_input_rows()), lambda _: batch_number):
            while chunk := list(islice(results, _ROWS_PER_BATCH)):
                yield record_batch(zip(*chunk, strict=True), arrow_schema)

    return df.mapInArrow(apply, schema)


def record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """Build an Arrow record batch from one sequence of values per schema field."""
    arrays = [
        pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _iter_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
        columns = batch.slice(start, _ROWS_PER_BATCH).columns
        yield from zip(*(column.to_pylist() for column in columns), strict=True)
