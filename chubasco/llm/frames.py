"""DataFrame and Arrow helpers for processing document text in batches and adding the results as new columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    nullif,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chubasco.llm.words import find_run_starts

# Sized so that the per-word arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 2**19

DOCUMENT_KEY = ["order", "version"]
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_NULL_ID_SENTINEL = 2**63 - 1
_ROWS_PER_BATCH = 1024


def document_key() -> list[Column]:
    """Return the non-null composite document key: `order` (the id, nulls last) and `version` (a hash of the text)."""
    order = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return [order.alias("order"), xxhash64("text").alias("version")]


def doc_id_from_order(order_col: str) -> Column:
    """Recover the document id from `order_col`, mapping the sentinel back to null."""
    return nullif(col(order_col), lit(_NULL_ID_SENTINEL))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column, replacing any column with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_by_document_key(
    docs: DataFrame, attributes_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join `attributes_df` to `docs` on the document key, as the struct `output_col` (null if unmatched)."""
    key_col = unique_column_name(docs, f"{output_col}_key")
    values = F.struct(
        *(column for column in attributes_df.columns if column not in DOCUMENT_KEY)
    )
    attributes_df = attributes_df.select(
        F.struct(*DOCUMENT_KEY).alias(key_col), values.alias(output_col)
    )
    order, version = document_key()
    return docs.join(
        attributes_df,
        (order == attributes_df[key_col].order)
        & (version == attributes_df[key_col].version),
        "left",
    ).drop(key_col)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each smaller than `slice_bytes` excluding its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 256
    starts = find_run_starts((np.cumsum(lengths) - lengths) // slice_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Iterable[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays. NumPy uint64 hashes are reinterpreted as int64."""
    signed_columns = (
        c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c
        for c in columns
    )
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(signed_columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def make_text_udf(
    func: Callable[..., Sequence[Any]], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct. `func` maps arrays of texts and extra arguments to its fields."""
    output_schema = arrow_schema(schema)

    def evaluate(texts: pa.Array, *args: pa.Array) -> pa.Array:
        results = (
            func(texts[text_slice], *(arg[text_slice] for arg in args))
            for text_slice in iter_text_slices(texts)
        )
        return pa.concat_arrays(
            [
                to_record_batch(result, output_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF as nondeterministic so that filtering on one field does not make Spark evaluate it twice.
    return arrow_udf(evaluate, StructType.fromDDL(schema)).asNondeterministic()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map `df` to rows of `schema`. `func` maps a batch with about `slice_bytes` of `text` to output columns."""
    output_schema = arrow_schema(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], slice_bytes):
                yield to_record_batch(func(batch[text_slice]), output_schema)

    return df.mapInArrow(evaluate, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[list[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Group by `key` and flat-map each group with `func`, with low per-group overhead. Callers must bound group size."""
    output_schema = arrow_schema(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter(key)
        )
        for results in batched(
            (row for _, group in groups for row in func(list(group))), _ROWS_PER_BATCH
        ):
            yield to_record_batch(zip(*results), output_schema)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(evaluate, schema)


class _PickleByValueWrapper:
    """Serialises a value along with the classes it needs from this package. Unpickles to the value itself."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size so it is sent once per worker instead of with every task."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))
