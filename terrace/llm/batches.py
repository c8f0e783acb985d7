"""Apply Python functions to whole texts in size-bounded Arrow batches, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from terrace.functions.values import named

BATCH_BYTES = 4 << 20


class BoundedCache(dict):
    """A memoization cache that bounds memory use by clearing itself when full."""

    def __init__(
        self,
        function: Callable[[Hashable], object],
        capacity: int = 500_000,
        longest_key: int = 64,
    ):
        self.function = function
        self.capacity = capacity
        self.longest_key = longest_key

    def __missing__(self, key: str | bytes) -> object:
        value = self.function(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value


def decoded(text: bytes) -> str:
    """Decode UTF-8, replacing invalid bytes (which Spark strings may contain) with U+FFFD."""
    return text.decode(errors="replace")


def _slice_batches(
    batches: Iterator[pa.RecordBatch], text_index: int, batch_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield row-aligned batch slices of about ``batch_bytes``, each with its texts. Null texts are treated as empty."""
    for batch in batches:
        texts = batch.column(text_index).cast(pa.large_binary()).fill_null(b"")
        sizes = pc.binary_length(texts).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // batch_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end], texts[start:end].to_pylist()


def map_text_batches(
    df: DataFrame,
    text_column: str,
    batch_fn: Callable[..., Iterable[tuple]],
    result_ddl: str,
    *,
    keep: Sequence[str],
    extras: Sequence[Column] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to the texts and return the ``keep`` columns followed by the ``result_ddl`` fields.

    ``batch_fn`` takes a list of UTF-8 texts, plus a list of values for each of ``extras``, and returns one tuple
    per text. A result field replaces any ``keep`` column with the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough_cols = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    input_cols = list(dict.fromkeys([*passthrough_cols, text_column]))
    input_df = df.select(*map(named, input_cols), *extras)
    output_schema = StructType(
        [*input_df.schema.fields[: len(passthrough_cols)], *result_schema]
    )
    output_cols = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _slice_batches(
            batches, input_cols.index(text_column), batch_bytes
        ):
            results = batch_fn(
                texts,
                *(extra.to_pylist() for extra in batch.columns[len(input_cols) :]),
            )
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*results), result_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_cols)], *arrays], names=output_cols
            )

    return _with_positional_names(input_df).mapInArrow(map_batches, output_schema)


def filter_by_text(
    df: DataFrame,
    text_column: str,
    predicate: Callable[[list[bytes]], Sequence[bool]],
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Filter rows with a batch ``predicate`` on their UTF-8 texts, returning matching rows unchanged."""
    column_names = df.columns

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _slice_batches(
            batches, column_names.index(text_column), batch_bytes
        ):
            yield batch.filter(pa.array(predicate(texts), pa.bool_())).rename_columns(
                column_names
            )

    return _with_positional_names(df).mapInArrow(filter_batches, df.schema)


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, since ``mapInArrow`` cannot resolve dotted or duplicate column names."""
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))
