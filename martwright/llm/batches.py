"""Helpers for applying NumPy code to a DataFrame in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.columns import named

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SLICE_BYTES = 1 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` on potentially large rows, replacing invalid UTF-8 in `text` with U+FFFD.

    Spark's default batches use several hundred MB of off-heap memory per task, so this lowers the
    session's batch size unless it has been set explicitly.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_OPTION, None) is None:
        conf.set(_BATCH_BYTES_OPTION, _BATCH_BYTES)
    if "text" in df.columns:
        df = df.withColumn("text", F.make_valid_utf8("text"))
    return df.mapInArrow(func, schema)


def slice_text_batches(
    batches: Batches, size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `size` bytes of `text`."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(lengths, dtype=np.int64) // size, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def with_computed_column(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., pa.Array | np.ndarray],
    output_ddl: str,
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add a column by applying `func` to `input_cols`, replacing any column of the same name.

    `output_ddl` declares the column as "name type". Spark cannot prune columns that pass through
    Python, so use `keep_cols` to select which existing columns to retain (all by default).
    """
    (output_field,) = StructType.fromDDL(output_ddl)
    requested_cols = df.columns if keep_cols is None else keep_cols
    passthrough_cols = [
        name for name in requested_cols if name.lower() != output_field.name
    ]
    selected_cols = list(dict.fromkeys([*passthrough_cols, *input_cols]))

    def append_column(batches: Batches) -> Batches:
        batches = (batch.rename_columns(selected_cols) for batch in batches)
        for batch in slice_text_batches(batches) if "text" in input_cols else batches:
            values = func(*[batch[name] for name in input_cols])
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, values],
                [*passthrough_cols, output_field.name],
            )

    # Alias passthrough columns because mapInArrow treats dots in names as struct field access.
    aliases = [
        name if name in input_cols else f"_{i}" for i, name in enumerate(selected_cols)
    ]
    fields = [df.schema.toNullable()[name] for name in passthrough_cols]
    input_df = df.select(*map(named, selected_cols)).toDF(*aliases)
    return map_batches(input_df, append_column, StructType([*fields, output_field]))
