"""Adding columns to a DataFrame by vectorised functions over Arrow columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

# Most bytes of a batch that Spark hands to a Python worker; it and its results are held several times over.
BATCH_BYTES = "4m"

# Gets one column of a batch; gives, for consecutive rows, their number and the new columns.
Added = Iterator[tuple[int, list[pa.Array]]]


def map_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` in batches small enough for long texts.  Sets the session's batch size."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        # Spark keeps the process for later tasks.  The system's pool also gives back what numpy has freed.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(run_and_release, schema)


def with_arrow_columns(df: DataFrame, column: str, added: str, start: Callable[[], Callable[[pa.Array], Added]],
                       keep_column: bool = True) -> DataFrame:
    """``df`` with the columns of schema string ``added``, computed from ``column``.

    ``start`` is called once per task and returns the function for its
    batches.  Existing columns with the new names are replaced.  With
    ``keep_column`` false, ``column`` itself is left out.
    """
    new = _parse_datatype_string(added)
    assert isinstance(new, StructType)
    kept = [c for c in df.columns if c not in new.names and (keep_column or c != column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            first = 0
            for n, columns in compute(batch.column(len(kept))):
                old = [batch.column(i).slice(first, n) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*old, *columns], names=[*kept, *new.names])
                first += n

    named = df.select(*[df[f"`{c}`"] for c in kept], df[f"`{column}`"].alias("_input"))
    return map_arrow(named, run, StructType([*(df.schema[c] for c in kept), *new.fields]))


def binary(data: bytes | np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes ``ends[i]`` to ``ends[i + 1]`` of ``data``."""
    offsets = np.asarray(ends, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())
