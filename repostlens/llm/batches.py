"""Run per-text Python work inside Spark tasks, over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Text held as Python strings at a time, so a batch of very long texts stays small.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts add up to about ``size`` bytes."""
    per_row = max(1, batch.column(column).nbytes // max(1, batch.num_rows))
    step = max(1, size // per_row)
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def add_text_columns(df: DataFrame, column: str, fields: Sequence[T.StructField],
                     start: Callable[[], Callable[[list[str]], Sequence]],
                     keep: Sequence[str] | None = None) -> DataFrame:
    """Add columns computed from the text in ``column``.

    ``start`` runs once per task and returns a function from a list of texts to
    one list of values per field. A null text counts as empty. ``keep`` names the
    input columns to pass on (default: all); an input column with the name of a
    new one is replaced.
    """
    new = {field.name for field in fields}
    kept = [name for name in (df.columns if keep is None else keep) if name not in new]
    schema = T.StructType([df.schema[name] for name in kept] + list(fields))
    added = to_arrow_schema(T.StructType(list(fields)))

    # The text is sent to Python once, be it passed on or not.
    at, first = (kept.index(column), 0) if column in kept else (0, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, at):
                values = work([text or "" for text in part.column(at).to_pylist()])
                arrays = [part.column(i) for i in range(first, first + len(kept))]
                arrays += [pa.array(v, type=f.type) for v, f in zip(values, added)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    source = df.select(*([] if column in kept else [df[column].alias("_text")]), *[df[name] for name in kept])
    return source.mapInArrow(run, schema)
