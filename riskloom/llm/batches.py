"""Arrow plumbing shared by the operators that run Python on whole texts.

Every operator takes the columns it needs by name, so extra columns, also ones
named like an output, never reach it.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_batches(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str) -> DataFrame:
    """Map Arrow batches of ``df`` to rows of ``schema``.

    ``start`` runs once per task and returns the function that turns a batch into
    output columns, so that vocabularies and models are set up once, not per batch.
    Garbage is collected between batches only: texts leave many short-lived lists but no
    cycles, and each collection would go through all that a worker remembers."""
    spark_schema = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in batches:
            collecting = gc.isenabled()
            gc.disable()
            try:
                columns = convert(batch)
            finally:
                if collecting:
                    gc.enable()
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[field.name], type=field.type) for field in arrow], schema=arrow)

    return df.mapInArrow(run, spark_schema)


def map_sorted_groups(df: DataFrame, keys: list[str], order: list[str],
                      convert: Callable[[pa.Table, np.ndarray], dict], schema: str) -> DataFrame:
    """Map groups of equal ``keys`` to rows of ``schema`` without one call per group.

    Rows are shuffled and sorted by key. ``convert`` gets a table of whole groups and
    the offsets at which they start, followed by the table's length. A task holds one
    batch and its largest group, so callers bound the size of a group beforehand."""
    spark_schema = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(spark_schema)

    def starts(table: pa.Table) -> np.ndarray:
        changed = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
        for key in keys:
            values = table.column(key).to_numpy()
            changed |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(changed) + 1])

    def result(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        columns = convert(table, bounds)
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[field.name], type=field.type) for field in arrow], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            if held and all(held[-1].column(k)[-1] == batch.column(k)[-1] for k in keys):
                held.append(batch)  # the open group goes on through this whole batch
                continue
            table = pa.Table.from_batches([*held, batch])
            bounds = starts(table)
            if len(bounds) > 1:
                yield result(table.slice(0, bounds[-1]), bounds)
            held = table.slice(bounds[-1]).combine_chunks().to_batches()
        if held:
            table = pa.Table.from_batches(held)
            yield result(table, np.append(starts(table), table.num_rows))

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, spark_schema)
