"""Tables of vectors: which rows are usable, and their values as integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values of one numpy block.
BLOCK_VALUES = 1 << 21


def usable(table: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector isn't null or empty and holds finite entries only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return table.filter((F.size(vector) > 0) & finite)


def integer_blocks(batches: Iterator[pa.RecordBatch], vector: str, scale: int,
                   width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of ``batches`` with the floor of ``scale`` times each entry, a row for each vector."""
    rows = max(1, BLOCK_VALUES // width)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            block = batch.slice(at, rows)
            values = block.column(vector).flatten().to_numpy().astype(np.float64)
            if len(values) != width * block.num_rows:
                raise ValueError(f"all vectors must have {width} entries")
            floors = np.floor(scale * values)
            if np.abs(floors).max(initial=0) >= 2.0 ** 62:
                raise ValueError("an entry is too large for a 64-bit integer")
            yield block, floors.astype(np.int64).reshape(-1, width)


def width_of(table: DataFrame, vector: str) -> int:
    """The number of entries of the vectors; 0 for an empty table."""
    first = table.select(F.size(vector)).first()
    return first[0] if first else 0
