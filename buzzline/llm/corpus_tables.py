"""Tables of counts or sums over a whole corpus, small enough for memory whatever its size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzline.session import save_rows

#: Parts of a table that are added up separately, and tables added up in one task.
PARTS = 16
FAN_IN = 64


def corpus_table(rows: DataFrame, size: int, fill: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """Sum of one table of ``size`` numbers (a multiple of PARTS) over all rows.

    Every task lets ``fill`` add its batches to a table of its own; the tables are then
    added up in rounds of FAN_IN, so no task sees more than that many."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size)
        for batch in batches:
            fill(table, batch)
        run = np.full(PARTS, TaskContext.get().partitionId(), np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(run), pa.array(np.arange(PARTS, dtype=np.int32)),
             pa.array([part.tobytes() for part in np.split(table, PARTS)], pa.binary())], ["run", "part", "total"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(value.as_buffer(), np.float64) for value in group.column("total"))
        return pa.table({"run": group.column("run")[:1], "part": group.column("part")[:1],
                         "total": pa.array([total.tobytes()], pa.binary())})

    schema = "run int, part int, total binary"
    tables = save_rows(rows.mapInArrow(gather, schema))
    runs = (tables.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        tables = tables.withColumn("run", F.expr(f"run div {FAN_IN}").cast("int")).groupBy("run", "part").applyInArrow(add, schema)
        runs = -(-runs // FAN_IN)
    parts = sorted(tables.collect(), key=lambda r: r["part"])
    return np.concatenate([np.frombuffer(r["total"]) for r in parts]) if parts else np.zeros(size)
