"""One array made of a whole table: each partition is summed up in an array, and the arrays are merged as a tree."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of partitions after each round of merging. Each number divides the one before it.
ROUNDS = (1024, 32, 1)


def merged(
    rows: DataFrame,
    summary: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None],
    merge: Callable[[list[np.ndarray]], np.ndarray],
    kind: type = np.float64,
) -> np.ndarray | None:
    """The flat array of ``kind`` that ``merge`` makes of the partitions' summaries, None if no partition has one.

    No task holds more than a few dozen arrays of an ordinary table, and only the last one reaches the driver.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = summary(batches)
        if state is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "state": [state.astype(kind).tobytes()]})

    def combined(table: pa.Table) -> pa.Table:
        state = merge([np.frombuffer(s, kind) for s in table["state"].to_pylist()])
        return pa.table({"part": table["part"][:1], "state": [state.astype(kind).tobytes()]})

    states = rows.mapInArrow(first, "part int, state binary")
    for groups in ROUNDS:
        states = states.groupBy(F.col("part") % groups).applyInArrow(combined, "part int, state binary")
    last = states.first()
    return np.frombuffer(last["state"], kind) if last else None


def added(states: list[np.ndarray]) -> np.ndarray:
    """The sum of arrays of one length."""
    return np.sum(states, axis=0)
