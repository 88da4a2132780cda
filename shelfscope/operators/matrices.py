"""Sums of matrices that tasks compute from their rows.

Every task adds up its own rows in numpy and passes one matrix on. The matrices are then
added on the executors until a small, fixed number is left for the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "place long, part binary"


def sum_over_tasks(rows: DataFrame, work: Callable[[Iterator[pd.DataFrame]], np.ndarray], shape: tuple[int, ...],
                   tasks: int, fan_in: int = 16) -> np.ndarray:
    """The sum of ``work(batches)`` over all partitions of ``rows``.

    ``work`` returns an array of ``shape``, also for no batches. ``tasks``, the number of
    partitions, sets the number of rounds: each adds ``fan_in`` matrices to one, and at most
    ``fan_in`` reach the caller. Parts are added in the order of their partitions, so the same
    partitions always give the same sum to the last bit.
    """
    def compute(batches):
        part = np.asarray(work(batches), dtype=np.float64)
        yield pd.DataFrame({"place": [TaskContext.get().partitionId()], "part": [part.tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(int(np.prod(shape)))
        for part in group.sort_values("place")["part"]:
            total += np.frombuffer(part)
        return pd.DataFrame({"place": [int(group["place"].iloc[0]) // fan_in], "part": [total.tobytes()]})

    parts = rows.mapInPandas(compute, _SCHEMA)
    while tasks > fan_in:
        parts = parts.groupBy(F.floor(F.col("place") / fan_in)).applyInPandas(add, _SCHEMA)
        tasks = -(-tasks // fan_in)
    found = sorted((r.place, r.part) for r in parts.collect())
    return sum((np.frombuffer(part) for _, part in found), np.zeros(int(np.prod(shape)))).reshape(shape)
