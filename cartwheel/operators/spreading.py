"""Dealing rows over as many tasks as their number asks for."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

#: Rows that a task takes if it makes many more of each.
ROWS_PER_TASK = 100_000
#: Rows that a task takes if it only groups or sorts them.
PLAIN_ROWS_PER_TASK = 1_000_000


def spread_by(rows: DataFrame, keys: str | Sequence[str], at_most: int, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The rows, of which there are at most so many, with those of equal keys in one task.

    The number of tasks follows the number of rows, so that a task's memory doesn't
    grow with the table. Later groupings that contain the keys need no further shuffle.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(at_most / per_task))
    return rows.repartition(tasks, *([keys] if isinstance(keys, str) else keys))
