"""The best rows for each of many queries, gathered tile by tile."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEAST = np.iinfo(np.int64).min
#: Tasks' answers to a query are first merged in so many groups, then all together.
GROUPS = 64


class BestRows:
    """For every query its ``k`` best rows so far: highest score first, equal scores by smaller id.

    What is held never exceeds ``k`` rows a query. A tile's row is dropped only if ``k``
    others have a higher score, so ties at the border are settled by id whatever order the
    tiles come in.
    """

    def __init__(self, queries: int, k: int):
        self.k = k
        self.floor = np.full(queries, _LEAST)
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in the scores (queries x rows) of a tile; only ``allowed`` entries count."""
        allowed = allowed & (scores >= self.floor[:, None])
        full = np.flatnonzero(allowed.sum(axis=1) > self.k)
        if len(full):
            own = np.where(allowed[full], scores[full], _LEAST)
            least = np.partition(own, -self.k, axis=1)[:, -self.k]
            allowed[full] &= scores[full] >= least[:, None]
        query, row = np.nonzero(allowed)
        if not len(query):
            return
        query = np.append(self.query, query)
        score = np.append(self.score, scores[query[len(self.query) :], row])
        id = np.append(self.id, ids[row])
        order = np.lexsort((id, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        order = order[keep]
        self.query, self.score, self.id = query[keep], score[order], id[order]
        last = place[keep] == self.k - 1
        self.floor[self.query[last]] = self.score[last]


def merge_best(found: DataFrame, k: int) -> DataFrame:
    """One ranking from the rows (query, id, score) of all tasks, with ``rank`` from 1."""
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    some = Window.partitionBy("query", "group").orderBy(*order)
    every = Window.partitionBy("query").orderBy(*order)
    found = found.withColumn("group", F.spark_partition_id() % GROUPS)
    found = found.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= k)
    return found.drop("group").withColumn("rank", F.row_number().over(every)).filter(F.col("rank") <= k)
