"""Join helpers that keep broadcasts bounded and hot keys spread out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The row count is checked with one small job (``limit(max_rows + 1)``),
    so a side that has grown past the bound falls back to a shuffle join
    instead of overloading every executor. Use it for dimension tables
    (vocabulary terms, relation names, prefixes) whose size is fixed by a
    vocabulary rather than by the data.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def hot_keys(df: DataFrame, key: str, hot_rows: int, max_hot_keys: int = 10_000) -> DataFrame | None:
    """Keys of ``df`` holding at least ``hot_rows`` rows, or None when there are none.

    One aggregation (partial counts inside each task, then one row per key)
    finds them. The set is returned for broadcast, so it holds the
    ``max_hot_keys`` largest keys at most; what further keys hold is a small
    share each, which Spark's adaptive skew handling splits.
    """
    hot = df.groupBy(key).count().filter(F.col("count") >= hot_rows)
    hot = hot.orderBy(F.desc("count"), key).limit(max_hot_keys).select(key)
    return None if hot.isEmpty() else F.broadcast(hot)


def split_hot_keys(big: DataFrame, small: DataFrame, key: str, hot: DataFrame | None) -> DataFrame:
    """Inner equi-join of ``big`` and ``small`` on ``key`` that tolerates skew.

    Rows of ``big`` whose key is in ``hot`` (see :func:`hot_keys`) are joined
    against a broadcast of the matching ``small`` rows, so a key holding a
    third of all rows is spread over every task that read it instead of
    landing on one reducer; the other keys go through an ordinary shuffle
    join. ``small`` must be unique on ``key`` so that its hot part is as
    small as the hot-key set.
    """
    if hot is None:
        return big.join(small, key)
    small_hot = F.broadcast(small.join(hot, key, "left_semi"))
    hot_part = big.join(hot, key, "left_semi").join(small_hot, key)
    cold_part = big.join(hot, key, "left_anti").join(small, key)
    return hot_part.unionByName(cold_part)
