"""Iterate a DataFrame step until nothing new appears.

Recursive queries (transitive closure, subtree walks, module growth,
propagation of unsatisfiability) are written as semi-naive loops: each round
joins only the rows found in the previous round, removes what is already
known with an anti-join, and stops when the new set is empty. Every round
cuts the plan lineage with a reliable checkpoint, so plans stay small and a
lost executor only recomputes one round.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; the SparkContext is pointed at it
    when it has no checkpoint folder yet. A missing setting is an error:
    clusters must name a shared folder, and tests set one themselves.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    sc.setCheckpointDir(configured)
    return configured


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def semi_naive(
    seed: DataFrame,
    step: Callable[[DataFrame, DataFrame], DataFrame],
    key: list[str],
    checkpoint_every: int = 3,
    known: DataFrame | None = None,
) -> DataFrame:
    """Grow ``seed`` to a fixpoint.

    ``step(delta, known)`` returns candidate rows derived from the rows
    found in the previous round (``delta``); rows whose ``key`` columns are
    already known are dropped. Returns every row found, seed included.
    It ends when a round finds nothing new, which the anti-join ensures.
    ``known`` holds stored rows that an earlier loop found; they are part of
    the result, and only what ``seed`` adds to them is followed.

    Each round runs one job: the new rows are persisted and counted. Every
    ``checkpoint_every`` rounds the new rows are written to the reliable
    checkpoint folder instead, which cuts the lineage, so a lost executor
    recomputes at most a few rounds. The rounds before are then merged into
    one stored piece and released. Larger, older pieces are left alone, so a
    row is rewritten a logarithmic number of times and the plan stays small
    however many rounds there are.
    """
    pieces = [] if known is None else [(known.count(), known, False)]
    seed = seed.dropDuplicates(key)
    if known is not None:
        seed = seed.join(known.select(*key), key, "left_anti").select(*known.columns)
    delta = cut(seed)
    pieces.append((delta.count(), delta, False))
    for i in count(1):
        found = _union([df for _, df, _ in pieces])
        new = step(delta, found).dropDuplicates(key).join(found.select(*key), key, "left_anti")
        store = i % checkpoint_every == 0
        new = cut(new) if store else new.persist(StorageLevel.MEMORY_AND_DISK)
        rows = new.count()
        if not rows:
            return found
        if store:
            pieces = _merge_recent(pieces, key)
        pieces.append((rows, new, not store))
        delta = new


def _merge_recent(pieces: list[tuple[int, DataFrame, bool]], key: list[str]) -> list[tuple[int, DataFrame, bool]]:
    """Store the newest ``(rows, piece, persisted)`` entries as one, with older ones that are no larger."""
    pieces = list(pieces)
    recent, rows = [], 0
    while pieces and (pieces[-1][2] or pieces[-1][0] <= rows):
        recent.append(pieces.pop())
        rows += recent[-1][0]
    if recent:
        merged = cut(_union([df for _, df, _ in recent]).repartition(*key))
        for _, df, persisted in recent:
            if persisted:
                df.unpersist()
        pieces.append((rows, merged, False))
    return pieces


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
