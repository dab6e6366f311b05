"""Class hierarchies: named subclass edges, subtree walks and closures.

Recursion is a semi-naive loop (:mod:`tessera.functions.fixpoint`): each
round joins only the pairs found in the previous round to the edge table,
so a closure costs one shuffle join per level of the hierarchy, and cycles
end the loop because no new pair appears.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.fixpoint import cut, semi_naive


def named_subclass_edges(axioms: DataFrame, sources: Iterable[str] | None = None) -> DataFrame:
    """Distinct ``(child, parent)`` from ``SubClassOf(A B)`` with both sides named."""
    edges = axioms.filter((F.col("kind") == "subclass") & (F.col("object_kind") == "iri"))
    if sources is not None:
        edges = edges.filter(F.col("source").isin(list(sources)))
    return edges.select(F.col("subject").alias("child"), F.col("object").alias("parent")).distinct()


def descendants(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Every node at or below the ``roots`` (one column ``node``).

    ``edges`` has ``child, parent``; ``roots`` has ``node``. The roots are
    part of the answer; cycles end the walk.
    """
    e = cut(edges.select("child", "parent"))

    def step(delta: DataFrame, _known: DataFrame) -> DataFrame:
        return delta.join(e, delta["node"] == e["parent"]).select(F.col("child").alias("node"))

    return semi_naive(roots.select("node").distinct(), step, ["node"])


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All ``(descendant, ancestor, depth)`` joined by a path of one or more edges.

    ``depth`` is the length of the shortest such path: the loop extends
    paths one edge per round, so the first round that reaches a pair gives
    its shortest length. A node is its own ancestor only on a cycle.
    """
    edges = cut(edges.select("child", "parent").distinct())
    e = edges.select(F.col("child").alias("mid"), F.col("parent").alias("ancestor"))
    seed = edges.select(
        F.col("child").alias("descendant"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth")
    )

    def step(delta: DataFrame, _known: DataFrame) -> DataFrame:
        return (
            delta.select("descendant", F.col("ancestor").alias("mid"), "depth")
            .join(e, "mid")
            .select("descendant", "ancestor", (F.col("depth") + 1).alias("depth"))
        )

    return semi_naive(seed, step, ["descendant", "ancestor"])


def closure_to(edges: DataFrame, tops: DataFrame) -> DataFrame:
    """``descendant, ancestor``: the pairs of :func:`transitive_closure` whose ancestor is a ``node`` of ``tops``.

    The walk goes down from the tops, so nothing is stored for classes that aren't below one.
    """
    edges = cut(edges.select("child", "parent").distinct())
    tops = tops.select(F.col("node").alias("parent")).distinct()
    seed = edges.join(tops, "parent", "left_semi").select(F.col("child").alias("descendant"), F.col("parent").alias("ancestor"))
    down = edges.select(F.col("child").alias("next"), F.col("parent").alias("descendant"))

    def step(delta: DataFrame, _known: DataFrame) -> DataFrame:
        return delta.join(down, "descendant").select(F.col("next").alias("descendant"), "ancestor")

    return semi_naive(seed, step, ["descendant", "ancestor"])
