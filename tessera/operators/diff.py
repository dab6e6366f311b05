"""Merging graphs and diffing releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import config
from tessera.functions.arrays import empty_strings, sorted_set
from tessera.operators.template import STATEMENT_COLUMNS


def merge_graphs(*graphs: DataFrame) -> DataFrame:
    """Set union of statement tables."""
    out = graphs[0].select(*STATEMENT_COLUMNS)
    for g in graphs[1:]:
        out = out.unionByName(g.select(*STATEMENT_COLUMNS))
    return out.distinct()


def _labels(graph: DataFrame) -> DataFrame:
    return (
        graph.filter((F.col("kind") == "annotation") & (F.col("predicate") == config.RDFS_LABEL))
        .groupBy("subject")
        .agg(sorted_set("object").alias("label"))
    )


def release_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Statements only in ``new`` (added) or only in ``old`` (removed), with labels.

    Statements are compared as whole rows, nulls being equal, by grouping both releases
    once; each side's labels come from its own release. Both are read twice, so pass stored
    graphs.
    """
    sides = old.select(*STATEMENT_COLUMNS, F.lit(False).alias("is_new")).unionByName(
        new.select(*STATEMENT_COLUMNS, F.lit(True).alias("is_new")))
    changed = sides.groupBy(*STATEMENT_COLUMNS).agg(F.min("is_new").alias("is_new"), F.max("is_new").alias("in_new"))
    changed = changed.filter(F.col("is_new") == F.col("in_new")).drop("in_new")
    labels = _labels(old).withColumn("is_new", F.lit(False)).unionByName(_labels(new).withColumn("is_new", F.lit(True)))
    return changed.join(labels, ["subject", "is_new"], "left").select(
        F.when(F.col("is_new"), "added").otherwise("removed").alias("change"),
        *STATEMENT_COLUMNS, F.coalesce("label", empty_strings()).alias("label"))
