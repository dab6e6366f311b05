"""Mix a corpus's sources to target weights by repeating documents a Poisson number of times.

A source's repetition rate is its target amount of text over its actual amount.
Each document draws its number of copies from a Poisson distribution with that
mean, by inverting the distribution at a hash of the document and a seed. So the
draw needs no coordination, is the same on every run and survives a repeated task,
and every source meets its target in expectation without a document being cut.
Copies are then dealt out over the whole output in random order. All of it is
column expressions: nothing leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import free_name, row_key, stage

#: Largest mean of one draw. A higher rate is the sum of several draws, which is Poisson again.
DRAW_MEAN = 32
#: Counts that one draw can reach; more has a probability below 1e-30 at the largest mean.
DRAW_TOP = 128


def repetition_rates(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    weights: dict[str, float] | None = None,
    flatten: float = 0.7,
    size: float = 1.0,
) -> DataFrame:
    """Mean copies per document for every source: (``source``, ``rate``).

    ``weights`` gives each source's share of the mix (any positive scale; sources
    it leaves out get nothing). Without it, shares follow each source's amount of
    text to the power ``flatten``, which lifts small sources over large ones. The
    mix has ``size`` times the text of the corpus. Null is a source like any other,
    named by the key None. A source without any text gets rate 1.
    """
    amounts = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("double")).alias("bytes")
    )
    if weights is None:
        amounts = amounts.withColumn("weight", F.pow("bytes", F.lit(flatten)))
    else:
        rows = [(k, float(v)) for k, v in weights.items()]
        given = docs.sparkSession.createDataFrame(rows, "name string, weight double")
        amounts = amounts.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
        amounts = amounts.fillna({"weight": 0.0})
    # Weights of sources that the corpus lacks don't count towards the total.
    totals = amounts.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight")).first()
    whole, share = totals.all_bytes or 0.0, totals.all_weight or 1.0
    rate = F.col("weight") / F.lit(share) * F.lit(size * whole) / F.col("bytes")
    return amounts.select("source", F.when(F.col("bytes") > 0, rate).otherwise(1.0).alias("rate"))


def _uniform(*parts: Column) -> Column:
    """A number strictly between 0 and 1 from a hash of the parts."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def _distribution(mean: Column) -> Column:
    """P(copies <= j) for j = 0, 1, ... of a Poisson distribution."""
    log_factorials = F.array(*[F.lit(math.lgamma(j + 1)) for j in range(DRAW_TOP + 1)])
    chances = F.transform(log_factorials, lambda f, j: F.exp(j * F.log(mean) - mean - f))
    return F.transform(chances, lambda _, j: F.aggregate(F.slice(chances, 1, j + 1), F.lit(0.0), lambda a, b: a + b))


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, source: str = "source", id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Repeat each document a Poisson number of times and shuffle all copies.

    ``rates`` holds the mean copies per source, as from :func:`repetition_rates`.
    Returns the columns of ``docs`` and ``copy_no`` (1, 2, ...; with underscores
    behind it if ``docs`` has such a column). Rows that agree in id and text draw the
    same number; null and empty texts are repeated like others; a rate of 0, or a
    source that ``rates`` lacks, gives no copies. Rows stand in random order, within
    and across partitions.
    """
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / DRAW_MEAN)).cast("int")
    table = stage(
        rates.filter("rate > 0").select("source", draws.alias("draws"), _distribution(F.col("rate") / draws).alias("upto")),
        "repetition-rates",
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("of"), row_key(id, text).alias("key"))
    rows = rows.join(table, F.col("of").eqNullSafe(F.col("source")))

    def draw(i: Column) -> Column:
        u = _uniform(F.col("key"), F.lit(seed), i)
        return F.size(F.filter("upto", lambda p: p < u))

    copies = F.aggregate(F.transform(F.sequence(F.lit(1), "draws"), draw), F.lit(0), lambda a, b: a + b)
    rows = rows.select("row", "key", copies.alias("copies")).filter("copies > 0")
    rows = rows.select("row", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = F.xxhash64("key", F.lit(seed), F.lit("place"), "copy")
    rows = rows.select("row", "copy", place.alias("place")).repartition("place").sortWithinPartitions("place")
    return rows.select("row.*", F.col("copy").alias(free_name(docs, "copy_no")))
