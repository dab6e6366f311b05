"""Identifier ranges: find overlapping pairs without comparing all pairs.

Bounds are made inclusive (a missing bound is 0; an exclusive low bound
becomes lo+1, an exclusive high bound hi-1). Two ranges overlap when
``a.lo <= b.hi`` and ``b.lo <= a.hi``.

The join is an equi-join on grid cells. Each range gets a level, the
power of two just above its width, so it touches at most two cells of its
own level. Every range is also probed at all coarser levels (at most a few
cells each), and a pair is compared only when the narrower range's probe
meets the wider range's own cell. Overlapping ranges always share such a
cell, so no pair is missed, and the work stays linear in the number of
ranges times the number of levels, instead of quadratic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = 63


def inclusive_ranges(ranges: DataFrame) -> DataFrame:
    """``range_id, owner, lo, hi`` with inclusive bounds."""
    lo = F.coalesce("lo", F.lit(0)) + F.when(F.col("lo_inclusive"), 0).otherwise(1)
    hi = F.coalesce("hi", F.lit(0)) - F.when(F.col("hi_inclusive"), 0).otherwise(1)
    return ranges.select("range_id", "owner", lo.cast("long").alias("lo"), hi.cast("long").alias("hi"))


def overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """``range_a, range_b, owner_a, owner_b`` for every overlapping pair, range_a < range_b."""
    r = inclusive_ranges(ranges)
    lo_ = F.least("lo", "hi")
    hi_ = F.greatest("lo", "hi")
    width = (hi_ - lo_ + 1).cast("double")
    own_level = F.least(F.greatest(F.ceil(F.log2(width)), F.lit(0)), F.lit(LEVELS)).cast("int")
    cells = r.select("range_id", "owner", "lo", "hi", lo_.alias("l"), hi_.alias("h"), own_level.alias("level"))

    # Cells of a level: the range's bounds shifted right by the level.
    cell_range = F.expr("sequence(shiftright(l, level), shiftright(h, level))")

    own = cells.select("range_id", "owner", "lo", "hi", "level", F.explode(cell_range).alias("cell"))
    probe = (
        cells.select("range_id", "l", "h", F.explode(F.sequence(F.col("level"), F.lit(LEVELS))).alias("level"))
        .select("range_id", "level", F.explode(cell_range).alias("cell"))
    )
    a = probe.alias("p")
    b = own.alias("o")
    cand = a.join(b, ["level", "cell"]).select(F.col("p.range_id").alias("x"), F.col("o.range_id").alias("y")).filter(
        F.col("x") != F.col("y")
    ).distinct()
    info = r.select("range_id", "owner", "lo", "hi")
    ia = info.select(F.col("range_id").alias("x"), F.col("owner").alias("ox"), F.col("lo").alias("lx"), F.col("hi").alias("hx"))
    ib = info.select(F.col("range_id").alias("y"), F.col("owner").alias("oy"), F.col("lo").alias("ly"), F.col("hi").alias("hy"))
    pairs = cand.join(ia, "x").join(ib, "y").filter((F.col("lx") <= F.col("hy")) & (F.col("ly") <= F.col("hx")))
    first = F.col("x") < F.col("y")
    return pairs.select(
        F.when(first, F.col("x")).otherwise(F.col("y")).alias("range_a"),
        F.when(first, F.col("y")).otherwise(F.col("x")).alias("range_b"),
        F.when(first, F.col("ox")).otherwise(F.col("oy")).alias("owner_a"),
        F.when(first, F.col("oy")).otherwise(F.col("ox")).alias("owner_b"),
    ).distinct()
