"""The class hierarchy that follows from definitions, restrictions and domains.

Classes and restrictions (``some p F``) are nodes of one graph. What is stated
gives its links: superclasses, named equivalents, the parts of intersections,
and the domains that a restriction implies. Two rules add links:

* a restriction ``p F`` is below ``q G`` if ``p`` is ``q`` or under it and ``F``
  is below ``G``;
* a node below every part of a definition is below the defined class.

Both rules follow what the last pass added and return every pair that is missing
from the closure, so a pass extends the stored closure instead of computing it
again. Passes end when the rules add nothing. Disjointness plays no part here.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import config
from tessera.functions.fixpoint import cut, semi_naive
from tessera.operators import graph as G

THING = config.OWL + "Thing"
PAIR = ["below", "above"]


def _node(prop: Column, filler: Column) -> Column:
    """A class is its IRI; a restriction is both IRIs, with a blank in front."""
    return F.when(prop.isNull(), filler).otherwise(F.concat(F.lit(" "), prop, F.lit(" "), filler))


def _is_class(node: Column) -> Column:
    return ~node.startswith(" ") & (node != THING)


def _numbers(nodes: DataFrame) -> DataFrame:
    """``node, number``: a number for each distinct node, so that millions of pairs don't carry two IRIs each."""
    return cut(nodes.distinct().select("node", F.monotonically_increasing_id().alias("number")))


def _replaced(df: DataFrame, names: DataFrame, old: str, new: str, *columns: str) -> DataFrame:
    """``df`` with the ``old`` values of ``columns`` replaced by the ``new`` ones of ``names``; rows without one are left out."""
    for column in columns:
        found = names.select(F.col(old).alias(column), F.col(new).alias("found"))
        df = df.join(found, column).drop(column).withColumnRenamed("found", column)
    return df


def rarest_parts(closure: DataFrame, definitions: DataFrame) -> DataFrame:
    """``definition, subject, n, above``: of each definition's parts, the one with the fewest nodes below it."""
    sizes = closure.join(definitions.select("above").distinct(), "above", "left_semi").groupBy("above").count()
    return definitions.join(sizes, "above").groupBy("definition", "subject", "n").agg(
        F.min_by("above", F.struct("count", "above")).alias("above"))


def _parts(ax: DataFrame) -> DataFrame:
    """``kind, subject, axiom, whole, property, filler``: the parts of every class axiom's right side.

    ``whole`` is false where the right side also has parts that can't be met, such as unions.
    """
    stated = ax.filter(F.col("kind").isin("subclass", "equivalent"))
    one = F.array(F.struct(F.when(F.col("object_kind") == "some", F.col("predicate")).alias("property"), F.col("object").alias("filler")))
    parts = F.when(F.col("object_kind").isin("iri", "some"), one).otherwise(F.col("conjuncts"))
    return stated.select(
        "kind", "subject", F.struct("source", "line_no", "subject").alias("axiom"),
        (F.col("object_kind") != "expression").alias("whole"), F.inline(parts),
    )


def below(ax: DataFrame) -> DataFrame:
    """``below, above``: every pair of different classes, the first below the second.

    Classes that are each below the other appear in both orders. ``ax`` is read
    several times, so pass stored axioms.
    """
    parts = cut(_parts(ax).withColumn("node", _node(F.col("property"), F.col("filler"))))
    restrictions = parts.filter("property IS NOT NULL").select("node", "property", "filler").distinct()
    used = parts.select(F.col("property").alias("below")).filter("below IS NOT NULL").distinct()
    under = ax.filter((F.col("kind") == "subproperty") & F.col("subject").isNotNull() & F.col("object").isNotNull())
    under = cut(under.select(F.col("subject").alias("below"), F.col("object").alias("above")).distinct())

    def climb(delta: DataFrame, _known: DataFrame) -> DataFrame:
        return delta.withColumnRenamed("above", "mid").join(
            under.withColumnRenamed("below", "mid"), "mid").select(*PAIR)

    # Every used property with itself and all properties above it.
    properties = semi_naive(used.select("below", F.col("below").alias("above")), climb, PAIR)
    implied = cut(restrictions.join(properties.withColumnRenamed("below", "property"), "property").select("node", "filler", "above"))
    domains = ax.filter(F.col("kind") == "domain").select(F.col("subject").alias("above"), F.col("object").alias("domain"))

    equal = ax.filter((F.col("kind") == "equivalent") & (F.col("object_kind") == "iri"))
    links = cut(
        parts.select(F.col("subject").alias("below"), F.col("node").alias("above"))
        .unionByName(equal.select(F.col("object").alias("below"), F.col("subject").alias("above")))
        .unionByName(implied.join(domains, "above").select(F.col("node").alias("below"), F.col("domain").alias("above")))
        .filter((F.col("below") != F.col("above")) & (F.col("above") != THING))
        .distinct()
    )
    nodes = links.select(F.col("below").alias("node")).unionByName(links.select(F.col("above").alias("node"))).unionByName(
        restrictions.select("node")).unionByName(restrictions.select(F.col("filler").alias("node"))).distinct()
    numbers = _numbers(nodes)
    itself = numbers.select(F.col("number").alias("below"), F.col("number").alias("above"))
    links = cut(_replaced(links, numbers, "node", "number", *PAIR))
    implied = cut(_replaced(implied, numbers, "node", "number", "node", "filler"))

    wanted = parts.filter((F.col("kind") == "equivalent") & F.col("whole"))
    definitions = wanted.groupBy("axiom", "subject").agg(F.collect_set("node").alias("nodes")).select(
        F.monotonically_increasing_id().alias("definition"), "subject", F.size("nodes").alias("n"), "nodes")
    definitions = definitions.select("definition", "subject", "n", F.explode("nodes").alias("above"))
    definitions = cut(_replaced(cut(definitions), numbers, "node", "number", "subject", "above"))
    targets = wanted.filter("property IS NOT NULL").select(
        F.col("node").alias("target"), F.col("property").alias("q"), F.col("filler").alias("above")).distinct()
    targets = cut(_replaced(targets, numbers, "node", "number", "target", "above"))

    def extend(seed: DataFrame, links: DataFrame, known: DataFrame | None, turn: int) -> DataFrame:
        """Store the pairs that ``seed`` adds to ``known``, followed upward along ``links``."""
        up = links.select(F.col("below").alias("mid"), "above")

        def step(delta: DataFrame, _known: DataFrame) -> DataFrame:
            return delta.withColumnRenamed("above", "mid").join(up, "mid").select(*PAIR, "turn")

        found = semi_naive(seed.withColumn("turn", F.lit(turn)), step, PAIR, known=known)
        return cut(found.filter(F.col("turn") == turn).repartition(*PAIR))

    closure = latest = extend(itself, links, None, 0)
    rarest = cut(rarest_parts(closure, definitions))

    def defined(grown: DataFrame) -> DataFrame:
        """``below, above``: which of the ``grown`` nodes are below all parts of a definition, but not yet below its class.

        The nodes below its rarest part are the candidates, and the other parts confirm them. So a
        part that many definitions share is never paired with all that is below it.
        """
        candidates = closure.join(grown, "below", "left_semi").join(rarest, "above").select(
            "below", F.col("subject").alias("above"), "definition", "n", F.col("above").alias("rarest"))
        candidates = candidates.join(closure, PAIR, "left_anti").withColumnRenamed("above", "subject")
        others = candidates.filter("n > 1").join(definitions.drop("n"), ["definition", "subject"]).filter("above != rarest")
        met = others.join(closure, PAIR, "left_semi").groupBy("below", "definition", "subject", "n").count().filter("count = n - 1")
        whole = candidates.filter("n = 1").select("below", "subject").unionByName(met.select("below", "subject"))
        return whole.withColumnRenamed("subject", "above")

    for turn in count(1):
        fillers = latest.join(targets, "above").select(F.col("below").alias("filler"), "q", "target")
        met = implied.withColumnRenamed("above", "q").join(fillers, ["filler", "q"]).select(
            F.col("node").alias("below"), F.col("target").alias("above")).distinct()
        # Where a restriction is already below another, so is all that is below it.
        met = met.join(closure, PAIR, "left_anti").select(F.col("below").alias("mid"), F.col("above").alias("target"))
        through = closure.withColumnRenamed("above", "mid").join(met, "mid").select("below", F.col("target").alias("above"))
        added = through.join(closure, PAIR, "left_anti").unionByName(defined(latest.select("below").distinct()))
        added = cut(added.distinct())
        if added.isEmpty():
            break
        # What is above a node is known already, so a round follows one added link, not one level.
        latest = extend(added, closure.select(*PAIR).unionByName(added).filter("below != above"), closure, turn)
        closure = closure.unionByName(latest)
        if turn % 4 == 0:
            closure = cut(closure.repartition(*PAIR))
    classes = numbers.filter(_is_class(F.col("node")))
    return _replaced(closure.select(*PAIR).filter("below != above"), classes, "number", "node", *PAIR).select(*PAIR)


def infer_hierarchy(ax: DataFrame, pairs: DataFrame) -> DataFrame:
    """``subject, object, stated``: each class with its nearest superclasses, from the ``pairs`` of :func:`below`.

    A superclass is left out if another class lies strictly between. Classes that are
    each below the other are equal, so neither is a superclass of the other. ``stated``
    tells whether a SubClassOf axiom says the same.
    """
    pairs = cut(pairs)
    numbers = _numbers(pairs.select(F.explode(F.array(*PAIR)).alias("node")))
    pairs = cut(_replaced(pairs, numbers, "node", "number", *PAIR).select(*PAIR))
    strict = cut(pairs.join(pairs.select(F.col("above").alias("below"), F.col("below").alias("above")), PAIR, "left_anti"))
    between = strict.withColumnRenamed("above", "mid").join(strict.withColumnRenamed("below", "mid"), "mid").select(*PAIR)
    nearest = _replaced(strict.join(between, PAIR, "left_anti"), numbers, "number", "node", *PAIR)
    nearest = nearest.select(F.col("below").alias("subject"), F.col("above").alias("object"))
    said = G.subclass_named(ax).select(F.col("child").alias("subject"), F.col("parent").alias("object"), F.lit(True).alias("said")).distinct()
    return nearest.join(said, ["subject", "object"], "left").select("subject", "object", F.coalesce("said", F.lit(False)).alias("stated"))


def deciding_axioms(ax: DataFrame) -> DataFrame:
    """The axioms that :func:`below` needs to find every pair of equal classes.

    Equal classes are each below the other. Nothing gets below a class that no other class's
    axiom names, unless the class is defined, has a named equivalent or is a domain. Such a
    class equals no other, and what is above it tells nothing about others. Without its axioms,
    the classes that only they named can go too. Stopping early leaves the equal classes the
    same, so this ends when a round finds little. ``ax`` is read several times, so pass stored axioms.
    """
    equal = F.col("kind") == "equivalent"
    kept = ax.filter(equal).select("subject").unionByName(
        ax.filter((equal & (F.col("object_kind") == "iri")) | (F.col("kind") == "domain")).select(F.col("object").alias("subject")))
    kept = cut(kept.distinct())
    links = cut(_parts(ax).filter("filler != subject").select("subject", "filler").distinct())
    rows, before = links.count(), None
    while before is None or rows < 0.9 * before:
        named = links.select(F.col("filler").alias("subject")).unionByName(kept).distinct()
        links = cut(links.join(named, "subject", "left_semi"))
        rows, before = links.count(), rows
    stated = ax.filter("kind = 'subclass'").join(links.select("subject").distinct(), "subject", "left_semi")
    return cut(ax.filter(F.col("kind").isin("equivalent", "domain", "subproperty")).unionByName(stated))


def implied_equivalences(ax: DataFrame, pairs: DataFrame) -> DataFrame:
    """``class_a, class_b`` (a < b): classes each below the other in ``pairs`` that no axiom states as equivalent."""
    mutual = pairs.filter("below < above").join(
        pairs.select(F.col("above").alias("below"), F.col("below").alias("above")), PAIR, "left_semi")
    stated = ax.filter((F.col("kind") == "equivalent") & (F.col("object_kind") == "iri"))
    stated = stated.select(F.least("subject", "object").alias("below"), F.greatest("subject", "object").alias("above"))
    return mutual.join(stated, PAIR, "left_anti").select(F.col("below").alias("class_a"), F.col("above").alias("class_b"))
