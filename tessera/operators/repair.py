"""Move axioms from obsolete classes to the classes that replace them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera import config
from tessera.functions.fixpoint import cut, semi_naive
from tessera.functions.joins import checked_broadcast
from tessera.sources.expressions import KEY, fold_expressions, placed, read_expressions

#: Bound on the obsolete classes that are broadcast; beyond it Spark shuffles.
OBSOLETE_ROWS = 1_000_000
#: The first argument is a property, after a number in a cardinality.
_RESTRICTION = r"^(?:Object|Data)(?:SomeValuesFrom|AllValuesFrom|HasValue|HasSelf)\($"
_CARDINALITY = r"^(?:Object|Data)(?:Min|Max|Exact)Cardinality\($"
#: None of the arguments is a class.
_NO_CLASSES = ("ObjectOneOf(", "ObjectHasValue(", "ObjectInverseOf(")


def successors(axioms: DataFrame, replaced_by: Iterable[str]) -> DataFrame:
    """``term, successor``: each obsolete class and the current class at the end of its replacements.

    ``axioms`` has an ``axiom`` column in normal form, without the annotations that axioms
    carry; ``replaced_by`` lists the IRIs of the replacement property. The successor is null
    if a class on the way names no or several replacements or text, or if they form a loop.
    """
    part = lambda n: F.regexp_extract("axiom", r"(?s)^AnnotationAssertion\(<([^<>]*)> <([^<>]*)> (.*)\)$", n)
    notes = axioms.filter(F.col("axiom").startswith("AnnotationAssertion(")).select(
        part(1).alias("property"), part(2).alias("term"), part(3).alias("value"))
    obsolete = notes.filter((F.col("property") == config.OWL_DEPRECATED) & F.lower("value").startswith('"true"'))
    obsolete = cut(obsolete.select("term").distinct())
    given = notes.filter(F.col("property").isin(*replaced_by)).groupBy("term").agg(
        F.count_distinct("value").alias("n"), F.min("value").alias("value"))
    following = given.filter("n = 1").select("term", F.regexp_extract("value", r"^<([^<>]*)>$", 1).alias("next"))
    following = cut(following.filter("next != ''").join(obsolete, "term", "left_semi"))

    # Walked backwards from the current classes, so loops are never entered.
    ends = following.join(obsolete.withColumnRenamed("term", "next"), "next", "left_anti")
    found = semi_naive(
        ends.select("term", F.col("next").alias("successor")),
        lambda new, _: new.select(F.col("term").alias("next"), "successor").join(following, "next").select("term", "successor"),
        ["term"])
    return obsolete.join(found, "term", "left")


def axioms_naming(rows: DataFrame, names: DataFrame) -> DataFrame:
    """All ``rows`` of the axioms that hold a ``text`` of ``names`` anywhere."""
    naming = rows.join(names.select("text"), "text", "left_semi").select(*KEY).distinct()
    return rows.join(naming, KEY, "left_semi").select(*rows.columns)


def _class_places(rows: DataFrame) -> DataFrame:
    """Rows with ``builds_on``: whether a name is a class in a superclass or in an anonymous equivalent."""
    before = Window.partitionBy(*KEY).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.col("text").endswith("(") & ~F.col("text").startswith('"')
    rows = placed(rows).withColumn("around", F.last(F.when(opening, F.struct("text", "level", "pos")), ignorenulls=True).over(before))
    within, place = F.col("around.text"), F.col("pos") - F.col("around.pos")
    no_class = (F.col("level") == F.col("around.level") + 1) & (
        within.isin(*_NO_CLASSES) | within.rlike(_RESTRICTION) & (place == 1) | within.rlike(_CARDINALITY) & (place == 2))
    superclass = (F.col("keyword") == "SubClassOf(") & (F.col("argument") == 2)
    equivalent = (F.col("keyword") == "EquivalentClasses(") & (F.col("level") > 1)
    name = F.col("text").startswith("<") & ~F.col("noted")
    return rows.withColumn("builds_on", name & (superclass | equivalent) & ~F.coalesce(no_class, F.lit(False)))


def _angled(c: str) -> Column:
    return F.concat(F.lit("<"), F.col(c), F.lit(">"))


def replace_obsolete_terms(
    lines: DataFrame, graph: DataFrame, replaced_by: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """The axioms that build on obsolete classes, and the whole repaired graph.

    ``lines`` are vocabulary files and ``graph`` the statements of a driver graph. The first
    table has ``axiom`` in normal form, ``repaired``, the same with every obsolete class
    replaced by its successor, and ``unresolved``, the obsolete classes that have none. Only
    superclasses and anonymous equivalents are looked at. The second table has every
    ``axiom`` once after the repair, without classes stated to be below themselves.
    """
    rows = cut(read_expressions(lines, normal=True)[0])
    folded = cut(fold_expressions(rows, normal=True).select(*KEY, "axiom", F.col("bare")))
    obsolete = cut(successors(folded.select(F.col("bare").alias("axiom")), replaced_by))
    obsolete = checked_broadcast(obsolete, OBSOLETE_ROWS)

    named = obsolete.select(_angled("term").alias("text"), F.lit(True).alias("builds_on"), "term", "successor")
    # Places are worked out only in axioms that name an obsolete class anywhere.
    places = _class_places(axioms_naming(rows, named))
    marked = cut(places.join(named, ["text", "builds_on"], "left").select(*rows.columns, "term", "successor"))
    lost = F.when(F.col("successor").isNull(), F.col("term"))
    touched = marked.filter("term is not null").groupBy(*KEY).agg(F.sort_array(F.collect_set(lost)).alias("unresolved"))
    changed = marked.join(touched, KEY, "left_semi").withColumn("text", F.coalesce(_angled("successor"), "text"))
    repaired = fold_expressions(changed.select(*rows.columns), normal=True).select(*KEY, F.col("axiom").alias("repaired"))
    of_lines = folded.join(touched, KEY, "left").join(repaired, KEY, "left").select("axiom", "repaired", "unresolved")

    # Statements of the driver graph have one class where an obsolete one counts.
    links = graph.filter(F.col("kind").isin("subclass", "subclass_some"))
    linked = links.join(obsolete, links["object"] == obsolete["term"], "left")
    def text(filler: Column) -> Column:
        some = F.concat(F.lit("ObjectSomeValuesFrom("), _angled("predicate"), F.lit(" "), filler, F.lit(")"))
        return F.concat(F.lit("SubClassOf("), _angled("subject"), F.lit(" "),
                        F.when(F.col("kind") == "subclass_some", some).otherwise(filler), F.lit(")"))
    there = F.col("term").isNotNull()
    of_graph = linked.select(
        text(_angled("object")).alias("axiom"),
        F.when(there, text(F.coalesce(_angled("successor"), _angled("object")))).alias("repaired"),
        F.when(there, F.array_compact(F.array(lost))).alias("unresolved"))

    axioms = cut(of_lines.unionByName(of_graph).dropDuplicates(["axiom"]))
    itself = r"(?s)^SubClassOf\((?:Annotation\(.*\) )?<([^<>]*)> <\1>\)$"
    whole = axioms.select(F.coalesce("repaired", "axiom").alias("axiom")).filter(~F.col("axiom").rlike(itself)).distinct()
    return axioms.filter("repaired is not null"), whole
