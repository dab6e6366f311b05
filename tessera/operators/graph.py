"""Shared views over the ``axioms`` table.

The reports, checks and quality rules are all filters, joins and
aggregations over a few projections of the parsed axioms: declared
classes, annotation assertions, labels, deprecations and class links.
Property names of the OBO namespace are resolved through each row's own
``obo`` base, so vocabularies that declare their own base are read
correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import config

LABEL = config.RDFS_LABEL
DEPRECATED = config.OWL_DEPRECATED
SYNONYM_SCOPES = tuple(
    config.OIO + s for s in ("hasExactSynonym", "hasNarrowSynonym", "hasBroadSynonym", "hasRelatedSynonym")
)
EXACT_SYNONYM = config.OIO + "hasExactSynonym"
DB_XREF = config.OIO + "hasDbXref"
SYNONYM_TYPE = config.OIO + "hasSynonymType"
CONSIDER = config.OIO + "consider"
IN_SUBSET = config.OIO + "inSubset"
CREATION_DATE = config.OIO + "creation_date"
DEPICTED_BY = "http://xmlns.com/foaf/0.1/depicted_by"

# Local names in the OBO namespace.
DEFINITION = "IAO_0000115"
REPLACED_BY = "IAO_0100001"
TERM_TRACKER = "IAO_0000233"
NEVER_IN_TAXON = "RO_0002161"
ONLY_IN_TAXON = "RO_0002162"
PRESENT_IN_TAXON = "RO_0002175"
TAXON_PREFIX = "NCBITaxon_"

BUILT_IN = (config.RDF, config.RDFS, config.OWL, config.XSD)


def obo(local: str) -> Column:
    """The IRI ``local`` in the row's OBO namespace."""
    return F.concat(F.col("obo"), F.lit(local))


def is_obo(col: Column, local: str) -> Column:
    """``col`` names ``local`` in the row's or the standard OBO namespace."""
    return (col == obo(local)) | (col == F.lit(config.OBO_BASE + local))


def dc(local: str) -> list[str]:
    """``local`` in both Dublin Core namespaces."""
    return [config.DC_ELEMENTS + local, config.DC_TERMS + local]


def classes(ax: DataFrame) -> DataFrame:
    """Distinct declared classes (``cls``)."""
    return ax.filter((F.col("kind") == "declaration") & (F.col("predicate") == "Class")).select(
        F.col("subject").alias("cls")
    ).distinct()


def declared(ax: DataFrame, *types: str) -> DataFrame:
    """Distinct entities declared with one of ``types`` (``entity``)."""
    return ax.filter((F.col("kind") == "declaration") & F.col("predicate").isin(list(types))).select(
        F.col("subject").alias("entity")
    ).distinct()


def annotations(ax: DataFrame) -> DataFrame:
    """Annotation assertions (top level only)."""
    return ax.filter(F.col("kind") == "annotation")


def annotation_values(ax: DataFrame) -> DataFrame:
    """``predicate, object, object_kind`` of every annotation: of entities, headers and axioms."""
    stated = ax.filter(F.col("kind").isin("annotation", "ontology_annotation"))
    nested = ax.select(F.inline("annotations"))
    columns = ["predicate", "object", "object_kind"]
    return stated.select(*columns).unionByName(nested.select(*columns))


def label_lists(ax: DataFrame) -> DataFrame:
    """``subject, labels``: the distinct label texts of each subject, sorted."""
    return labels(ax).groupBy("subject").agg(F.array_sort(F.collect_set("label")).alias("labels"))


def labels(ax: DataFrame) -> DataFrame:
    """``subject, label, lang`` for rdfs:label literals."""
    return annotations(ax).filter((F.col("predicate") == LABEL) & (F.col("object_kind") == "literal")).select(
        "subject", F.col("object").alias("label"), "lang"
    )


def deprecated(ax: DataFrame) -> DataFrame:
    """Entities flagged ``owl:deprecated true`` (``subject``)."""
    return annotations(ax).filter(
        (F.col("predicate") == DEPRECATED) & (F.lower(F.col("object")) == "true")
    ).select("subject").distinct()


def live(df: DataFrame, ax: DataFrame, col: str = "subject") -> DataFrame:
    """Rows of ``df`` whose ``col`` is not deprecated."""
    return df.join(deprecated(ax).withColumnRenamed("subject", col), col, "left_anti")


def subclass_named(ax: DataFrame) -> DataFrame:
    """``child, parent`` of named SubClassOf axioms (one row per axiom)."""
    return ax.filter((F.col("kind") == "subclass") & (F.col("object_kind") == "iri")).select(
        F.col("subject").alias("child"), F.col("object").alias("parent")
    )


def subclass_some(ax: DataFrame) -> DataFrame:
    """``child, property, filler`` of SubClassOf(A ObjectSomeValuesFrom(p F))."""
    return ax.filter((F.col("kind") == "subclass") & (F.col("object_kind") == "some")).select(
        F.col("subject").alias("child"), F.col("predicate").alias("property"), F.col("object").alias("filler")
    )


def class_links(ax: DataFrame) -> DataFrame:
    """Named and existential superclass statements, conjuncts unfolded.

    ``subject, property, object``: asserted SubClassOf with a named side
    (property NULL) or an existential restriction, plus one statement per
    conjunct of each intersection in an EquivalentClasses or SubClassOf.
    """
    asserted = ax.filter(
        (F.col("kind") == "subclass") & F.col("object_kind").isin("iri", "some")
    ).select(
        "subject",
        F.when(F.col("object_kind") == "some", F.col("predicate")).alias("property"),
        "object",
    )
    unfolded = ax.filter(
        F.col("kind").isin("subclass", "equivalent") & F.col("object_kind").isin("intersection", "expression")
    ).select("subject", F.inline("conjuncts")).select(
        "subject", "property", F.col("filler").alias("object")
    )
    return asserted.unionByName(unfolded)
