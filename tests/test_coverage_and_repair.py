"""What combinations cover, why some are left out, and axioms moved off obsolete classes."""

from helpers import rows
from pyspark.sql import functions as F

from tessera.operators.coverage import tool_use_counts, unreleased_combinations
from tessera.operators.repair import axioms_naming
from tessera.plans import queries as Q

LINES = """
Prefix(o:=<http://o/>)
Ontology(<http://o/x>
AnnotationAssertion(owl:deprecated o:old "true"^^xsd:boolean)
AnnotationAssertion(owl:deprecated o:older "true"^^xsd:boolean)
AnnotationAssertion(owl:deprecated o:loop1 "true"^^xsd:boolean)
AnnotationAssertion(owl:deprecated o:loop2 "true"^^xsd:boolean)
AnnotationAssertion(owl:deprecated o:split "true"^^xsd:boolean)
AnnotationAssertion(owl:deprecated o:text "true"^^xsd:boolean)
AnnotationAssertion(owl:deprecated o:kept "false"^^xsd:boolean)
AnnotationAssertion(o:by Annotation(o:note "n") o:old o:new)
AnnotationAssertion(o:by o:old o:new)
AnnotationAssertion(o:by o:older o:old)
AnnotationAssertion(o:by o:loop1 o:loop2)
AnnotationAssertion(o:by o:loop2 o:loop1)
AnnotationAssertion(o:by o:split o:a)
AnnotationAssertion(o:by o:split o:b)
AnnotationAssertion(o:by o:text "o:a")
AnnotationAssertion(o:by o:kept o:a)
SubClassOf(Annotation(o:see o:old) o:a o:older)
SubClassOf(o:old o:b)
SubClassOf(o:new o:old)
SubClassOf(o:a o:kept)
SubClassOf(o:a ObjectSomeValuesFrom(o:old o:loop1))
SubClassOf(o:a ObjectMinCardinality(2 o:old o:old))
SubClassOf(o:a ObjectOneOf(o:old))
EquivalentClasses(o:old o:b)
EquivalentClasses(o:old ObjectIntersectionOf(o:older o:split ObjectSomeValuesFrom(o:p o:text)))
"""


def test_broader_terms_count_what_narrower_ones_do(spark):
    curated = spark.createDataFrame(
        [("c1", "a1", ["leaf", "leaf"]), ("c1", "a2", ["mid"]), ("c2", "a1", ["leaf", "top"]), ("c3", "a3", ["ring"])],
        "combo_id string, allele_id string, tool_fbcv array<string>")
    terms = spark.createDataFrame([(t,) for t in ("top", "mid", "leaf", "ring", "ring2", "none")], "term string")
    above = spark.createDataFrame(
        [("leaf", "mid"), ("leaf", "top"), ("mid", "top"), ("ring", "ring2"), ("ring2", "ring"), ("ring", "ring"), ("ring", "top")],
        "term string, ancestor string")
    labels = spark.createDataFrame([("mid", "b"), ("mid", "B"), ("mid", "b"), ("else", "x")], "term string, label string")
    assert rows(tool_use_counts(curated, terms, above, labels)) == sorted([
        ("top", (), 3, 3, 1), ("mid", ("B", "b"), 2, 2, 1), ("leaf", (), 2, 1, 2),
        ("ring", (), 1, 1, 1), ("ring2", (), 1, 1, 0), ("none", (), 0, 0, 0)], key=repr)


def test_reasons_and_lookalikes(spark):
    feature = spark.createDataFrame(
        [(1, "FBco1", "x", False), (2, "FBco1", None, False), (3, "FBco2", "y", False), (4, "FBco3", "z", False),
         (5, "FBco4", "gone", True), (6, "FBal1", "m", False), (7, "FBco", "prefix alone", False)],
        "feature_id long, uniquename string, name string, is_obsolete boolean")
    cvterm = spark.createDataFrame([(1, "tagged_with"), (2, " Tagged with"), (3, "tagged-with")], "cvterm_id long, name string")
    links = spark.createDataFrame([(6, 2), (6, 2), (6, 1), (3, 2), (1, 3)], "subject_id long, type_id long")
    extract = spark.createDataFrame([("FlyBase:FBco1", "FlyBase:FBal1"), ("FlyBase:FBco3", "FlyBase:FBal1")], "combo_id string, allele_id string")
    curated = extract.filter(F.col("combo_id") == "FlyBase:FBco3")
    violations = spark.createDataFrame(
        [("single_member", "FlyBase:FBco1"), ("multiple_allele_names", "FlyBase:FBal1"), ("no_tool", "FlyBase:FBco9")], "rule string, subject string")
    assert rows(unreleased_combinations(feature, links, cvterm, extract, curated, violations)) == [
        ("FlyBase:FBco1", ("x",), ("multiple_allele_names", "single_member"), (" Tagged with",)),
        ("FlyBase:FBco2", ("y",), ("no_member",), (" Tagged with",))]


def test_live_combinations_are_curated_or_explained(spark, small):
    curated = {r.combo_id for r in Q.curate_combinations(spark, small).select("combo_id").distinct().collect()}
    missing = [r.combo_id for r in Q.unreleased_combinations(spark, small).collect()]
    live = {r.id for r in Q.live_entities(spark, small, "FBco").collect()}
    assert len(missing) == len(set(missing)) and not curated & set(missing) and curated | set(missing) == live


def test_only_axioms_that_name_a_class_are_looked_at(spark):
    parts = spark.createDataFrame(
        [("s", 1, 0, "SubClassOf("), ("s", 1, 1, "<a>"), ("s", 2, 0, "SubClassOf("), ("s", 2, 1, "<b>"), ("t", 1, 0, "<b>")],
        "source string, line_no long, pos int, text string")
    names = spark.createDataFrame([("<a>",), ("<c>",)], "text string")
    assert rows(axioms_naming(parts, names)) == [("s", 1, 0, "SubClassOf("), ("s", 1, 1, "<a>")]
