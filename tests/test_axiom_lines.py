from helpers import lines_df
from tessera.sources.axiom_lines import parse_axiom_lines, rejected_lines

OBO = "http://purl.example.org/obo/"
# Made-up vocabulary lines for the test, shaped like functional-syntax files.
TEXT = f"""
Prefix(obo:=<{OBO}>)
Prefix(oio:=<http://www.geneontology.org/formats/oboInOwl#>)
Ontology(<{OBO}t.owl> <{OBO}t/v1/t.owl>
Annotation(oio:date "01:05:2026 10:00")
# a comment

Declaration(Class(obo:T_1))
Declaration(Class(obo:T_1))
AnnotationAssertion(rdfs:label obo:T_1 "term (one)"@en)
AnnotationAssertion(Annotation(oio:hasDbXref "X:1") oio:hasExactSynonym obo:T_1 "syn \\"q\\"")
AnnotationAssertion(owl:deprecated obo:T_1 "true"^^xsd:boolean)
SubClassOf(obo:T_1 obo:T_2)
SubClassOf(obo:T_1 ObjectSomeValuesFrom(obo:part_of obo:T_3))
EquivalentClasses(obo:T_4 ObjectIntersectionOf(obo:T_2 ObjectSomeValuesFrom(obo:has_part <{OBO}T_5>)))
DisjointClasses(obo:T_2 obo:T_3)
AnnotationAssertion(dc:source obo:T_1 "legacy")
SubClassOf(obo:T_6 obo:T_2
)
"""


def parsed(spark):
    return {(r["kind"], r["subject"], r["predicate"], r["object"]): r for r in parse_axiom_lines(lines_df(spark, TEXT)).collect()}


def test_shapes_and_prefixes(spark):
    ax = parsed(spark)
    kinds = sorted(k[0] for k in ax)
    assert kinds.count("declaration") == 1  # the repeated line counts once
    lab = ax[("annotation", OBO + "T_1", "http://www.w3.org/2000/01/rdf-schema#label", "term (one)")]
    assert lab["lang"] == "en" and lab["object_kind"] == "literal"
    syn = ax[("annotation", OBO + "T_1", "http://www.geneontology.org/formats/oboInOwl#hasExactSynonym", 'syn "q"')]
    assert [a["object"] for a in syn["annotations"]] == ["X:1"]
    dep = ax[("annotation", OBO + "T_1", "http://www.w3.org/2002/07/owl#deprecated", "true")]
    assert dep["datatype"] == "http://www.w3.org/2001/XMLSchema#boolean"
    assert ("subclass", OBO + "T_1", None, OBO + "T_2") in ax
    some = ax[("subclass", OBO + "T_1", OBO + "part_of", OBO + "T_3")]
    assert some["object_kind"] == "some"
    eq = ax[("equivalent", OBO + "T_4", None, None)]
    assert [(c["property"], c["filler"]) for c in eq["conjuncts"]] == [(None, OBO + "T_2"), (OBO + "has_part", OBO + "T_5")]
    assert sorted(eq["expr_terms"]) == [OBO + "T_2", OBO + "T_5"]
    assert ("annotation", OBO + "T_1", "http://purl.org/dc/elements/1.1/source", "legacy") in ax
    assert ("ontology", OBO + "t.owl", None, OBO + "t/v1/t.owl") in ax
    assert all(r["obo"] == OBO for r in ax.values())


def test_malformed_lines_are_rejected_not_parsed(spark):
    rej = [r["text"] for r in rejected_lines(lines_df(spark, TEXT)).collect()]
    assert rej == ["SubClassOf(obo:T_6 obo:T_2"]
    assert not any(k[1] == OBO + "T_6" for k in parsed(spark))


def test_axioms_of_several_or_compound_classes(spark):
    text = f"""Prefix(obo:=<{OBO}>)
EquivalentClasses(obo:A obo:B obo:C)
EquivalentClasses(obo:D obo:E ObjectIntersectionOf(obo:F obo:G))
SubClassOf(ObjectIntersectionOf(obo:A obo:B) obo:C)
SubObjectPropertyOf(ObjectPropertyChain(obo:p obo:q) obo:p)
ObjectPropertyDomain(obo:p ObjectUnionOf(obo:A obo:B))"""
    lines = lines_df(spark, text)
    short = lambda iri: iri and iri.removeprefix(OBO)
    got = sorted((r.kind, short(r.subject) or "", short(r.object) or "", len(r.conjuncts)) for r in parse_axiom_lines(lines).collect())
    assert got == [
        ("equivalent", "A", "B", 0), ("equivalent", "B", "C", 0), ("equivalent", "D", "E", 0), ("equivalent", "E", "", 2),
        ("other", "", "", 0), ("other", "", "", 0), ("other", "p", "", 0)]
    assert rejected_lines(lines).count() == 0


def test_each_line_is_classified_once(spark, capsys):
    parse_axiom_lines(lines_df(spark, "SubClassOf(obo:A_1 obo:A_2)")).explain("extended")
    plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2].partition("== Physical Plan ==")[0]
    assert "Generate explode(CASE" in plan
    assert "Filter CASE" not in plan
