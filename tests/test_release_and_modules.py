"""Module extraction, inferred equivalences, conflict paths, merging, stamping, subsets, audit."""

from helpers import lines_df

from tessera.functions.fixpoint import cut
from tessera.operators.audit import audit_delimited
from tessera.operators.hierarchy import named_subclass_edges, transitive_closure
from tessera.sources.axiom_lines import parse_axiom_lines

OBO = "http://purl.example.org/obo/"
OIO = "http://www.geneontology.org/formats/oboInOwl#"
# Made-up vocabulary lines for the test: a small hierarchy with a definition,
# a cycle, a disjoint pair, an individual, annotations and subsets.
TEXT = f"""
Prefix(obo:=<{OBO}>)
Prefix(oio:=<{OIO}>)
Ontology(<{OBO}t.owl> <{OBO}t/v1/t.owl>
Annotation(oio:date "01:05:2026 10:00")
Declaration(Class(obo:T_1))
Declaration(Class(obo:T_2))
Declaration(Class(obo:T_3))
Declaration(Class(obo:T_4))
Declaration(Class(obo:T_5))
Declaration(Class(obo:T_6))
Declaration(Class(obo:T_7))
Declaration(Class(obo:T_8))
Declaration(Class(obo:T_9))
Declaration(ObjectProperty(obo:part_of))
Declaration(NamedIndividual(obo:I_1))
AnnotationAssertion(rdfs:label obo:T_1 "one")
AnnotationAssertion(rdfs:label obo:T_2 "two")
AnnotationAssertion(oio:inSubset obo:T_1 obo:S_a)
AnnotationAssertion(oio:inSubset obo:T_2 obo:S_a)
AnnotationAssertion(oio:inSubset obo:T_9 obo:S_b)
AnnotationAssertion(Annotation(oio:hasDbXref "X:1") oio:hasExactSynonym obo:T_1 "uno")
AnnotationAssertion(Annotation(oio:hasDbXref "X:2") oio:hasExactSynonym obo:T_1 "uno")
AnnotationAssertion(Annotation(oio:hasSynonymType obo:ST_x) oio:hasExactSynonym obo:T_2 "dos")
SubClassOf(obo:T_1 obo:T_2)
SubClassOf(obo:T_2 obo:T_3)
SubClassOf(obo:T_1 obo:T_3)
SubClassOf(obo:T_1 ObjectSomeValuesFrom(obo:part_of obo:T_4))
EquivalentClasses(obo:T_5 ObjectIntersectionOf(obo:T_2 ObjectSomeValuesFrom(obo:part_of obo:T_4)))
SubClassOf(obo:T_6 obo:T_7)
SubClassOf(obo:T_7 obo:T_6)
SubClassOf(obo:T_8 obo:T_6)
SubClassOf(obo:T_8 obo:T_4)
SubClassOf(obo:T_9 ObjectSomeValuesFrom(obo:part_of obo:T_8))
DisjointClasses(obo:T_6 obo:T_4)
ClassAssertion(obo:T_1 obo:I_1)
"""


def o(local):
    return OBO + local


_PARSED = {}


def axioms(spark):
    """The parsed test lines, stored once so the loops do not re-parse them."""
    if "ax" not in _PARSED:
        _PARSED["ax"] = cut(parse_axiom_lines(lines_df(spark, TEXT)))
    return _PARSED["ax"]


def closure(ax):
    return transitive_closure(named_subclass_edges(ax))


def test_audit_finds_width_and_whitespace_faults(spark, scratch):
    import os

    with open(os.path.join(scratch, "a.tsv"), "w") as f:
        f.write("id\tname\tsyn\n1\tone\tuno\n2\ttwo\n3\t three\ttres\n")
    with open(os.path.join(scratch, "b.tsv"), "w") as f:
        f.write("id\tname\n1\tone\n2\ttwo\textra\n")
    got = {(os.path.basename(r["path"]), r["line"], r["problem"]) for r in audit_delimited(spark, [scratch]).collect()}
    assert got == {
        ("a.tsv", "2\ttwo", "field_count"),
        ("a.tsv", "3\t three\ttres", "stray_whitespace"),
        ("b.tsv", "2\ttwo\textra", "field_count"),
    }


def test_audit_accepts_quoted_separators_breaks_and_quotes(spark, scratch):
    import os

    with open(os.path.join(scratch, "a.tsv"), "w") as f:
        f.write('id\tname\tsyn\n1\t"a\tb"\t"c\nd ""e"" "\n\t"x\n\ny"\tz\n"p\tq"\tr\n')
    got = [(r["line"], r["problem"], r["fields"]) for r in audit_delimited(spark, [scratch]).collect()]
    assert sorted(got) == [('"p\tq"\tr', "field_count", 2), ('1\t"a\tb"\t"c\nd ""e"" "', "stray_whitespace", 3)]
