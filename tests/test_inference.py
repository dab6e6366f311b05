"""The inferred hierarchy against a plain fixpoint over small random graphs."""

import random

import pytest
from helpers import lines_df, rows

from tessera.functions.fixpoint import cut
from tessera.operators.inference import below, deciding_axioms, implied_equivalences, infer_hierarchy, rarest_parts
from tessera.sources.axiom_lines import parse_axiom_lines

EX = "http://example.org/"


def plain_below(stated, equal, definitions, subproperties, domains):
    """Least relation over class names and (property, class) restrictions, rule by rule."""
    props = {p for p, _ in subproperties} | {q for _, q in subproperties} | set(domains) | {"p", "q", "r"}
    under = {(p, p) for p in props} | set(subproperties)
    while True:
        more = {(a, d) for a, b in under for c, d in under if b == c} - under
        if not more:
            break
        under |= more
    facts = set(stated) | {(a, b) for a, b in equal} | {(b, a) for a, b in equal}
    facts |= {(d, part) for d, parts in definitions for part in parts}
    nodes = {x for f in facts for x in f}
    nodes |= {n[1] for n in nodes if isinstance(n, tuple)} | set(domains.values())
    facts |= {(n, n) for n in nodes}
    some = [n for n in nodes if isinstance(n, tuple)]
    while True:
        more = {(a, d) for a, b in facts for c, d in facts if b == c}
        more |= {(n, domains[q]) for n in some for p, q in under if p == n[0] and q in domains}
        more |= {(n, m) for n in some for m in some if (n[0], m[0]) in under and (n[1], m[1]) in facts}
        more |= {(a, d) for a in nodes for d, parts in definitions if all((a, part) in facts for part in parts)}
        if more <= facts:
            return {(a, b) for a, b in facts if a != b and isinstance(a, str) and isinstance(b, str)}
        facts |= more


def text(node):
    return f"ex:{node}" if isinstance(node, str) else f"ObjectSomeValuesFrom(ex:{node[0]} ex:{node[1]})"


def test_matches_plain_fixpoint(spark):
    rng = random.Random(1)
    names = [f"C{i}" for i in range(14)]

    def node():
        return rng.choice(names) if rng.random() < 0.5 else (rng.choice("pqr"), rng.choice(names))

    stated = [(rng.choice(names), node()) for _ in range(14)]
    equal = [tuple(rng.sample(names, 2))]
    definitions = [(rng.choice(names), sorted({node(), node()}, key=str)) for _ in range(5)]
    definitions = [d for d in definitions if len(d[1]) == 2]
    subproperties, domains = [("p", "q")], {"r": "C0", "q": "C1"}
    lines = [f"Prefix(ex:=<{EX}>)"]
    lines += [f"SubClassOf({text(a)} {text(b)})" for a, b in stated]
    lines += [f"EquivalentClasses({text(a)} {text(b)})" for a, b in equal]
    lines += [f"EquivalentClasses({text(d)} ObjectIntersectionOf({' '.join(map(text, ps))}))" for d, ps in definitions]
    lines += [f"SubObjectPropertyOf(ex:{p} ex:{q})" for p, q in subproperties]
    lines += [f"ObjectPropertyDomain(ex:{p} ex:{c})" for p, c in domains.items()]
    ax = cut(parse_axiom_lines(lines_df(spark, "\n".join(lines))))
    found = below(ax)

    pairs = plain_below(stated, equal, definitions, subproperties, domains)
    strict = {(a, b) for a, b in pairs if (b, a) not in pairs}
    nearest = {(a, b) for a, b in strict if not any((a, c) in strict and (c, b) in strict for c in names)}
    iri = EX.__add__
    assert rows(found) == sorted((iri(a), iri(b)) for a, b in pairs)
    assert rows(infer_hierarchy(ax, found)) == sorted((iri(a), iri(b), (a, b) in stated) for a, b in nearest)
    mutual = {(a, b) for a, b in pairs if a < b and (b, a) in pairs} - {tuple(sorted(e)) for e in equal}
    assert rows(implied_equivalences(ax, found)) == sorted((iri(a), iri(b)) for a, b in mutual)


def test_a_part_that_many_definitions_share_is_not_their_rarest(spark):
    # Node 0 is a part of all 50 definitions and above 1,000 nodes; each other part is above two.
    closure = spark.range(1, 1001).selectExpr("id AS below", "0L AS above").union(
        spark.range(100).selectExpr("id + 1 AS below", "2000 + id DIV 2 AS above"))
    definitions = spark.range(50).selectExpr("id AS definition", "id + 3000 AS subject", "2 AS n", "explode(array(0L, id + 2000)) AS above")
    rarest = rarest_parts(closure, definitions)
    assert rows(rarest.select("definition", "above")) == sorted(((i, i + 2000) for i in range(50)), key=repr)
    assert closure.join(rarest, "above").count() == 100


def test_union_is_never_met_but_named_parts_count(spark):
    ax = cut(parse_axiom_lines(lines_df(spark, f"""
Prefix(ex:=<{EX}>)
EquivalentClasses(ex:D ObjectIntersectionOf(ex:A ObjectUnionOf(ex:B ex:C)))
SubClassOf(ex:X ex:A)
SubClassOf(ex:X ex:B)
SubClassOf(ex:X <http://www.w3.org/2002/07/owl#Thing>)
""")))
    assert rows(infer_hierarchy(ax, below(ax))) == [
        (EX + "D", EX + "A", False), (EX + "X", EX + "A", True), (EX + "X", EX + "B", True)]


def test_several_equivalent_classes_share_what_is_above(spark):
    lines = lines_df(spark, f"""Prefix(ex:=<{EX}>)
EquivalentClasses(ex:A ex:B ex:C)
SubClassOf(ex:C ex:D)
SubClassOf(ex:E ex:A)""")
    found = {(a.removeprefix(EX), b.removeprefix(EX)) for a, b in below(cut(parse_axiom_lines(lines))).select("below", "above").collect()}
    same = {(a, b) for a in "ABC" for b in "ABC" if a != b}
    assert found == same | {(x, "D") for x in "ABCE"} | {("E", x) for x in "ABC"}


def test_equal_classes_are_found_without_axioms_of_classes_that_nothing_is_below(spark):
    leaves = "\n".join(f"SubClassOf(ex:L{i} ex:K)" for i in range(6))
    ax = cut(parse_axiom_lines(lines_df(spark, f"""
Prefix(ex:=<{EX}>)
EquivalentClasses(ex:D ObjectIntersectionOf(ex:A ObjectSomeValuesFrom(ex:p ex:G)))
SubClassOf(ex:D ex:E)
SubClassOf(ex:E ex:A)
SubClassOf(ex:E ObjectSomeValuesFrom(ex:p ex:F))
SubClassOf(ex:F ex:M)
SubClassOf(ex:M ex:G)
SubClassOf(ex:X ex:Y)
SubClassOf(ex:Y ex:X)
SubClassOf(ex:K ex:A)
{leaves}
""")))
    deciding = deciding_axioms(ax)
    subjects = deciding.filter("kind = 'subclass'").select("subject").distinct()
    assert rows(subjects) == [(EX + name,) for name in "DEFMXY"]
    assert rows(implied_equivalences(ax, below(deciding))) == [(EX + "D", EX + "E"), (EX + "X", EX + "Y")]
