"""Cases in which rows were easy to lose: odd axioms in a merge, several namespaces, look-alike labels."""

from tessera.functions.fixpoint import cut
from tessera.sources.keys import clean_keys

LINES = """
Prefix(e:=<http://e.org/>)
Prefix(f:=<http://f.org/>)
Ontology(<http://e.org/o>
TransitiveObjectProperty(e:p)
TransitiveObjectProperty(f:q)
SubClassOf(e:A ObjectUnionOf(e:B e:C))
SubClassOf(Annotation(e:n "1") e:A ObjectIntersectionOf(e:B e:C))
SubClassOf(Annotation(e:n "2") e:A ObjectIntersectionOf(e:B e:C))
SubClassOf(e:A ObjectComplementOf(ObjectUnionOf(e:B e:C)))
AnnotationAssertion(<http://www.w3.org/2000/01/rdf-schema#label> e:A "Obsolete thing")
)
"""


def test_keys_keep_a_form_feed(spark):
    rows = spark.createDataFrame([(" a\t\r",), ("\fb",), ("  ",)], "line string")
    assert {r.key for r in clean_keys(rows).collect()} == {"a", "\fb"}

