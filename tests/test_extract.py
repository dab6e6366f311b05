from pyspark.sql import functions as F

from helpers import duck_rows, rows
from tessera.operators import extract as X
from tessera.plans import queries as Q
from tessera.sources.tables import SCHEMAS, Tables
from tessera.plans.reference_sql import reference_sql


def make_db(spark, **tables):
    """A snapshot built from small row lists; tables not given are empty."""
    overrides = {
        name: spark.createDataFrame(tables.get(name, []), SCHEMAS[name]) for name in SCHEMAS
    }
    return Tables(spark, "unused", overrides)


def feat(fid, un, name, obsolete=False):
    return (fid, un, name, 1, obsolete, False, None, None)


CVTERMS = [
    (101, 1, "partially_produced_by", None, 1, 0, 1), (102, 1, "encodes_tool", None, 2, 0, 1),
    (106, 1, "associated_with", None, 3, 0, 1), (107, 1, "producedby", None, 4, 0, 1),
    (111, 1, "tagged with", None, 5, 0, 1), (301, 3, "tool use a", None, 11, 0, 0),
    (302, 3, "tool use b", None, 12, 0, 0), (303, 3, "look-alike", None, 13, 0, 0),
]
DBXREFS = [(11, 1, "0006001", "", None), (12, 1, "0006002", "", None), (13, 6, "0006003", "", None)]
XREF_DBS = [(1, "FBcv", None, None), (6, "fbcv", None, None)]


def test_kind_filters(spark):
    df = spark.createDataFrame([("xFBal1",), ("FBal",), ("FBal0001",)], "uniquename string")
    contains = {r[0] for r in df.filter(X.kind_filter(F.col("uniquename"), "FBal")).collect()}
    starts = {r[0] for r in df.filter(X.kind_filter(F.col("uniquename"), "FBal", "starts")).collect()}
    assert contains == {"xFBal1", "FBal0001"}
    assert starts == {"FBal", "FBal0001"}


def test_tools_terms_and_middle_nodes(spark):
    db = make_db(
        spark,
        feature=[
            feat(1, "FBco0000001", "combo"), feat(2, "FBal0000001", "allele A"),
            feat(3, "FBto0000001", "tool with term"), feat(4, "FBto0000002", "tool without term"),
            feat(5, "FBti0000001", "insertion", obsolete=True), feat(6, "FBtp0000001", "construct", obsolete=True),
            feat(7, "FBto0000003", "indirect tool"), feat(8, "FBto0000004", "look-alike tool"),
        ],
        feature_relationship=[
            (1, 1, 2, 101, 0, None), (2, 2, 3, 102, 0, None), (3, 2, 4, 102, 0, None),
            (4, 2, 5, 106, 0, None), (5, 5, 6, 107, 0, None), (6, 6, 7, 102, 0, None),
            (7, 2, 8, 102, 0, None), (8, 2, 3, 111, 0, None), (9, 2, 3, 102, 1, None),
        ],
        feature_cvterm=[(1, 3, 301, 1, False, 0), (2, 7, 302, 1, False, 0), (3, 8, 303, 1, False, 0)],
        cvterm=CVTERMS, dbxref=DBXREFS, xref_db=XREF_DBS,
    )
    (row,) = X.extract_combinations(db).collect()
    # A tool without a vocabulary term, or with a look-alike database term, vanishes.
    assert row["direct_tool_id"] == ["FlyBase:FBto0000001"]
    assert row["direct_tool_fbcv"] == ["FBcv:0006001"]
    # Obsolete middle nodes still carry the indirect path.
    assert row["indirect_tool_id"] == ["FlyBase:FBto0000003"]
    assert row["indirect_tool_fbcv"] == ["FBcv:0006002"]


def test_hot_tool_split_gives_the_same_rows(spark, small):
    db = Tables(spark, small)
    plain = rows(X.direct_allele_tools(db))
    split = rows(X.direct_allele_tools(Tables(spark, small), hot_link_rows=2))
    assert plain == split and len(plain) > 0


def test_listed_obsolete_entity_kept_without_synonyms(spark):
    db = make_db(
        spark,
        feature=[feat(1, "FBal0000009", "old", obsolete=True), feat(2, "FBal0000010", "new")],
        feature_synonym=[(1, 1, 1, 1, True, False), (2, 2, 2, 1, True, False)],
        synonym_entry=[(1, "s-old", 121, "s-old"), (2, "s-new", 121, "s-new")],
    )
    keys = spark.createDataFrame([("FBal0000009",), ("FBal0000010",), ("missing",)], "key string")
    got = {r["allele_id"]: (r["allele_name"], r["allele_synonyms"]) for r in X.extract_listed_alleles(db, keys).collect()}
    assert got == {
        "FlyBase:FBal0000009": (["old"], []),
        "FlyBase:FBal0000010": (["new"], ["s-new"]),
    }
