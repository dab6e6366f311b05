import glob
import os

from pyspark.sql import functions as F

from helpers import rows
from tessera.operators import diff as D
from tessera.plans import build as B
from tessera.plans.rebuild import STAGES, rebuild
from tessera.sources.delimited import read_delimited, write_delimited
from tessera.sources.tables import read_tables


def test_delimited_round_trip_keeps_text_and_splits_lists(spark, scratch):
    # Made-up rows: texts that look like missing values must stay text.
    df = spark.createDataFrame(
        [("NA", ["null", "a b "], None), ("x\ty", [], "q\"uote"), (" lead", ["p|q"], "")],
        "a string, l array<string>, b string",
    )
    path = os.path.join(scratch, "t")
    write_delimited(df, path)
    back = read_delimited(spark, path, df.schema)
    got = sorted((r["a"], tuple(r["l"]), r["b"]) for r in back.collect())
    assert got == sorted([("NA", ("null", "a b "), None), ("x\ty", (), 'q"uote'), (" lead", ("p", "q"), None)])


def test_diff_with_itself_is_empty(spark, small):
    graph = B.driver_graph(read_tables(spark, small))[0]
    assert D.release_diff(graph, graph).count() == 0


def test_rebuild_after_a_stop_equals_a_clean_run(spark, small, scratch):
    db = read_tables(spark, small)
    clean = rows(rebuild(db, os.path.join(scratch, "clean")))
    target = os.path.join(scratch, "stopped")
    # A stopped run: partial stage output and uncommitted task files left behind.
    spark.range(3).withColumn("junk", F.lit("x")).write.parquet(os.path.join(target, "graph"))
    spark.range(2).write.parquet(os.path.join(target, "combinations"))
    os.makedirs(os.path.join(target, "template", "_temporary", "0"))
    again = rows(rebuild(read_tables(spark, small), target))
    assert again == clean
    (run,) = glob.glob(os.path.join(target, "run-*"))
    (first,) = glob.glob(os.path.join(scratch, "clean", "run-*"))
    assert spark.read.parquet(os.path.join(target, "graph")).count() == 3  # left alone
    for stage in STAGES:
        assert not os.path.exists(os.path.join(run, stage, "_temporary"))
        a = rows(spark.read.parquet(os.path.join(run, stage)))
        b = rows(spark.read.parquet(os.path.join(first, stage)))
        assert a == b, stage


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_statements_are_built_from_a_stored_template(spark, small):
    graph, rejects = B.driver_graph(read_tables(spark, small))
    assert "Join" not in plan(graph) and "Join" not in plan(rejects)


def test_diff_compares_both_releases_in_one_pass(spark):
    # Made-up statements; nulls are equal, and each side brings its own labels.
    label = "http://www.w3.org/2000/01/rdf-schema#label"
    columns = "kind string, subject string, predicate string, object string, object_kind string"
    both = [("subclass", "x", None, "p", "iri")]
    old = spark.createDataFrame([*both, ("annotation", "x", label, "before", "literal"), ("declaration", "y", None, None, None)], columns)
    new = spark.createDataFrame([*both, *both, ("annotation", "x", label, "after", "literal")], columns)
    found = D.release_diff(old, new)
    assert rows(found.select("change", "subject", "object", "label")) == rows(spark.createDataFrame(
        [("added", "x", "after", ["after"]), ("removed", "x", "before", ["before"]), ("removed", "y", None, [])],
        "change string, subject string, object string, label array<string>"))
    assert "LeftAnti" not in plan(found)


def test_allele_extracts_are_not_stored_for_combinations(spark, small, monkeypatch):
    stored, cut = [], B.cut
    monkeypatch.setattr(B, "cut", lambda df: stored.append(df.columns) or cut(df))
    B.curated(read_tables(spark, small))["curated_combinations"]
    assert ["allele_id", "allele_name", "allele_synonyms"] not in stored
