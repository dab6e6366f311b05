from pyspark.sql import functions as F

from tessera.operators import curate as C

EXTRACT = (
    "combo_id string, combo_name array<string>, combo_synonyms array<string>, allele_id string, "
    "allele_name array<string>, allele_synonyms array<string>, direct_tool_id array<string>, "
    "direct_tool_fbcv array<string>, indirect_tool_id array<string>, indirect_tool_fbcv array<string>"
)


def ex_row(combo, names, syns, allele="FlyBase:FBal1", anames=("a",), asyns=(), d=(), dt=(), i=(), it=()):
    return (combo, list(names), list(syns), allele, list(anames), list(asyns), list(d), list(dt), list(i), list(it))


def test_without_label_cases(spark):
    df = spark.createDataFrame(
        [(["a"], ["a", "b"]), (["a"], ["a"]), (["a"], None), (["a"], ["b", "c"]), ([], ["a"]), (["a", "b"], ["a"])],
        "names array<string>, syns array<string>",
    )
    got = [r[0] for r in df.select(C.without_label(F.col("names"), F.col("syns"))).collect()]
    assert got == [["b"], [], [], [], [], []]


def test_intersection_rewrite_after_label_drop(spark):
    ex = spark.createDataFrame(
        [ex_row("FlyBase:FBco1", ["x INTERSECTION y"], ["x INTERSECTION y", "x ∩ y"])], EXTRACT
    )
    (r,) = C.rewrite_intersection_labels(ex).collect()
    assert r["combo_name"] == "x ∩ y" and r["combo_synonyms"] == ["x ∩ y"]


def test_merge_tool_evidence(spark):
    ex = spark.createDataFrame(
        [
            ex_row("c1", ["n"], [], d=["t2"], dt=["f2"], i=["t1", "t2"], it=["f1", "f2"]),
            ex_row("c2", ["n"], [], i=["t1"], it=["f1"]),
            ex_row("c3", ["n"], []),
        ],
        EXTRACT,
    )
    got = {r["combo_id"]: (r["tool_id"], r["tool_fbcv"], r["no_tool"]) for r in C.merge_tool_evidence(ex).collect()}
    assert got == {
        "c1": (["t2", "t1", "t2"], ["f2", "f1", "f2"], False),
        "c2": (["t1"], ["f1"], False),
        "c3": ([], [], True),
    }


def test_restrict_keeps_order_and_repeats(spark):
    merged = spark.createDataFrame(
        [
            ("c1", "a1", ["t"], ["FBcv:0005054", "FBcv:0005001", "FBcv:0005054"], False),
            ("c2", "a1", ["t"], ["FBcv:0005051"], False),
        ],
        "combo_id string, allele_id string, tool_id array<string>, tool_fbcv array<string>, no_tool boolean",
    )
    subtree = spark.createDataFrame([("FBcv:0009027",), ("FBcv:0005054",), ("FBcv:0005055",)], "term string")
    got = {r["combo_id"]: (r["tool_id"], r["tool_fbcv"], r["no_term"]) for r in C.restrict_to_subtree(merged, subtree).collect()}
    assert got == {"c1": (["t"], ["FBcv:0005054", "FBcv:0005054"], False), "c2": (["t"], [], True)}


def test_symbol_choice(spark):
    df = spark.createDataFrame(
        [(["MB011B", "other"],), (["MB011A", "MB011B"],), (["MB011B", "SS00042"],), (["mb011"],), (["MB011BC"],),
         ([],), (["MB011B\n"],)],
        "s array<string>",
    )
    got = [r[0] for r in df.select(C.choose_symbol(F.col("s"))).collect()]
    assert got == ["MB011B", "MB011", None, None, None, None, None]


def test_undersized_and_quarantine(spark):
    ex = spark.createDataFrame(
        [
            ex_row("c1", ["one"], [], allele="a1", d=["t"], dt=["FBcv:1"]),
            ex_row("c2", ["two"], [], allele="a1", d=["t"], dt=["FBcv:1"]),
            ex_row("c2", ["two"], [], allele="a2", d=["t"], dt=["FBcv:1"]),
            ex_row("c3", ["three"], [], allele="a1", d=["t"], dt=["FBcv:1"]),
            ex_row("c3", ["three"], [], allele="a2", d=["t"], dt=["FBcv:1"]),
            ex_row("c3", ["three"], [], allele="a3", d=["t"], dt=["FBcv:1"]),
            ex_row("c4", ["four"], [], allele="a1"),
            ex_row("c4", ["four"], [], allele="a2", d=["t"], dt=["FBcv:1"]),
            ex_row("c5", ["five"], [], allele="a1", d=["t"], dt=["FBcv:9"]),
            ex_row("c5", ["five"], [], allele="a2", d=["t"], dt=["FBcv:1"]),
        ],
        EXTRACT,
    )
    assert {r["combo_id"] for r in C.undersized_combinations(ex).collect()} == {"c1"}
    subtree = ex.sparkSession.createDataFrame([("FBcv:1",)], "term string")
    curated, violations = C.curate_combinations(ex, subtree)
    assert {r["combo_id"] for r in curated.collect()} == {"c2", "c3"}
    assert {(r["rule"], r["subject"]) for r in violations.collect()} == {
        ("single_member", "c1"), ("no_tool", "c4"), ("no_subtree_term", "c5"),
    }


def test_tool_counts_with_a_hot_tool(spark):
    rows = [(f"c{i % 7}", f"a{i}", ["hot", f"t{i % 3}"]) for i in range(50)]
    cur = spark.createDataFrame(rows, "combo_id string, allele_id string, tool_id array<string>")
    got = {r["tool_id"]: (r["n_combinations"], r["n_alleles"]) for r in C.tool_combination_counts(cur).collect()}
    assert got["hot"] == (7, 50)
    assert sum(v[1] for k, v in got.items() if k != "hot") == 50
