import random

from tessera.operators.hierarchy import closure_to, descendants, transitive_closure


def brute_closure(edges):
    nodes = {n for e in edges for n in e}
    out = {}
    for s in nodes:
        dist = {s: 0}
        frontier = [s]
        seen_self = None
        d = 0
        while frontier:
            d += 1
            nxt = []
            for u in frontier:
                for c, p in edges:
                    if c == u:
                        if p == s and seen_self is None:
                            seen_self = d
                        if p not in dist:
                            dist[p] = d
                            nxt.append(p)
            frontier = nxt
        for a, k in dist.items():
            if a != s:
                out[(s, a)] = k
        if seen_self is not None:
            out[(s, s)] = seen_self
    return out


def edge_df(spark, edges):
    return spark.createDataFrame(sorted(edges), "child string, parent string")


def test_closure_matches_brute_force_with_cycles_and_diamonds(spark):
    rnd = random.Random(7)
    edges = {(f"n{rnd.randrange(12)}", f"n{rnd.randrange(12)}") for _ in range(25)}
    edges |= {("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("a", "d"), ("x", "y"), ("y", "x")}
    got = {(r[0], r[1]): r[2] for r in transitive_closure(edge_df(spark, edges)).collect()}
    assert got == brute_closure(edges)


def test_descendants_include_root_and_stop_on_cycles(spark):
    edges = {("c1", "root"), ("c2", "c1"), ("c1", "c2"), ("other", "up")}
    roots = spark.createDataFrame([("root",)], "node string")
    got = {r[0] for r in descendants(edge_df(spark, edges), roots).collect()}
    assert got == {"root", "c1", "c2"}


def test_closure_to_some_classes_has_their_pairs_only(spark):
    edges = edge_df(spark, [("a", "b"), ("b", "c"), ("c", "d"), ("d", "c"), ("e", "b"), ("b", "f")])
    tops = spark.createDataFrame([("c",), ("e",)], "node string")
    found = {tuple(r) for r in closure_to(edges, tops).collect()}
    assert found == {("a", "c"), ("b", "c"), ("c", "c"), ("d", "c"), ("e", "c")}
