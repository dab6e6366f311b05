"""Toxic passages, ranked search and hard negatives against plain versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, lexical_search
from tessera.llm.best_rows import BestRows
from tessera.llm.hard_negatives import mine_hard_negatives, packed_products
from tessera.llm.lexical_search import rank_documents, word_tiles
from tessera.llm.text import runs
from tessera.llm.toxicity import fit_extremes, learn_toxicity, passages, score_toxicity


def plain_passages(weights):
    """The heaviest stretch, then the same on either side of it."""
    sums = np.append(0, np.cumsum(weights))
    best = max(((sums[j] - sums[i], i - j, i, j) for j in range(len(sums)) for i in range(j)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, i, j = best
    return plain_passages(weights[:i]) + [int(best[0])] + plain_passages(weights[j:])


def test_passages_are_maximal():
    rng = np.random.default_rng(4)
    for _ in range(300):
        weights = rng.integers(-9, 9, rng.integers(0, 30))
        first, last = runs(weights > 0)
        found = passages(np.append(0, np.cumsum(weights)), first, last)
        assert [w for _, _, w in found] == plain_passages(weights)
        assert all(weights[first[a] : last[b]].sum() == w for a, b, w in found)


def test_extremes_find_their_parameters():
    rng = np.random.default_rng(1)
    words = rng.integers(50, 500, 4000)
    most = np.log(0.3 * words / -np.log(rng.random(4000))) / 1.5
    decay, rate = fit_extremes(most, words)
    assert abs(decay - 1.5) < 0.1 and abs(rate - 0.3) < 0.1


def test_toxicity(spark):
    """Made-up insults stand alone in texts of random syllables; half are seen in other forms only."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice(["ba", "né", "ti", "ro", "su"]) for _ in range(rnd.randint(1, 4)))
    insult = lambda: "grobnak" + rnd.choice(["", "s", "ish", word()])
    rows = []
    for i in range(1500):
        words = [word() for _ in range(rnd.randint(5, 80))]
        if i % 5 == 0:
            words[rnd.randrange(len(words))] = insult().upper()
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.filter("doc_id < 1000").union(docs.limit(3).withColumn("toxic", F.lit(None))))
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "ba " * 300_000 + "grobnak", 1)], docs.schema)
    found = score_toxicity(docs.filter("doc_id >= 1000").union(odd), model, ["doc_id", "text", "toxic"]).collect()
    assert len(found) == 503
    right = sum((r.score >= 0.5) == r.row.toxic for r in found)
    assert right >= 0.97 * len(found)
    for r in found:
        assert 0 <= r.score <= 1 and (r.row.text or r.score < 0.5 and not r.passages)
        if r.row.toxic and r.score >= 0.5:
            assert any("grobnak" in r.row.text[p.start : p.end].lower() for p in r.passages)
    same = {r.score for r in score_toxicity(docs, learn_toxicity(docs.limit(0)), ["doc_id"]).collect()}
    assert same == {0.5}


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, items, k):
    words = lambda t: Counter(WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    docs = [(i, c) for i, t in docs if (c := words(t))]
    total, df, out = sum(sum(c.values()) for _, c in docs), Counter(w for _, c in docs for w in c), []
    for item, text in set(items):
        scores = []
        for i, c in docs:
            m = 75 + 25 * sum(c.values()) * len(docs) // total
            scores.append((-sum(
                n * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                for w, n in words(text).items()), i is None, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block, tile", [(1024, 512), (3, 7)])
def test_ranked_documents(spark, monkeypatch, block, tile):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(lexical_search, "TILE_DOCS", tile)
    rnd = random.Random(8)
    text = lambda n: " ".join(rnd.choice(["a", "B", "b", "é", "É", "x1", "dd,", "-"]) + rnd.choice(["", "q", "z"]) for _ in range(n))
    docs = [(i if i % 11 else None, text(rnd.choice([0, 1, 3, 3, 40]))) for i in range(120)]
    docs += [(500, None), (501, "a " * 5000), *docs[5:9]]
    items = [(i, text(rnd.randint(1, 12))) for i in range(8)] + [(7, "a b"), (7, "a b"), (None, "dd"), (9, None), (10, "unseen")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, words string")
    found = rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k=9)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_ranking(docs, items, 9)
    assert rank_documents(frame.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_heavy_words_are_split_until_sums_are_exact():
    weights = np.array([[5, 0], [30_000_000_001, 7], [4_000_000_000, 1], [4_000_000_000, 1], [1, 1]])
    total = np.zeros_like(weights)
    for word, own in word_tiles(weights):
        assert own.sum(axis=0).max() * lexical_search.MOST_IMPACT < 2**53
        np.add.at(total, word, own)
    assert (total == weights).all()


def test_best_rows_settle_ties_by_id_in_any_order():
    rng = np.random.default_rng(2)
    scores, ids = rng.integers(0, 6, (4, 300)), rng.permutation(300)
    best = BestRows(4, 7)
    for tile in np.array_split(rng.permutation(300), 9):
        best.add(scores[:, tile], ids[tile], scores[:, tile] != 5)
    for q in range(4):
        plain = sorted((-s, i) for s, i in zip(scores[q].tolist(), ids.tolist()) if s != 5)[:7]
        assert list(zip((-best.score[best.query == q]).tolist(), best.id[best.query == q].tolist())) == plain


@pytest.mark.parametrize("most", [1, 150, 40_000, 1 << 28])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(most)
    anchors, rows = rng.integers(-most, most + 1, (5, 13)), rng.integers(-most, most + 1, (31, 13))
    assert (packed_products(anchors, rows) == anchors @ rows.T).all()
    assert packed_products(anchors, rows[:0]).shape == (5, 0)


def plain_negatives(rows, is_anchor):
    usable = [(i, k, np.floor(np.array(v, float) * 256).astype(int)) for i, v, k in rows
              if k is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in usable:
        if is_anchor(a):
            ranked = sorted((-int(v @ w), i, k) for i, k, w in usable)
            for p, i, _ in [x for x in ranked if x[2] == label and x[1] != a][:5]:
                near = [x for x in ranked if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:10]
                out += [(a, i, r + 1, j, -p, -n) for r, (n, j, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("block, tile", [(4096, 1024), (3, 10)])
def test_hard_negatives(spark, monkeypatch, block, tile):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    rnd = random.Random(6)
    common = [0.5, 0.25, -0.125, 0.0]
    rows = [(i, common if i % 3 == 0 else [rnd.uniform(-1, 1) for _ in range(4)], rnd.choice([0, 0, 0, 1, 2])) for i in range(200)]
    rows += [(200, None, 1), (201, [1.0, None, 0.0, 0.0], 1), (202, [math.nan] * 4, 1), (210, [math.inf] * 4, 1), (220, common, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("x"))
    found = mine_hard_negatives(frame, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 20 == 0)
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
