"""Repeated text, shared lines and benchmark passages against plain versions of the same rules."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm.decontaminate import find_benchmark_passages
from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.line_index import LineIndex
from tessera.llm.repeated_text import remove_repeated_text

SCHEMA = "doc_id long, text string, key int, kept string"


def frame(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)


def without_repeats(texts, width):
    count = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if count[t[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        out.append(bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("seed", [0, 1])
def test_repeated_text(spark, seed):
    rnd = random.Random(seed)
    parts = ["".join(rnd.choice("abé \n") for _ in range(rnd.randint(0, 300))) for _ in range(30)]
    texts = ["".join(rnd.choice(parts)[: rnd.randint(0, 200)] + rnd.choice(["", "x", "a" * 50]) for _ in range(4))
             for _ in range(60)]
    texts += [*texts[:3], "", None, "a" * 500]
    rows = [(i if i % 7 else None, t) for i, t in enumerate(texts)]
    got = remove_repeated_text(frame(spark, rows), width=40).collect()
    plain = without_repeats([(t or "").encode() for t in texts], 40)
    order = lambda pairs: sorted(pairs, key=repr)
    assert order((r.id, bytes(r.kept)) for r in got) == order((i, k) for (i, _), k in zip(rows, plain))
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got)


@pytest.mark.parametrize("copies_first", [False, True])
def test_repeated_text_beside_near_copies(spark, copies_first):
    rnd = random.Random(2)
    text = lambda n: "".join(rnd.choice("abcdefgh") for _ in range(n))
    firsts = [text(50) for _ in range(20)]
    near = [t[:-12] + text(12) for t in firsts]
    parts = [list(enumerate(firsts + near)), list(enumerate(firsts, 100))]
    if copies_first:
        parts.reverse()
    context = spark.sparkContext
    docs = spark.createDataFrame(context.union([context.parallelize(p, 1) for p in parts]), "doc_id long, text string")
    assert docs.rdd.getNumPartitions() == 2
    got = {r.id: bytes(r.kept) for r in remove_repeated_text(docs, width=40).collect()}
    rows = parts[0] + parts[1]
    assert got == dict(zip([i for i, _ in rows], without_repeats([t.encode() for _, t in rows], 40)))


def test_repeated_text_of_an_empty_table(spark):
    assert remove_repeated_text(frame(spark, []).limit(0)).count() == 0


def kept_lines(rows, min_docs, min_chars):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    held = defaultdict(list)
    for i, t in rows:
        for k in {key(line) for line in (t or "").split("\n")}:
            if len(k) >= min_chars:
                held[k].append(-1 if i is None else i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        stay = [x for x in lines if len(held[key(x)]) < min_docs or max(held[key(x)]) == (-1 if i is None else i)]
        out.append((i, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("hot", [0, 3, 1000])
def test_shared_lines(spark, hot):
    rnd = random.Random(3)
    pool = ["".join(rnd.choice("abéÄ Z") for _ in range(rnd.randint(0, 14))) for _ in range(60)]
    rows = [(i if i % 9 else None, "\n".join(rnd.choice(["", " \t"]) + rnd.choice(pool) + rnd.choice(["", "\r"])
                                             for _ in range(rnd.randint(0, 9)))) for i in range(150)]
    rows += [(500, None), (501, ""), (501, "")]
    found = drop_shared_lines(frame(spark, rows), ["doc_id"], min_docs=4, min_chars=5, hot_lines=hot, shard_lines=7)
    got = sorted(((r.row.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()), key=repr)
    assert got == kept_lines(rows, 4, 5)


def test_line_index_finds_what_it_holds():
    rng = np.random.default_rng(1)
    hashes = np.unique(rng.integers(0, 1 << 63, 5000, dtype=np.uint64))
    owner = rng.integers(0, 100, len(hashes))
    index = LineIndex.from_bytes(LineIndex.build(hashes, owner, owner).to_bytes())
    found, owners = index.find(hashes)
    assert found.all() and (owners == owner).all() and len(index.prints) == len(hashes)
    assert not LineIndex.build(hashes[:0], owner[:0], owner[:0]).find(hashes)[0].any()


def passages(docs, items, span=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        n = min(span, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[a : a + n])].add(str(i))
    out = []
    for i, t in docs:
        w, hit, found = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for a in range(len(w) - n + 1):
                if tuple(w[a : a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found |= windows[tuple(w[a : a + n])]
        out.append((i, len(w), len(hit), sorted(found)))
    return sorted(out)


@pytest.mark.parametrize("least", [0, 9])
def test_benchmark_passages(spark, least):
    rnd = random.Random(1)
    text = lambda n: " ".join(rnd.choice(["a", "B", "c-", "é", "1", "dd,"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 3, 7, 9, 10, 12, 30, 30, 11, 9]) if n >= least] + [(3, None)]
    docs = [(i, f"{text(rnd.randint(0, 60))} {rnd.choice(items)[1] or ''} {text(4)}") for i in range(100)]
    docs += [(900, None), (901, "")]
    found = find_benchmark_passages(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"), ["doc_id"])
    assert sorted((r.row.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == passages(docs, items)


def test_a_shared_instruction_does_not_multiply(spark):
    """200 items and 200 documents share an instruction; items' texts stay out of the documents' rows."""
    shared = "read the text and then choose the one right answer from the four below"
    items = [(i, f"{shared} {' '.join(f'w{i}x{j}' for j in range(200))}") for i in range(200)]
    docs = [(i, f"start {shared} end") for i in range(200)]
    found = find_benchmark_passages(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"), ["doc_id"])
    got = found.collect()
    assert {(r.n_words, r.n_hit, len(r["items"])) for r in got} == {(16, 14, 200)} and len(got) == 200
    assert find_benchmark_passages(frame(spark, docs).limit(0), frame(spark, items), ["doc_id"], item_id="doc_id").count() == 0
