"""Join documents whose word shingles overlap: Jaccard similarity of 0.8 or more on runs of five words.

Texts with equal shingles count as one text from the start. Each text gets a MinHash
signature, read as a forest of ``TREES`` prefix tries of its values. Matching starts at
full-depth prefixes, which only near-identical texts share, and prefixes are shortened
until a pair at the threshold meets in some tree with the target recall. Texts that
share a prefix that long form a bucket, and every pair in a bucket is verified on the
shingles themselves.

Pairs never become rows. A bucket's task compares its texts as matrices and returns, for
each text, how many documents it is linked to and one link towards the root of its
group. Buckets of more than ``BLOCK`` texts, or of very long ones, are cut into blocks, and
each pair of blocks is a task's work, so no task holds more than two blocks. Up to that size,
a text travels once per tree, however many near copies it has. A pair counts in the first
tree that it meets in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.decontaminate import words_of
from tessera.llm.staging import row_key, stage
from tessera.llm.text import as_bytes, mix, pieces, word_grams

TREES = 16
DEPTH = 8
#: Texts in a block of a large bucket, and shingles in all of them.
BLOCK = 2048
BLOCK_SHINGLES = 2_000_000
#: Texts compared with a task's whole bucket at a time.
ROWS = 256
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix at which pairs of this similarity still meet often enough."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingles_of(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their texts, in the order of the texts.

    A text of fewer words is one shingle; one without words has none.
    """
    word, text = words_of(texts)
    size = np.bincount(text, minlength=len(texts))
    found = [word_grams(word, text, words)]
    found[0] = found[0][0], text[found[0][1]]
    for n in range(1, words):
        short = size[text] == n
        gram, at = word_grams(word[short], text[short], n)
        found.append((gram, text[short][at]))
    gram, owner = map(np.concatenate, zip(*found))
    order = np.lexsort((gram, owner))
    gram, owner = gram[order], owner[order]
    new = np.append(True, (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1]))[: len(gram)]
    return gram[new], owner[new]


def _sign(words: int, length: int):
    """Rows (id, key, set, shingles, prefixes): a hash of the text's shingles, their number and one of its prefix in each tree."""
    columns = np.concatenate([np.arange(t * DEPTH, t * DEPTH + length) for t in range(TREES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                gram, text = shingles_of(as_bytes(piece.column(2)), words)
                prefixes = np.zeros((piece.num_rows, TREES), np.uint64)
                whole = np.zeros(piece.num_rows, np.uint64)
                first = np.flatnonzero(np.diff(text, prepend=-1))
                if len(first):
                    own = text[first]
                    whole[own] = np.add.reduceat(mix(gram), first)
                    for i, c in enumerate(columns):
                        least = np.minimum.reduceat(gram * _FACTORS[c], first)
                        prefixes[own, i // length] = mix(prefixes[own, i // length] + mix(least))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(prefixes.reshape(-1).view(np.int64)), TREES)
                has = np.zeros(piece.num_rows, bool)
                has[text] = True
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), piece.column(1), pa.array(whole.view(np.int64), mask=~has),
                     pa.array(np.bincount(text, minlength=piece.num_rows), pa.int64()), lists.cast(pa.list_(pa.int64()))],
                    ["id", "key", "set", "shingles", "prefixes"])

    return run


def _overlaps(gram: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Shared shingles of every pair among n texts, a slice of the shingles at a time."""
    _, column = np.unique(gram, return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    # A shingle that one text alone has adds nothing to a pair.
    shared = np.bincount(column)[column] > 1
    column, text = np.unique(column[shared], return_inverse=True)[1], text[shared]
    out = np.zeros((n, n), np.float32)
    width = 1024
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((n, width), np.float32)
        has[text[a:b], column[a:b] - low] = 1
        out += has @ has.T
    return out


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each text, the first text of its connected group."""
    n = len(linked)
    label = np.arange(n)
    while True:
        new = label.copy()
        for low in range(0, n, ROWS):
            near = np.where(linked[low : low + ROWS], label[None, :], n).min(axis=1)
            new[low : low + ROWS] = np.minimum(label[low : low + ROWS], near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _verify(words: int, similarity: float):
    def run(group: pa.Table) -> pa.Table:
        sets = np.asarray(group.column("set"))
        block, copies = np.asarray(group.column("block")), np.asarray(group.column("copies"))
        tree = group.column("tree")[0].as_py()
        across = group.column("low")[0] != group.column("high")[0]
        n = len(sets)
        prefixes = group.column("prefixes").combine_chunks()
        prefixes = np.asarray(prefixes.flatten()).reshape(n, TREES)[:, :tree].T.copy()
        gram, text = shingles_of(as_bytes(group.column("text").combine_chunks()), words)
        size = np.bincount(text, minlength=n)
        common = _overlaps(gram, text, n)
        linked = np.zeros((n, n), bool)
        for low in range(0, n, ROWS):
            some = slice(low, low + ROWS)
            rows = common[some] * (1 + similarity) >= similarity * (size[some, None] + size[None, :]) - 1e-3
            if across:
                rows &= block[some, None] != block[None, :]
            for prefix in prefixes:
                rows &= prefix[some, None] != prefix[None, :]
            linked[some] = rows
        np.fill_diagonal(linked, False)
        links = [(linked[low : low + ROWS] * copies).sum(axis=1) for low in range(0, n, ROWS)]
        return pa.table({"set": sets, "root": sets[_roots(linked)], "links": pa.array(np.concatenate(links), pa.int64())})

    return run


def _connect(edges: DataFrame) -> DataFrame:
    """(set, group): the smallest set that can be reached over the edges (set, root)."""
    both = edges.select("set", F.col("root").alias("other")).union(edges.select("root", "set")).distinct()
    both = stage(both, "near-links")
    labels = stage(both.groupBy("set").agg(F.least("set", F.min("other")).alias("group")), "near-groups")
    while True:
        near = both.join(labels.select(F.col("set").alias("other"), "group"), "other")
        least = near.groupBy("set").agg(F.min("group").alias("near"))
        step = labels.join(least, "set").select("set", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        # A group's own label is as good as its name: follow it one step further.
        ahead = labels.select(F.col("set").alias("group"), F.col("group").alias("next"))
        step = step.join(ahead, "group", "left").select("set", "old", F.least("group", "next").alias("group"))
        step = stage(step, "near-groups")
        labels = step.select("set", "group")
        if step.filter("old != `group`").isEmpty():
            return labels


def join_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Group the documents that are linked by similar or equal texts.

    Returns one row per document: ``id``, ``key`` (:func:`row_key` of the document),
    ``class_id`` (the smallest id in its group), ``first`` (whether it is the document
    that stands for its group) and ``n_links`` (other documents with a Jaccard similarity
    of at least ``similarity``). Words are runs of letters and digits without regard to
    case. Texts of fewer than ``words`` words equal only each other; a null text, or one
    without words, is in a group of its own. Rows that agree in id and text are copies and
    share ``first``. A document without an id comes after all others of its group.
    """
    keyed = docs.select(F.col(id).alias("id"), row_key(id, text).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    length = prefix_length(similarity, recall)
    signed = stage(
        keyed.mapInArrow(_sign(words, length), f"id {kind}, key long, `set` long, shingles long, prefixes array<long>"), "signatures")
    texts = signed.filter("`set` is not null").groupBy("set").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"), F.count("*").alias("copies"),
        F.any_value("shingles").alias("shingles"), F.any_value("prefixes").alias("prefixes"))
    texts = stage(texts, "distinct-texts")

    places = texts.select("set", "shingles", F.posexplode("prefixes").alias("tree", "prefix"))
    # Buckets with the same members in several trees are verified once, in the first of them.
    buckets = places.groupBy("tree", "prefix").agg(
        F.count("*").alias("size"), F.sum("shingles").alias("shingles"),
        F.sum(F.shiftright(F.xxhash64("set"), 20)).alias("members")).filter("size > 1")
    buckets = buckets.groupBy("members", "size", "shingles").agg(F.min(F.struct("tree", "prefix")).alias("b"))
    # No more blocks than texts, however long these are.
    wanted = F.greatest(F.col("size") / BLOCK, F.least(F.col("shingles") / BLOCK_SHINGLES, "size"))
    buckets = buckets.select("b.*", F.ceil(wanted).cast("int").alias("blocks"))
    members = places.drop("shingles").join(stage(buckets, "near-buckets"), ["tree", "prefix"])
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    members = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # With several blocks, the pairs inside a block are the work of (block, block).
    members = members.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    chosen = texts.select("set", "copies", "prefixes", F.col("first.key").alias("key"))
    needed = members.groupBy("set").agg(F.collect_list(F.struct("tree", "prefix", "low", "high", "block")).alias("in"))
    needed = stage(needed.join(chosen, "set"), "near-candidates")
    held = keyed.select("key", "text").join(needed, "key").dropDuplicates(["set"])
    held = held.select("set", "copies", "prefixes", "text", F.inline("in"))
    found = held.groupBy("tree", "prefix", "low", "high").applyInArrow(_verify(words, similarity), "`set` long, root long, links long")
    found = stage(found.filter("links > 0"), "near-found")

    groups = _connect(found.filter("`set` != root").select("set", "root"))
    links = found.groupBy("set").agg(F.sum("links").alias("links"))
    texts = texts.select("set", "first", "copies").join(groups, "set", "left").join(links, "set", "left")
    texts = texts.withColumn("group", F.coalesce("group", "set"))
    named = texts.groupBy("group").agg(F.min("first").alias("lead"))
    texts = texts.join(named, "group").select("set", "lead", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    out = signed.select("id", "key", "set").join(stage(texts, "near-classes"), "set", "left")
    return out.select(
        "id", "key", F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("lead.id")).alias("class_id"),
        (F.col("set").isNull() | (F.col("key") == F.col("lead.key"))).alias("first"),
        F.coalesce("links", F.lit(0)).alias("n_links"))
