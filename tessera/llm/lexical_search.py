"""Rank all documents for each of a set of texts by the weighted words they share.

Scores are whole numbers, so every run and every partitioning gives the same ranking.
Documents are first reduced to their counts of the queries' words. From the corpus's
totals each count becomes an impact, and a tile of documents is multiplied with all
queries at once as dense matrices, over the words that the tile really has. The products
run in float64 on BLAS, which is exact below 2**53: the words are cut into tiles whose
sums can't reach that, and the tiles' sums are added as 64-bit integers.

Queries are read in blocks of bounded size, and each block is held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.best_rows import BestRows, merge_best
from tessera.llm.decontaminate import words_of
from tessera.llm.staging import stage
from tessera.llm.text import as_bytes, pieces

#: Queries and bytes of query text in a block.
BLOCK_ITEMS, BLOCK_BYTES = 1024, 4 << 20
#: Documents in a tile, and words in a tile of the vocabulary.
TILE_DOCS, TILE_WORDS = 512, 2048
#: No impact is larger, whatever the document.
MOST_IMPACT = 1_000_000
EXACT = 1 << 53


class Items(NamedTuple):
    """A block of queries: their distinct word hashes, sorted, and how often each query has which word."""

    ids: list
    vocabulary: np.ndarray
    word: np.ndarray
    item: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        hashes, item = words_of([(text or "").encode() for _, text in rows])
        vocabulary, word = np.unique(hashes, return_inverse=True)
        pair, count = np.unique(word * len(rows) + item, return_counts=True)
        return cls([i for i, _ in rows], vocabulary, pair // len(rows), pair % len(rows), count)


def _blocks(items: DataFrame) -> Iterator[Items]:
    rows: list[tuple] = []
    held = 0
    for id, text in items.distinct().toLocalIterator():
        size = len((text or "").encode())
        if rows and (len(rows) == BLOCK_ITEMS or held + size > BLOCK_BYTES):
            yield Items.of(rows)
            rows, held = [], 0
        rows.append((id, text))
        held += size
    if rows:
        yield Items.of(rows)


def _count(shared):
    """Rows (id, n, words, counts): a document's number of words, and its counts of the vocabulary's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, doc = words_of(as_bytes(piece.column(1)))
                total = np.bincount(doc, minlength=piece.num_rows)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                pair, count = np.unique(doc[known] * len(vocabulary) + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(pair, np.arange(piece.num_rows + 1) * len(vocabulary)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (pair % len(vocabulary), count)]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(total), *lists], ["id", "n", "words", "counts"])

    return run


def word_tiles(weights: np.ndarray, width: int = TILE_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut weights (words x queries) into tiles whose weighted impacts stay under 2**53.

    Yields the words of a tile and their weights. A word too heavy for any tile comes in
    several, each with a part of its weight.
    """
    limit = EXACT // MOST_IMPACT
    parts = weights.max(axis=1, initial=0) // (limit // 2) + 1
    word = np.repeat(np.arange(len(weights)), parts)
    part = np.arange(len(word)) - np.searchsorted(word, word)
    own, parts = weights[word], parts[word][:, None]
    own = own // parts + (part[:, None] < own % parts)
    start = 0
    while start < len(word):
        sums = np.cumsum(own[start : start + width], axis=0).max(axis=1, initial=0)
        stop = start + max(1, int(np.searchsorted(sums, limit)))
        yield word[start:stop], own[start:stop]
        start = stop


def _rank(shared, docs: int, words: int, k: int):
    """Rows (query, id, score): the best documents of a task for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight = shared.value
        best = BestRows(len(items.ids), k)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                tile = batch.slice(start, TILE_DOCS)
                n = np.asarray(tile.column(1))
                lists = tile.column(2)
                doc = np.repeat(np.arange(tile.num_rows), np.asarray(pc.list_value_length(lists)))
                if not len(doc):
                    continue
                count = np.asarray(tile.column(3).flatten()).astype(np.int64)
                present, column = np.unique(np.asarray(lists.flatten()), return_inverse=True)
                length = 75 + 25 * n * docs // words
                impact = 1_000_000_000 * count // (1000 * count + 12 * length[doc])
                # The queries' weights for the words that this tile has.
                mine = np.searchsorted(present, items.word)
                mine[mine == len(present)] = 0
                same = present[mine] == items.word
                weights = np.zeros((len(present), len(items.ids)), np.int64)
                weights[mine[same], items.item[same]] = items.count[same] * weight[items.word[same]]
                impacts = np.zeros((tile.num_rows, len(present)))
                impacts[doc, column] = impact
                scores = np.zeros((len(items.ids), tile.num_rows), np.int64)
                for word, own in word_tiles(weights):
                    scores += (own.T.astype(float) @ impacts[:, word].T).astype(np.int64)
                ids = np.asarray(tile.column(0).fill_null(np.iinfo(np.int64).max))
                best.add(scores, ids, scores > 0)
        ids = pa.array(best.id, mask=best.id == np.iinfo(np.int64).max)
        yield pa.RecordBatch.from_arrays([pa.array(best.query), ids, pa.array(best.score)], ["query", "id", "score"])

    return run


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each item best.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. A word
    that few documents have weighs more, its further occurrences in a document add less and
    less, and long documents get less for each. Returns ``item_id``, ``rank`` (from 1),
    ``id`` and ``score``, a whole number above 0. Equal scores are ranked by ascending id,
    documents without an id last. Ids are whole numbers. Null and empty texts match nothing.
    Equal items count once; items that share an id but not a text are ranked each for itself.
    """
    spark = docs.sparkSession
    body = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = items.schema[item_id].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, id long, score long")
    for block in _blocks(items.select(item_id, item_text)):
        if not len(block.vocabulary):
            continue
        counted = body.mapInArrow(
            _count(spark.sparkContext.broadcast(block.vocabulary)), "id long, n long, words array<int>, counts array<int>")
        counted = stage(counted.filter("n > 0"), "word-counts")
        n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
        held = np.zeros(len(block.vocabulary), np.int64)
        for r in counted.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
            held[r["word"]] = r["count"]
        weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
        shared = spark.sparkContext.broadcast((block, weight))
        found = counted.select("id", "n", "words", "counts").mapInArrow(
            _rank(shared, n_docs, n_words, k), "query long, id long, score long")
        names = spark.createDataFrame([*enumerate(block.ids)], f"query long, item_id {kind}")
        ranked = merge_best(found, k).join(names, "query").select("item_id", "rank", "id", "score")
        out = out.unionByName(stage(ranked, "ranked-documents"))
    return out
