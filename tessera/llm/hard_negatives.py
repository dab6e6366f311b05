"""Find hard negatives: rows of another label that are close to an anchor, but not too close.

Vectors become whole numbers, so scores are exact and ties are real. The inner products of
a tile of candidates with all anchors are computed several candidates at a time: their
components are shifted to be non-negative and laid side by side in the bits of one wide
number, each in a field that its whole sum fits. One multiplication for each component
of an anchor then serves all of them, and the sums are read from their fields. Wide
numbers stay under 2**53, where float64 and with it BLAS is exact.

Anchors are read in blocks of bounded size. Each block is held against all rows twice: for
the anchors' positives, and for the negatives that the positives' scores ask for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.best_rows import BestRows, merge_best
from tessera.llm.staging import stage

#: Anchors in a block, and rows in a tile.
BLOCK_ANCHORS, TILE_ROWS = 4096, 1024
#: Bits of a wide number.
WIDE = 53


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products (anchors x rows) of whole-number vectors; those beyond 64 bits wrap around."""
    size = anchors.shape[1]
    up, shift = (max(1, int(np.abs(x).max(initial=0))) for x in (anchors, rows))
    bits = (size * 4 * up * shift).bit_length()
    if bits > WIDE:
        # Too large even for one field: halve the bits of the larger side.
        low = max(up, shift).bit_length() // 2
        if up > shift:
            high, rest = packed_products(anchors >> low, rows), packed_products(anchors & ((1 << low) - 1), rows)
        else:
            high, rest = packed_products(anchors, rows >> low), packed_products(anchors, rows & ((1 << low) - 1))
        return (high << low) + rest
    fields = WIDE // bits
    wide = np.zeros((-(-len(rows) // fields), size), np.int64)
    for field in range(fields):
        own = rows[field::fields] + shift
        wide[: len(own)] += own << (bits * field)
    sums = ((anchors + up).astype(float) @ wide.T.astype(float)).astype(np.int64)
    out = np.empty((len(anchors), len(wide) * fields), np.int64)
    for field in range(fields):
        out[:, field::fields] = (sums >> (bits * field)) & ((1 << bits) - 1)
    out = out[:, : len(rows)]
    return out - shift * anchors.sum(axis=1)[:, None] - up * rows.sum(axis=1)[None, :] - size * up * shift


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` components; missing ones are 0, further ones meet nothing."""
    length = np.asarray(pc.list_value_length(lists)).astype(np.int64)
    row = np.repeat(np.arange(len(lists)), length)
    column = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    out = np.zeros((len(lists), size), np.int64)
    inside = column < size
    out[row[inside], column[inside]] = np.asarray(lists.flatten())[inside]
    return out


def _search(shared, k: int):
    """Rows (query, id, score): the best of a task's rows for every query.

    A query is an anchor and the scores it accepts, among rows of its own label or of others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, ids, labels, query, low, high, own_label = shared.value
        best = BestRows(len(query), k)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                tile = batch.slice(start, TILE_ROWS)
                id, label = (np.asarray(tile.column(c)).astype(np.int64) for c in (0, 1))
                scores = packed_products(vectors, _matrix(tile.column(2), vectors.shape[1]))
                allowed = (labels[:, None] == label) & (ids[:, None] != id) if own_label else labels[:, None] != label
                scores, allowed = scores[query], allowed[query]
                best.add(scores, id, allowed & (scores >= low[:, None]) & (scores <= high[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.id, best.score)], ["query", "id", "score"])

    return run


def _blocks(anchors: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors, ids and labels of up to :data:`BLOCK_ANCHORS` anchors at a time."""
    rows: list = []

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = pa.array([r[2] for r in rows], pa.list_(pa.int64()))
        vectors = _matrix(lists, max(len(r[2]) for r in rows))
        return vectors, *(np.array([r[i] for r in rows], np.int64) for i in (0, 1))

    for row in anchors.toLocalIterator():
        rows.append(row)
        if len(rows) == BLOCK_ANCHORS:
            yield block()
            rows = []
    if rows:
        yield block()


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    A component x counts as floor(256 * x), and a row's score is its inner product with the
    anchor. An anchor's positives are the ``positives`` best other rows of its label. For
    each, the ``negatives`` best rows of other labels are returned whose score is within
    ``band`` percent of the positive's. Equal scores are ranked by ascending id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Ids and labels are whole numbers. Rows without
    an id or a label, and those whose vector is null or has a null or non-finite component,
    take no part. An empty vector scores 0, and of vectors of different lengths only the
    common components count. Repeated rows count each, but none is a positive of its own id.
    """
    spark = rows.sparkSession
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    usable = stage(
        usable.select(
            F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor")),
        "whole-vectors")
    candidates = usable.select("id", "label", "vector")
    found_schema = "query long, id long, score long"
    out = spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for vectors, ids, labels in _blocks(usable.filter("anchor").select("id", "label", "vector")):
        every, any_score = np.arange(len(ids)), np.iinfo(np.int64)
        ask = (vectors, ids, labels, every, np.full(len(ids), any_score.min), np.full(len(ids), any_score.max), True)
        found = candidates.mapInArrow(_search(spark.sparkContext.broadcast(ask), positives), found_schema)
        near = merge_best(found, positives).orderBy("query", "rank").collect()
        if not near:
            continue
        anchor, score = (np.array([r[c] for r in near], np.int64) for c in ("query", "score"))
        low, high = -((-band[0] * score) // 100), band[1] * score // 100
        shared = spark.sparkContext.broadcast((vectors, ids, labels, anchor, low, high, False))
        found = merge_best(candidates.mapInArrow(_search(shared, negatives), found_schema), negatives)
        pairs = spark.createDataFrame(
            [(i, int(ids[r["query"]]), r["id"], r["score"]) for i, r in enumerate(near)],
            "query long, anchor_id long, positive_id long, positive_score long")
        mined = found.join(pairs, "query").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))
        out = out.unionByName(stage(mined, "hard-negatives"))
    return out
