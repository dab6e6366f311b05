"""Drop long lines that many documents share, wherever they stand.

Lines are compared by a 64-bit hash of their key: the line without white space
around it, A-Z in lower case. One aggregation counts the documents of every key. The
frequent ones go into minimal perfect hash indexes (:mod:`tessera.llm.line_index`),
sharded by hash so that each stays small, and documents look their lines up in the
arrays: every shard's index meets the hashes of its lines in one task, as packed arrays.

The most frequent lines would flood their shards, since one line can stand in a
third of all documents. The top ``hot_lines`` therefore form a small index of their
own, of fixed size, which every task holds. They are looked up on the spot.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.line_index import LineIndex
from tessera.llm.packed import pack
from tessera.llm.staging import row_key, stage
from tessera.llm.text import WHITE, Hasher, Joined, as_bytes, lower_ascii, mix, pieces

_PROBES = {"line": "u8", "key": "i8", "id": "i8"}
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Stands for a missing document id: below every other id.
NO_ID = -(1 << 63)


class Lines(NamedTuple):
    """The lines of some texts: owning text, key hash, and whether the key is long enough."""

    text: np.ndarray
    hash: np.ndarray
    long: np.ndarray


def lines_of(texts: list[bytes], min_chars: int) -> Lines:
    joined = Joined(texts)
    data = joined.data
    end = np.flatnonzero(data == 10)
    start = np.append(0, end[:-1] + 1)[: len(end)]
    text = joined.owner(end)
    filled = np.flatnonzero(~WHITE[data])
    if not len(filled):
        return Lines(text, np.zeros(len(text), np.uint64), np.zeros(len(text), bool))
    first, last = np.searchsorted(filled, start), np.searchsorted(filled, end)
    some = last > first
    a = np.where(some, filled[np.minimum(first, len(filled) - 1)], start)
    b = np.where(some, filled[np.maximum(last, 1) - 1] + 1, start)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    key = mix(Hasher(lower_ascii(data)).spans(a, b) + (b - a).astype(np.uint64) * _ODD)
    return Lines(text, key, chars[b] - chars[a] >= min_chars)


def _once_per_text(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs of long lines."""
    text, line = lines.text[lines.long], lines.hash[lines.long]
    order = np.lexsort((line, text))
    text, line = text[order], line[order]
    new = np.append(True, (text[1:] != text[:-1]) | (line[1:] != line[:-1]))[: len(text)]
    return text[new], line[new]


def _count(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                text, line = _once_per_text(lines_of(as_bytes(piece.column(1)), min_chars))
                ids = np.asarray(piece.column(0), dtype=np.int64)[text]
                order = np.lexsort((ids, line))
                lines, first, count = np.unique(line[order], return_index=True, return_counts=True)
                top = ids[order][first + count - 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lines.view(np.int64)), pa.array(count), pa.array(top)], ["line", "docs", "owner"])

    return run


def _index(batch: pa.Table) -> pa.Table:
    columns = [np.asarray(batch.column(c)) for c in ("line", "owner", "docs")]
    index = LineIndex.build(columns[0].view(np.uint64), columns[1], columns[2])
    return pa.table({"bucket": batch.column("bucket")[:1], "index": pa.array([index.to_bytes()], pa.binary())})


def _ask(min_chars: int, shards: int, hot: LineIndex):
    """Packed hashes of the lines that have to be looked up in the shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[tuple[np.ndarray, ...]] = []
            for piece in pieces(batch, "text"):
                text, line = _once_per_text(lines_of(as_bytes(piece.column(2)), min_chars))
                other = ~hot.find(line)[0]
                text, line = text[other], line[other]
                held.append((line, np.asarray(piece.column(0))[text], np.asarray(piece.column(1))[text]))
            if held:
                found = dict(zip(_PROBES, map(np.concatenate, zip(*held))))
                packed = pack(found, _shard(found["line"], shards), _PROBES)
                none = pa.nulls(packed.num_rows, pa.binary())
                yield pa.RecordBatch.from_arrays([*packed.columns, none], ["bucket", *_PROBES, "index"])

    return run


def _shard(line: np.ndarray, shards: int) -> np.ndarray:
    return (line >> np.uint64(32)) % np.uint64(shards)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's index comes first, then the lines that are looked up in it."""
    shard, index = None, None
    for batch in batches:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for row in batch.to_pylist():
            if row["index"] is not None:
                shard, index = row["bucket"], LineIndex.from_bytes(row["index"])
            elif row["bucket"] == shard:
                line, key, id = (np.frombuffer(row[c], kind) for c, kind in _PROBES.items())
                known, owner = index.find(line)
                drop = known & (owner != id)
                found.append((key[drop], line[drop].view(np.int64)))
        if found:
            key, line = map(np.concatenate, zip(*found))
            if len(key):
                order = np.argsort(key, kind="stable")
                keys, first = np.unique(key[order], return_index=True)
                offsets = pa.array(np.append(first, len(key)), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(line[order]))
                yield pa.RecordBatch.from_arrays([pa.array(keys), lists], ["key", "lines"])


def _drop(min_chars: int, hot: LineIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = as_bytes(piece.column(2))
                ids = np.asarray(piece.column(1), dtype=np.int64)
                lines = lines_of(texts, min_chars)
                known, owner = hot.find(lines.hash)
                gone = lines.long & known & (owner != ids[lines.text])
                lists = piece.column(3)
                named = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(lists).fill_null(0)))
                asked = np.asarray(lists.flatten(), dtype=np.int64).view(np.uint64) + mix(named.astype(np.uint64))
                gone |= lines.long & np.isin(lines.hash + mix(lines.text.astype(np.uint64)), asked)
                total = np.bincount(lines.text, minlength=len(texts))
                dropped = np.bincount(lines.text[gone], minlength=len(texts))
                ends = np.cumsum(total)
                for i in np.flatnonzero(dropped):
                    keep = ~gone[ends[i] - total[i] : ends[i]]
                    texts[i] = b"\n".join([t for t, k in zip(texts[i].split(b"\n"), keep) if k])
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total), pa.array(dropped)],
                    ["row", "text", "n_lines", "n_dropped"])

    return run


def drop_shared_lines(
    docs: DataFrame,
    keep: list[str],
    id: str = "doc_id",
    text: str = "text",
    min_docs: int = 5,
    min_chars: int = 40,
    shard_lines: int = 1 << 17,
    hot_lines: int = 1024,
) -> DataFrame:
    """Drop the lines whose key has ``min_chars`` characters and stands in ``min_docs`` documents.

    The document with the largest id that holds a key keeps its lines with it.
    Returns ``row`` (a struct of the columns named in ``keep``), ``text`` (the lines
    that stay, joined by newlines), ``n_lines`` (before) and ``n_dropped``. A null text
    is one empty line. Each row counts as a document, so repeated rows count again and
    all of them keep the lines that their id keeps. Rows without an id rank below all
    others. ``id`` has to be a whole number.
    """
    of = F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("id")
    body = F.coalesce(F.col(text), F.lit("")).alias("text")
    counts = docs.select(of, body).mapInArrow(_count(min_chars), "line long, docs long, owner long")
    frequent = counts.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("owner").alias("owner"))
    frequent = stage(frequent.filter(F.col("docs") >= min_docs), "frequent-lines")
    top = frequent.orderBy(F.desc("docs"), "line").limit(hot_lines).collect()
    hashes, sizes, owners = (np.array([r[i] for r in top], np.int64) for i in range(3))
    hot = LineIndex.build(hashes.view(np.uint64), owners, sizes)
    shards = -(-frequent.count() // shard_lines) + int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.shiftrightunsigned("line", 32), F.lit(shards)).cast("int").alias("bucket")
    indexes = frequent.select(bucket, "*").groupBy("bucket").applyInArrow(_index, "bucket int, index binary")
    packed = "bucket int, line binary, key binary, id binary, index binary"
    asked = docs.select(row_key(id, text).alias("key"), of, body).mapInArrow(_ask(min_chars, shards, hot), packed)
    drops = (
        asked.unionByName(indexes, allowMissingColumns=True)
        .repartition("bucket")
        .sortWithinPartitions("bucket", F.col("index").isNull())
        .mapInArrow(_answer, "key long, lines array<long>")
        .groupBy("key").agg(F.flatten(F.collect_list("lines")).alias("lines"))
    )
    rows = docs.select(F.struct(*keep).alias("row"), row_key(id, text).alias("key"), of, body)
    rows = rows.join(stage(drops, "lines-to-drop"), "key", "left").select("row", "id", "text", "lines")
    schema = StructType([rows.schema["row"], StructField("text", StringType()),
                         StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return rows.mapInArrow(_drop(min_chars, hot), schema)
