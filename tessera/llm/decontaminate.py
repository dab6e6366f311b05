"""Find training documents that contain passages of benchmark items.

A passage counts from ``span`` words on (or a whole item, if that is shorter).
Documents and items are fingerprinted by winnowing: of all five-word grams that start
in a stretch of ``span`` words, the one with the smallest hash is kept. The choice
depends on the stretch alone, so two texts that share one share a fingerprint, and
joining fingerprints misses no passage. Hits are then extended: in a document with a
common fingerprint, every window that some item has is found by its hash, and the words
it covers are marked.

Fingerprints and windows of the items are also marked in bit arrays of fixed size that
every task holds. Nearly all of the documents' own fail them and never leave their task.
Items' texts never meet the documents, and windows that the same items share, such as
those of a common instruction, lead to one list of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.staging import row_key, stage
from tessera.llm.text import WORD, Hasher, Joined, as_bytes, lower_ascii, mix, pieces, runs, word_grams

#: Words in a fingerprinted gram.
GRAM = 5
#: Bits of the array that sifts fingerprints (a power of two).
SIEVE_BITS = 1 << 22


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and owning text of every word: digits, letters A-Z without regard to case, and all beyond ASCII."""
    joined = Joined(texts)
    data = lower_ascii(joined.data)
    start, end = runs(WORD[data])
    return mix(Hasher(data).spans(start, end)), joined.owner(start)


def winnow(word: np.ndarray, text: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and their texts: the smallest gram of every ``span`` words of one text."""
    gram, at = word_grams(word, text, GRAM)
    reach = span - GRAM + 1
    if len(gram) < reach:
        return gram[:0], at[:0]
    stretch = np.lib.stride_tricks.sliding_window_view(gram, reach)
    inside = text[at[reach - 1 :]] == text[at[: len(stretch)]]
    pick = np.unique((np.argmin(stretch, axis=1) + np.arange(len(stretch)))[inside])
    return gram[pick], text[at[pick]]


def _marked(hashes: np.ndarray, sieve) -> np.ndarray:
    """Which hashes have their bit set; all of them without a sieve."""
    if sieve is None:
        return np.ones(len(hashes), bool)
    bit = (hashes & np.uint64(SIEVE_BITS - 1)).astype(np.int64)
    return sieve.value[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1) == 1


def _sieve(hashes: DataFrame):
    """A broadcast bit array with the bits of a column ``hash`` set."""
    bit = F.col("hash").bitwiseAND(SIEVE_BITS - 1)
    words = hashes.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
    sieve = np.zeros(SIEVE_BITS // 64, np.uint64)
    for r in words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        sieve[r["at"]] = r["bits"] % (1 << 64)
    return hashes.sparkSession.sparkContext.broadcast(sieve)


def _fingerprints(span: int, short: list[int], sieve):
    """Rows (key, hash): winnowed grams, and whole runs of each length that a short item has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                word, text = words_of(as_bytes(piece.column(1)))
                found = [winnow(word, text, span)]
                for n in short:
                    gram, at = word_grams(word, text, n)
                    found.append((gram, text[at]))
                prints, owner = map(np.concatenate, zip(*found))
                passed = _marked(prints, sieve)
                keys = np.asarray(piece.column(0), dtype=np.int64)[owner[passed]]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[passed].view(np.int64))], ["key", "hash"])

    return run


def _windows(span: int, short: list[int], sieve):
    """Rows (key, hash, at, n): the windows of ``n`` words from word ``at`` on.

    Without a sieve the texts are items: their windows have ``span`` words, or all if there are fewer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                word, text = words_of(as_bytes(piece.column(1)))
                key = np.asarray(piece.column(0), dtype=np.int64)
                first = np.searchsorted(text, np.arange(piece.num_rows))
                size = np.bincount(text, minlength=piece.num_rows)
                for n in [*short, span]:
                    hashes, at = word_grams(word, text, n)
                    keep = _marked(hashes, sieve)
                    if sieve is None:
                        keep &= np.minimum(size[text[at]], span) == n
                    hashes, at = hashes[keep], at[keep]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[text[at]]), pa.array(hashes.view(np.int64)), pa.array(at - first[text[at]]),
                         pa.array(np.full(len(at), n))],
                        ["key", "hash", "at", "n"])

    return run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            _, text = words_of(as_bytes(piece.column(2)))
            n_words = pa.array(np.bincount(text, minlength=piece.num_rows))
            yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), n_words], ["row", "key", "n_words"])


def _covered(windows: str) -> Column:
    """Words inside at least one of the windows (at, n)."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))

    def add(held: Column, window: Column) -> Column:
        end = F.greatest(held["end"], window["at"] + window["n"])
        return F.struct((held["words"] + end - F.greatest(held["end"], window["at"])).alias("words"), end.alias("end"))

    return F.aggregate(F.array_sort(windows), start, add, lambda held: held["words"])


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    span: int = 10,
) -> DataFrame:
    """Mark the words of each document that stand inside a passage of a benchmark item.

    Returns ``row`` (a struct of the columns named in ``keep``), ``n_words``, ``n_hit``
    and ``items`` (ids of the items found, as strings, sorted, each once). Null and empty
    texts have no words and match nothing. An item without an id marks words but isn't
    listed; repeated items count once.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    items = stage(items.distinct().select("item", "text", row_key("item", "text").alias("key")), "benchmark-items")
    texts = items.select("key", "text")
    lengths = texts.select(F.lit(0).alias("row"), "key", "text").mapInArrow(_count_words, "row int, key long, n_words long")
    short = sorted(r.n_words for r in lengths.filter(F.col("n_words").between(1, span - 1)).select("n_words").distinct().collect())

    prints = stage(texts.mapInArrow(_fingerprints(span, short, None), "key long, hash long").select("hash").distinct(), "benchmark-prints")
    windows = "key long, hash long, at long, n long"
    held = texts.mapInArrow(_windows(span, short, None), windows).join(items.select("key", "item"), "key")
    held = stage(held.select("hash", "item").distinct(), "benchmark-windows")
    # Windows of the same items are known by the first of them.
    sets = held.groupBy("hash").agg(F.count("*").alias("size"), F.sum(F.shiftright(F.xxhash64("item"), 20)).alias("members"))
    leads = sets.groupBy("size", "members").agg(F.min("hash").alias("lead"))
    sets = stage(sets.join(leads, ["size", "members"]).select("hash", "lead"), "benchmark-sets")

    body = F.coalesce(F.col(text), F.lit("")).alias("text")
    keyed = docs.select(row_key(id, text).alias("key"), body)
    suspects = keyed.mapInArrow(_fingerprints(span, short, _sieve(prints)), "key long, hash long")
    suspects = stage(suspects.join(prints, "hash", "left_semi").select("key").distinct(), "benchmark-suspects")
    found = keyed.join(suspects, "key", "left_semi").mapInArrow(_windows(span, short, _sieve(sets)), windows)
    found = stage(found.join(sets, "hash").select("key", "at", "n", "lead"), "benchmark-found")
    hits = found.groupBy("key").agg(F.collect_set(F.struct("at", "n")).alias("windows"))
    listed = found.select("key", "lead").distinct().join(held.withColumnRenamed("hash", "lead"), "lead")
    listed = listed.groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("items"))
    hits = stage(hits.select("key", _covered("windows").alias("n_hit")).join(listed, "key"), "benchmark-hits")

    rows = docs.select(F.struct(*keep).alias("row"), row_key(id, text).alias("key"), body)
    schema = StructType([*rows.schema.fields[:2], StructField("n_words", LongType())])
    return rows.mapInArrow(_count_words, schema).join(hits, "key", "left").select(
        "row", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
