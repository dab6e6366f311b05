"""Remove stretches of text that occur more than once anywhere in a corpus.

A window of ``width`` bytes is repeated when the same bytes also start at
another place, in the same document or another; every byte inside a repeated
window goes. This is a suffix sort that stops at depth ``width``: suffixes that
agree that far are the repeated windows. It runs in passes from the most
significant digit down, and each pass keeps only suffixes that still have a
partner:

1. *Anchors.* Each window owns its smallest 100-byte gram (by hash, the
   leftmost on ties). The choice depends on the window's bytes alone, so equal
   windows own equal grams. Neighbouring windows that own the same gram form a
   segment, and only segments are sorted: by gram, then by all their bytes. Equal
   segments are repeated throughout; a gram without a second place rules out all
   its windows.
2. *Windows.* Where segments share a gram but not all bytes (the ends of a
   repeated passage), their windows are sorted one by one.

Each pass deals hashes to buckets by their leading bits, and a bucket sorts its
arrays. A task first settles what repeats among its own texts and sends one
record for it, so a passage that a third of all documents share reaches its
bucket once per task and not once per document. Equality is decided by 64-bit
hashes of the whole gram, segment or window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.packed import by_key, pack, packed_schema, unpack
from tessera.llm.staging import partitions_for, row_key, stage
from tessera.llm.text import Hasher, Joined, as_bytes, mix, pieces

#: Records that a task gathers before it deals them out.
CHUNK = 1_500_000

_SEGMENTS = {"gram": "u8", "segment": "u8", "key": "i8", "start": "i4", "windows": "i4", "state": "u1"}
_WINDOWS = {"window": "u8", "key": "i8", "start": "i4", "state": "u1"}
_ANSWERS = {"key": "i8", "start": "i4", "windows": "i4", "mixed": "u1"}
# States: a record that waits for an answer; one that only speaks for texts
# settled in its own task; the same, where the first of equal segments may still
# have to be sorted by windows; and two kinds of settled record.
_ASKS, _SPEAKS, _STANDS, _REPEATED, _MIXED = range(5)


def segments_of(texts: list[bytes], width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Segments of the texts: gram hash, segment hash, text number, start in the text, number of windows."""
    joined = Joined(texts)
    hasher = Hasher(joined.data)
    grams = mix(hasher.windows(gram))
    reach = width - gram + 1
    if len(grams) < reach:
        return tuple(np.zeros(0, t) for t in ("u8", "u8", "i8", "i8", "i8"))
    bits = np.uint64(len(joined.data).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step * 2 <= reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if reach > step:
        least = np.minimum(least[: step - reach], least[reach - step :])
    windows = joined.per_text(np.zeros(0, np.int64)) + np.maximum(0, joined.lengths - width + 1)
    text = np.repeat(np.arange(len(texts)), windows)
    start = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = joined.starts[text] + start
    anchor = (least[place] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(np.append(first, len(anchor)))
    at = place[first]
    return grams[anchor[first]], mix(hasher.spans(at, at + count - 1 + width)), text[first], start[first], count


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by the keys, and for each sorted row whether a group starts there."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        s = k[order]
        new[1:] |= s[1:] != s[:-1]
    return order, new


def _sizes(new: np.ndarray) -> np.ndarray:
    """For each sorted row, the size of its group."""
    group = np.cumsum(new) - 1
    return np.bincount(group)[group] if len(new) else np.zeros(0, np.int64)


def _bucket(digit: np.ndarray, buckets: int) -> np.ndarray:
    return (digit >> np.uint64(32)) % np.uint64(buckets)


def _deal(columns: dict[str, np.ndarray], digit: str, types: dict[str, str], buckets: int) -> pa.RecordBatch:
    """Open records go by their leading digit, settled ones by their text.

    Records of one text stay together, which lets the shuffle compress keys and starts.
    """
    order = np.lexsort((columns["start"], columns["key"]))
    columns = {k: v[order] for k, v in columns.items()}
    settled = columns["state"] >= _REPEATED
    return pack(columns, _bucket(np.where(settled, mix(columns["key"].view(np.uint64)), columns[digit]), buckets), types)


def _tell(answers: dict[str, np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Answers go by their text."""
    if len(answers["key"]):
        yield pack(answers, _bucket(mix(answers["key"].view(np.uint64)), buckets), _ANSWERS)


def _per_text(mixed: int):
    """One row per text from a partition that has all its answers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = unpack(batches, _ANSWERS)
        of_kind = found["mixed"] == mixed
        if of_kind.any():
            yield by_key(found["key"][of_kind], {k: found[k][of_kind] for k in ("start", "windows")})

    return run


def _sort_segments(c: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """Settle a task's own repeats, then one record for each gram."""
    order, new = _groups(c["gram"], c["segment"])
    c = {k: v[order] for k, v in c.items()}
    copies = _sizes(new)
    new_gram = np.append(True, c["gram"][1:] != c["gram"][:-1])[: len(new)]
    kinds = np.bincount(np.cumsum(new_gram) - 1, new)[np.cumsum(new_gram) - 1]
    several = kinds > 1
    told = [
        {k: v[copies > 1] for k, v in c.items()} | {"state": np.full((copies > 1).sum(), _REPEATED)},
        {k: v[new & several] for k, v in c.items()} | {"state": np.full((new & several).sum(), _MIXED)},
    ]
    for t in told:
        t["gram"] = t["segment"] = np.zeros(len(t["key"]), np.uint64)
    lead = {k: v[new_gram] for k, v in c.items()}
    lead["state"] = np.where(several[new_gram], _SPEAKS, np.where(copies[new_gram] > 1, _STANDS, _ASKS))
    both = {k: np.concatenate([lead[k], *(t[k] for t in told)]) for k in _SEGMENTS}
    return _deal(both, "gram", _SEGMENTS, buckets)


def _segment_task(width: int, gram: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        rows = 0
        for batch in batches:
            for piece in pieces(batch, "text"):
                grams, segments, text, start, count = segments_of(as_bytes(piece.column(1)), width, gram)
                key = np.asarray(piece.column(0), dtype=np.int64)
                held.append({"gram": grams, "segment": segments, "key": key[text], "start": start, "windows": count})
                rows += len(grams)
                if rows >= CHUNK:
                    yield _sort_segments({k: np.concatenate([h[k] for h in held]) for k in held[0]}, buckets)
                    held, rows = [], 0
        if rows:
            yield _sort_segments({k: np.concatenate([h[k] for h in held]) for k in held[0]}, buckets)

    return run


def _match_segments(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Answer for every segment with a partner: repeated throughout, or to be sorted by windows."""
    c = unpack(batches, _SEGMENTS)
    settled = c["state"] >= _REPEATED
    told = {k: v[settled] for k, v in c.items()}
    # The sort is stable: among equal segments, records that only speak for others come last.
    speaks = c["state"] == _SPEAKS
    waiting = np.concatenate([np.flatnonzero(~settled & ~speaks), np.flatnonzero(speaks)])
    c = {k: v[waiting] for k, v in c.items()}
    order, new = _groups(c["gram"], c["segment"])
    c = {k: v[order] for k, v in c.items()}
    new_gram = np.append(True, c["gram"][1:] != c["gram"][:-1])[: len(new)]
    group = np.cumsum(new_gram) - 1
    whole = (_sizes(new) > 1) & (c["state"] == _ASKS)
    # A gram with several segments: one record of each is sorted by windows. A task
    # that speaks for others has seen to its own, but not to equal segments elsewhere.
    several = (np.bincount(group, new) > 1) | (np.bincount(group, c["state"] == _SPEAKS) > 0)
    mixed = new & several[group] & (c["state"] != _SPEAKS)
    answers = {k: np.concatenate([c[k][whole], c[k][mixed], told[k]]) for k in ("key", "start", "windows")}
    answers["mixed"] = np.concatenate([np.zeros(whole.sum()), np.ones(mixed.sum()), told["state"] == _MIXED])
    yield from _tell(answers, buckets)


def _sort_windows(c: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    order, new = _groups(c["window"])
    c = {k: v[order] for k, v in c.items()}
    copies = _sizes(new)
    told = {k: v[copies > 1] for k, v in c.items()} | {"state": np.full((copies > 1).sum(), _REPEATED)}
    told["window"] = np.zeros(len(told["key"]), np.uint64)
    lead = {k: v[new] for k, v in c.items()} | {"state": np.where(copies[new] > 1, _SPEAKS, _ASKS)}
    return _deal({k: np.concatenate([lead[k], told[k]]) for k in _WINDOWS}, "window", _WINDOWS, buckets)


def _window_task(width: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        rows = 0
        for batch in batches:
            for piece in pieces(batch, "text"):
                joined = Joined(as_bytes(piece.column(1)))
                key = np.asarray(piece.column(0), dtype=np.int64)
                starts, counts = piece.column(2), piece.column(3)
                each = np.repeat(np.arange(piece.num_rows), np.asarray(pc.list_value_length(starts)))
                spans = np.stack([each, np.asarray(starts.flatten()), np.asarray(counts.flatten())])
                text, start, count = np.unique(spans, axis=1).astype(np.int64)
                each = np.repeat(np.arange(len(text)), count)
                offset = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                at = joined.starts[text[each]] + offset
                window = mix(Hasher(joined.data).spans(at, at + width))
                held.append({"window": window, "key": key[text[each]], "start": offset})
                rows += len(window)
                if rows >= CHUNK:
                    yield _sort_windows({k: np.concatenate([h[k] for h in held]) for k in held[0]}, buckets)
                    held, rows = [], 0
        if rows:
            yield _sort_windows({k: np.concatenate([h[k] for h in held]) for k in held[0]}, buckets)

    return run


def _match_windows(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    c = unpack(batches, _WINDOWS)
    settled = c["state"] >= _REPEATED
    order, new = _groups(c["window"][~settled])
    hit = np.zeros(len(order), bool)
    hit[order] = _sizes(new) > 1
    found = settled.copy()
    found[~settled] = hit & (c["state"][~settled] == _ASKS)
    one = np.ones(found.sum())
    yield from _tell({"key": c["key"][found], "start": c["start"][found], "windows": one, "mixed": 0 * one}, buckets)


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = as_bytes(piece.column(1))
                joined = Joined(texts)
                starts, counts = piece.column(2), piece.column(3)
                text = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(starts).fill_null(0)))
                start = joined.starts[text] + np.asarray(starts.flatten(), dtype=np.int64)
                edges = np.zeros(len(joined.data) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + np.asarray(counts.flatten()) - 1 + width, -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed = joined.per_text(joined.owner(np.flatnonzero(gone)))
                spans = joined.per_text(joined.owner(np.flatnonzero(gone & ~np.append(False, gone[:-1]))))
                kept = [
                    joined.data[a:b][~gone[a:b]].tobytes() if r else t
                    for t, a, b, r in zip(texts, joined.starts, joined.ends, removed)
                ]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(kept, pa.binary()), pa.array(joined.lengths),
                     pa.array(removed), pa.array(spans)],
                    ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return run


def remove_repeated_text(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 200) -> DataFrame:
    """Cut every byte that lies in a ``width``-byte string found in two or more places.

    Returns one row per input row: ``id``, ``kept`` (the remaining bytes, as
    binary since a cut may fall inside a character), ``n_bytes``, ``n_removed``
    and ``n_spans`` (maximal removed runs). Places may overlap. A null text
    counts as empty, a text shorter than ``width`` stays whole, repeated rows are
    repeats of each other, and other columns are ignored. ``docs`` has to give the
    same rows in the same order when a lost task is repeated, as tables read from
    files do.
    """
    base = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = base.select(row_key("id", "text").alias("key"), "text", "id")
    parts = partitions_for(base, "text")
    buckets = 2 * parts

    def per_text(answers: DataFrame, mixed: int) -> DataFrame:
        lists = "key long, start array<int>, windows array<int>"
        return answers.repartition(parts, "bucket").mapInArrow(_per_text(mixed), lists)

    def dealt(df: DataFrame, task, types: dict[str, str], match) -> DataFrame:
        records = df.mapInArrow(task, packed_schema(types)).repartition(parts, "bucket")
        return records.mapInArrow(partial(match, buckets=buckets), packed_schema(_ANSWERS))

    segments = dealt(keyed.select("key", "text"), _segment_task(width, width // 2, buckets), _SEGMENTS, _match_segments)
    segments = stage(segments, "repeated-segments")
    # Sorted, so that a repeated task meets the texts in the same order.
    undecided = keyed.join(per_text(segments, 1), "key").select("key", "text", "start", "windows").sortWithinPartitions("key")
    windows = dealt(undecided, _window_task(width, buckets), _WINDOWS, _match_windows)
    return keyed.join(per_text(segments.unionByName(windows), 0), "key", "left").select("id", "text", "start", "windows").mapInArrow(
        _cut(width),
        f"id {docs.schema[id].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long",
    )
