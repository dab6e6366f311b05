"""Find toxic passages by the words in them, and score texts by the passages found.

Every word has log-odds of toxicity: how much likelier a text with this word is labelled
toxic than any text. They come from counts of labelled texts with Dirichlet priors in a
chain. The rate of a word is pulled towards that of its first eight bytes, theirs towards
that of the first six, and so on down to the rate of all texts. A rare form of a common
insult is so judged by its stem, and a rare harmless word stays near 0.

A toxic passage is a run of words whose log-odds, less a toll for each word, add up to a
maximum: it can't gain by growing or shrinking. One linear scan finds all of them. What
such sums reach by chance follows an extreme-value distribution, fitted on harmless texts
that the counts don't hold. It tells how many passages of this weight a harmless text of
this length would have, and passages expected less than once are significant. Their joint
evidence becomes a probability through a logistic curve.

The counts of all labelled texts are kept in two hashed tables of fixed size, of which the
smaller count holds, so the model doesn't grow with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StructField, StructType

from tessera.llm.packed import pack, packed_schema
from tessera.llm.quality_classifier import fit_curve
from tessera.llm.text import WORD, Hasher, Joined, as_bytes, lower_ascii, mix, pieces, runs

#: A word is known by its first so many bytes; the last length stands for the whole word.
STEMS = (4, 5, 6, 8, 64)
#: Tables of counts, and slots in each (a power of two).
TABLES, SLOTS = 2, 1 << 20
#: Slots whose counts travel together.
SHARE = 1 << 14
#: Labelled texts that a prior weighs as much as.
PRIOR = 4.0
#: What each word costs its passage, so that harmless words end it.
TOLL = 1.0

#: What is sent of a slot: its place in its share, and the texts of either label.
_COUNTS = {"place": "<u2", "clean": "<u4", "toxic": "<u4"}


class _Words:
    """The words of some texts: hashes of their stems (stems x words), their texts and their places."""

    def __init__(self, texts: list[bytes]):
        self.joined = Joined(texts)
        self.data = lower_ascii(self.joined.data)
        self.start, self.end = runs(WORD[self.data])
        self.text = self.joined.owner(self.start)
        hasher = Hasher(self.data)
        self.stems = np.stack(
            [mix(hasher.spans(self.start, np.minimum(self.end, self.start + n)) + np.uint64(n)) for n in STEMS])


def _slots(stems: np.ndarray) -> list[np.ndarray]:
    """The slot of each stem in every table."""
    return [(stems >> np.uint64(32 * t) & np.uint64(SLOTS - 1)).astype(np.int64) + t * SLOTS for t in range(TABLES)]


def passages(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal passages of one text: (first run, last run, weight).

    ``sums`` holds the running sum of the words' weights, from 0 before the first word;
    ``first`` and ``last`` are the bounds of the runs of positive weights in it. Each open
    passage remembers the nearest one before it that started lower, so that every run is
    looked at a bounded number of times on average.
    """
    low, high, begin, end, before = [], [], [], [], []
    for i, (left, right) in enumerate(zip(sums[first].tolist(), sums[last].tolist())):
        start = i
        while True:
            j = len(low) - 1
            while j >= 0 and low[j] >= left:
                j = before[j]
            if j < 0 or high[j] >= right:
                break
            # The passage at j gains by reaching up to here.
            left, start = low[j], begin[j]
            for held in (low, high, begin, end, before):
                del held[j:]
        for held, value in ((low, left), (high, right), (begin, start), (end, i), (before, j)):
            held.append(value)
    return [(b, e, h - v) for b, e, h, v in zip(begin, end, high, low)]


class ToxicityModel(NamedTuple):
    """Texts with each stem by label, the extreme-value distribution and the curve from evidence to a score."""

    counts: np.ndarray
    usual: float
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 0.0
    offset: float = 0.0

    def log_odds(self, stems: np.ndarray) -> np.ndarray:
        """How far each word raises the log-odds of a toxic text."""
        share = np.full(stems.shape[1], self.usual)
        for stem in stems:
            clean, toxic = np.minimum.reduce([self.counts[:, s] for s in _slots(stem)])
            share = (toxic + PRIOR * share) / (clean + toxic + PRIOR)
        return np.log(share / (1 - share)) - np.log(self.usual / (1 - self.usual))

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """For each text its number of words and its passages as (start, end, weight), in characters."""
        words = _Words(texts)
        weight = self.log_odds(words.stems) - TOLL
        chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
        bounds = np.searchsorted(words.text, np.arange(len(texts) + 1))
        out = []
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            first, last = runs(weight[a:b] > 0)
            found = passages(np.append(0.0, np.cumsum(weight[a:b])), first, last) if len(first) else []
            zero = chars[words.joined.starts[i]]
            out.append([(int(chars[words.start[a + first[s]]] - zero), int(chars[words.end[a + last[e] - 1]] - zero), w)
                        for s, e, w in found])
        return np.diff(bounds), out

    def evidence(self, words: int, weight: float) -> float:
        """Minus the logarithm of the passages of this weight that a harmless text would have; 0 if not significant."""
        return max(0.0, self.decay * weight - float(np.log(self.rate * max(1, words))))


def _packed(counts: np.ndarray) -> pa.RecordBatch:
    slot = np.flatnonzero(counts.any(axis=0))
    return pack({"place": slot % SHARE, "clean": counts[0, slot], "toxic": counts[1, slot]}, slot // SHARE, _COUNTS)


def _unpacked(share: int, part: dict) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a share and their counts (labels x slots)."""
    place, *counts = (np.frombuffer(part[name], kind).astype(np.int64) for name, kind in _COUNTS.items())
    return share * SHARE + place, np.stack(counts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each stem, by label: one set of tables for a task."""
    counts = np.zeros((2, TABLES * SLOTS), np.int64)
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = _Words(as_bytes(piece.column(1)))
            toxic = np.asarray(piece.column(0)).astype(np.int64)[words.text]
            text = mix(words.text.astype(np.uint64))
            for stem in words.stems:
                _, once = np.unique(stem + text, return_index=True)
                for slot in _slots(stem[once]):
                    np.add.at(counts.reshape(-1), toxic[once] * TABLES * SLOTS + slot, 1)
    yield _packed(counts)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of all tasks' counts for the slots of a partition."""
    counts = np.zeros((2, TABLES * SLOTS), np.int64)
    for batch in batches:
        for part in batch.to_pylist():
            slot, own = _unpacked(part["bucket"], part)
            counts[:, slot] += own
    yield _packed(counts)


def _weigh(shared):
    """Rows (toxic, words, weights) of the texts that the calibration reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, found = shared.value.find(as_bytes(piece.column(1)))
                weights = pa.array([[w for _, _, w in x] for x in found], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(words), weights], ["toxic", "words", "weights"])

    return run


def fit_extremes(most: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Decay and rate of P(most >= x) = 1 - exp(-rate * words * exp(-decay * x)), by likelihood."""
    best = (-np.inf, 1.0, 1.0)
    for decay in np.geomspace(0.05, 20, 200):
        rate = len(most) / np.sum(words * np.exp(-decay * most))
        fit = len(most) * np.log(decay * rate) - decay * most.sum()
        best = max(best, (float(fit), float(decay), float(rate)))
    return best[1:]


def learn_toxicity(
    labelled: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", texts: int = 20_000
) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0.

    Four fifths of them, chosen by a hash of the id, are counted, whatever their number. Of
    the rest about ``texts`` calibrate the score. Rows of any other label are left out. Where
    one of the labels is missing, every text gets about the score of the other.
    """
    spark = labelled.sparkSession
    place = F.pmod(F.xxhash64(F.col(id), F.lit("calibrate")), F.lit(1 << 20)) / (1 << 20)
    rows = labelled.select(F.col(label).cast("int").alias("toxic"), F.coalesce(F.col(text), F.lit("")).alias("text"), place.alias("place"))
    rows = rows.filter("toxic in (0, 1)")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    usual = (toxic + 0.5) / (total + 1)

    parts = rows.filter("place >= 0.2").select("toxic", "text").mapInArrow(_count, packed_schema(_COUNTS))
    parts = parts.repartition("bucket").mapInArrow(_add, packed_schema(_COUNTS))
    counts = np.zeros((2, TABLES * SLOTS), np.int64)
    for part in parts.toLocalIterator():
        slot, own = _unpacked(part["bucket"], part)
        counts[:, slot] = own
    model = ToxicityModel(counts, usual)

    share = min(0.2, texts / max(1, total))
    found = rows.filter(F.col("place") < share).select("toxic", "text").mapInArrow(
        _weigh(spark.sparkContext.broadcast(model)), "toxic int, words long, weights array<double>").collect()
    harmless = [r for r in found if not r["toxic"] and r["words"]]
    if harmless:
        most = np.array([max(r["weights"], default=0.0) for r in harmless])
        decay, rate = fit_extremes(most, np.array([r["words"] for r in harmless]))
        model = model._replace(decay=decay, rate=rate)
    y = np.array([r["toxic"] for r in found], float)
    if len(set(y.tolist())) < 2:
        return model._replace(slope=1.0 if 0 < toxic < total else 0.0, offset=float(np.log(usual / (1 - usual))))
    x = np.array([[sum(model.evidence(r["words"], w) for w in r["weights"])] for r in found])
    slopes, offset = fit_curve(np.log1p(x), y, np.ones(len(y)))
    return model._replace(slope=max(0.0, float(slopes[0])), offset=float(offset))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, found = model.find(as_bytes(piece.column(1)))
                rated = [[(s, e, model.evidence(n, w)) for s, e, w in x] for n, x in zip(words.tolist(), found)]
                rated = [[{"start": s, "end": e, "evidence": v} for s, e, v in x if v > 0] for x in rated]
                joint = np.log1p(np.array([sum(p["evidence"] for p in x) for x in rated]))
                score = 1 / (1 + np.exp(-np.clip(model.offset + model.slope * joint, -30, 30)))
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(words), pa.array(score), pa.array(rated, kind)],
                    ["row", "n_words", "score", "passages"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Score every whole text from 0 (harmless) to 1 (toxic).

    Returns ``row`` (a struct of the columns named in ``keep``), ``n_words``, ``score`` and
    ``passages``: every significant toxic passage with its start and end in characters
    (from 0, end excluded) and its evidence. A text without words, or a null one, has no
    passage and the score of a harmless text.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = StructType([rows.schema["row"], StructField("n_words", LongType()), StructField("score", DoubleType())])
    schema = schema.add("passages", DataType.fromDDL("array<struct<start:int,end:int,evidence:double>>"))
    return rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), schema)
