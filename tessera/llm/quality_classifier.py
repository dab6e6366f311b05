"""A quality classifier by compression.

One dictionary holds text labelled good, one text labelled bad. How much smaller the good
one packs a text than the bad one, per byte, says which it is like. The same is done for
the shapes of the texts (letters, capitals and digits each as one sign), which show
shouting, tables and stray symbols in any language. A logistic curve, fitted on labelled
texts that the dictionaries at hand don't hold, turns the two differences into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.compression import build_dictionary, compressed_sizes, sample_texts
from tessera.llm.text import as_bytes, pieces


_SHAPE = bytes(
    ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else ord("a") if b >= 128 or 97 <= b <= 122 else b
    for b in range(256))
#: A text of so many bytes counts half; a shorter one says less and stays closer to the usual score.
HALF = 64
#: Parts that the labelled texts are dealt into to fit the curve.
PARTS = 5


class QualityModel(NamedTuple):
    """Dictionaries of good and bad text and of their shapes, and the curve from the differences to a score."""

    dictionaries: list[bytes]
    usual: np.ndarray
    slopes: np.ndarray
    offset: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        far = (differences(texts, self.dictionaries) - self.usual) * (lengths / (lengths + HALF))[:, None]
        return 1 / (1 + np.exp(-np.clip(self.offset + far @ self.slopes, -30, 30)))


def differences(texts: list[bytes], dictionaries: list[bytes]) -> np.ndarray:
    """Bytes that the good dictionaries save over the bad ones, per byte of text; 0 for an empty text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    plain = compressed_sizes(texts, dictionaries[:2])
    shape = compressed_sizes([t.translate(_SHAPE) for t in texts], dictionaries[2:])
    return np.stack([plain[:, 1] - plain[:, 0], shape[:, 1] - shape[:, 0]], axis=1) / np.maximum(lengths, 1)[:, None]


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Weighted logistic regression by Newton's method, with a slight pull towards 0."""
    scale = x.std(axis=0) + 1e-9
    design = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-2 * w
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(len(w))
        w = w + np.linalg.solve(bend, slope)
    return w[:-1] / scale, w[-1]


def _dictionaries(good: list[bytes], bad: list[bytes], size: int) -> list[bytes]:
    plain = [build_dictionary(texts, size) for texts in (good, bad)]
    return plain + [d.translate(_SHAPE) for d in plain]


def learn_quality(
    labelled: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", texts: int = 2000, size: int = 1 << 19
) -> QualityModel:
    """Fit the model on about ``texts`` texts of each label (1 good, 0 bad).

    They fill dictionaries of about ``size`` bytes. The curve is fitted on the same texts,
    each part of them measured with dictionaries of the other parts, and weighted so that
    both labels count as often as they occur. Without texts of both labels every score is
    near 1 or 0, or 0.5 if there are none at all.
    """
    found = sample_texts(labelled, F.col(label).cast("int"), text, F.col(id), texts, chars=1 << 16)
    (n_good, good), (n_bad, bad) = found.get(1, (0, [])), found.get(0, (0, []))
    dictionaries = _dictionaries(good, bad, size)
    if len(good) < 2 or len(bad) < 2:
        offset = 0.0 if not good and not bad else 5.0 if good else -5.0
        return QualityModel(dictionaries, np.zeros(2), np.zeros(2), offset)
    # Each part is measured with dictionaries of the others, so no text is measured with its own words.
    rest = lambda texts, k: [t for i, t in enumerate(texts) if i % PARTS != k]
    parts = [(good[k::PARTS] + bad[k::PARTS], _dictionaries(rest(good, k), rest(bad, k), size)) for k in range(PARTS)]
    x = np.concatenate([differences(*part) for part in parts])
    lengths = np.array([len(t) for texts, _ in parts for t in texts])
    y = np.concatenate([np.repeat([1.0, 0.0], [len(good[k::PARTS]), len(bad[k::PARTS])]) for k in range(PARTS)])
    weight = np.where(y == 1, n_good / len(good), n_bad / len(bad))
    weight /= weight.mean()
    usual = np.average(x, axis=0, weights=weight)
    slopes, offset = fit_curve((x - usual) * (lengths / (lengths + HALF))[:, None], y, weight)
    return QualityModel(dictionaries, usual, slopes, float(offset))


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(model.scores(as_bytes(piece.column(1))))], ["row", "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Score every whole text from 0 (bad) to 1 (good).

    Returns ``row`` (a struct of the columns named in ``keep``) and ``score``. A null text
    scores as an empty one, where the curve stands at no difference.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(_score(model), StructType([rows.schema["row"], StructField("score", DoubleType())]))
