"""Language identification by compression: the language whose dictionary packs a text smallest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.llm.compression import build_dictionary, compressed_sizes, sample_texts
from tessera.llm.staging import free_name
from tessera.llm.text import as_bytes, pieces

UNKNOWN = "und"


def _letters(text: str) -> Column:
    """Words in lower case without marks and digits, which say nothing about the language."""
    return F.lower(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^\p{L}\p{M}]+", " "))


def learn_languages(
    docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", texts: int = 600, size: int = 1 << 18
) -> dict[str, bytes]:
    """A dictionary of about ``size`` bytes for each language, from about ``texts`` of its texts.

    Long texts give pieces from all over them.
    """
    words = docs.select(F.col(id).alias("id"), F.col(lang).alias("lang"), _letters(text).alias("text"))
    found = sample_texts(words, F.col("lang"), "text", F.col("id"), texts, chars=4096)
    return {name: build_dictionary(of, size) for name, (_, of) in found.items()}


def _identify(names: list[str], dictionaries: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sizes = compressed_sizes(as_bytes(piece.column(1)), dictionaries, level=6).astype(float)
                best = sizes.argmin(axis=1)
                least = sizes.min(axis=1)
                sizes[np.arange(len(best)), best] = np.inf
                second = sizes.min(axis=1)
                margin = np.where(np.isfinite(second), 1 - least / np.maximum(second, 1), 1.0)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array([names[b] for b in best], pa.string()), pa.array(margin)],
                    ["row", "lang", "margin"])

    return run


def identify_languages(
    docs: DataFrame, languages: dict[str, bytes], keep: list[str], text: str = "text", narrow: float = 0.02
) -> DataFrame:
    """The language of every whole text.

    Returns ``row`` (a struct of the columns named in ``keep``), ``lang`` (the best
    language; ``und`` for a null text, one without a letter, or if no language was
    learned), ``margin`` (how much smaller the best result is than the next, from 0 to 1;
    0 for ``und`` and for a tie, which the language first in order wins) and ``rejected`` (``und``, or a margin under ``narrow``: too close to
    trust).
    """
    readable: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not languages:
        return docs.select(F.struct(*keep).alias("row"), F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("margin"),
                           F.lit(True).alias("rejected"))
    flag = free_name(docs, "readable")
    rows = docs.select(F.struct(*keep, readable.alias(flag)).alias("row"), _letters(text).alias("text"))
    schema = StructType([rows.schema["row"], StructField("lang", StringType()), StructField("margin", DoubleType())])
    found = rows.mapInArrow(_identify(list(languages), list(languages.values())), schema)
    known = F.col("row")[flag]
    margin = F.when(known, F.col("margin")).otherwise(0.0)
    return found.select(
        F.struct(*[F.col("row")[k].alias(k) for k in keep]).alias("row"),
        F.when(known, F.col("lang")).otherwise(UNKNOWN).alias("lang"), margin.alias("margin"),
        (margin < narrow).alias("rejected"))
