"""Tell kinds of text apart by how well dictionaries of each kind compress them."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are compressed in stretches of this many bytes, so that the dictionary and
#: not the text's own beginning has to explain the words of a long one.
STRETCH = 2048


#: Kinds that a model tells apart, and texts of all kinds together that it is fitted on, at most.
MOST_KINDS, MOST_TEXTS = 1000, 20_000
#: Characters in a piece of a long text.
PIECE = 128


def sample_texts(docs: DataFrame, kind: Column, text: str, order: Column, each: int, chars: int) -> dict:
    """For every kind its number of rows and about ``each`` of its texts.

    This is what models are fitted on, in the driver. Rows are chosen by a hash (``order``),
    so the choice is even and the same on every run. A text of over ``chars`` characters
    gives pieces of :data:`PIECE` characters from even places across its whole length, about
    ``chars`` characters together. Rows of a null kind or without text are left out. With
    many kinds, each gives fewer texts, and beyond :data:`MOST_KINDS` the rarest are left out.
    """
    count = max(1, chars // PIECE)
    step = (F.length(text) - PIECE) / max(1, count - 1)
    places = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.floor(i * step).cast("int") + 1)
    parts = F.array_join(F.transform(places, lambda at: F.substring(F.col(text), at, F.lit(PIECE))), "\n")
    body = F.when(F.length(text) > chars, parts).otherwise(F.col(text))
    rows = docs.select(kind.alias("kind"), F.col(text).alias("whole"), body.alias("text"), F.xxhash64(order, F.lit("sample")).alias("h"))
    rows = rows.filter("kind is not null and whole != ''")
    sizes = rows.groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(MOST_KINDS).collect()
    if not sizes:
        return {}
    each = min(each, MOST_TEXTS // len(sizes))
    shares = {r["kind"]: each / r["count"] for r in sizes}
    share = F.try_element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("kind"))
    place = F.shiftrightunsigned("h", 12) / F.lit(float(1 << 52))
    # The largest share doesn't depend on the kind, so Spark can apply it before a join that brings the kind.
    chosen = rows.filter(place < max(shares.values())).filter(place < share).orderBy("h").select("kind", "text").collect()
    out: dict = {r["kind"]: (r["count"], []) for r in sorted(sizes, key=lambda r: r["kind"])}
    for r in chosen:
        out[r["kind"]][1].append(r["text"].encode())
    return out


def build_dictionary(texts: list[bytes], size: int) -> bytes:
    """Raw content of about ``size`` bytes, with an even share of every text.

    A longer text gives pieces from even places across its whole length.
    """
    each = max(PIECE, size // max(1, len(texts)))
    out = []
    for text in texts:
        if len(text) <= each:
            out.append(text)
            continue
        count = each // PIECE
        step = (len(text) - PIECE) / max(1, count - 1) if count > 1 else 0
        # A single piece comes from a place that the text's own bytes choose.
        start = 0 if count > 1 else zlib.crc32(text) % (len(text) - PIECE + 1)
        out += [text[start + int(i * step) :][:PIECE] for i in range(count)]
    return b"\n".join(out)[: 2 * size] or b"\n" * 8


@lru_cache(maxsize=1024)
def _compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=level)
    return zstandard.ZstdCompressor(
        dict_data=data, level=level, write_content_size=False, write_checksum=False, write_dict_id=False)


def compressed_sizes(texts: list[bytes], dictionaries: list[bytes], level: int = 3) -> np.ndarray:
    """Compressed bytes of each whole text with each dictionary."""
    out = np.zeros((len(texts), len(dictionaries)), np.int64)
    for column, content in enumerate(dictionaries):
        compress = _compressor(content, level).compress
        for row, text in enumerate(texts):
            out[row, column] = sum(len(compress(text[i : i + STRETCH])) for i in range(0, len(text), STRETCH))
    return out
