"""Quality rules whose limits follow each language and source.

Word, symbol and repetition statistics are computed for every document. Their
distributions are summarised in quantile sketches per language and source, and a
document is rejected when a statistic lies far outside what is usual for its own
group: how far is read from the tails of the group's sketch. Sketches merge: those of a language's sources give the language's, and all
of them the corpus's, without reading a document again. A group with few documents
leans on these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.staging import stage
from tessera.llm.text import WHITE, Hasher, Joined, as_bytes, byte_class, mix, pieces, runs

_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(range(ord("A"), ord("Z") + 1))
_MARKS = byte_class([b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in ".,'\"-"])
_ODD = np.uint64(0x9E3779B97F4A7C15)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
#: For each statistic, what is counted and what it is counted against.
STATISTICS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "n_words"),
    "mark_share": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def _repeats(key: np.ndarray) -> np.ndarray:
    """For each value, how often it occurs; and whether it is the first of its kind."""
    _, first, group, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(key), bool)
    is_first[first] = True
    return count[group], is_first


def count_words(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The :data:`COUNTS` of each text."""
    joined = Joined(texts)
    data, hasher = joined.data, Hasher(joined.data)

    def inside(mask: np.ndarray) -> np.ndarray:
        upto = np.append(0, np.cumsum(mask))
        return upto[joined.ends] - upto[joined.starts]

    filled = ~WHITE[data]
    start, end = runs(filled)
    text = joined.owner(start)
    word = mix(hasher.spans(start, end)) + mix(text.astype(np.uint64))
    three = (word[2:] * _ODD + word[1:-1]) * _ODD + word[:-2] if len(word) > 2 else word[:0]
    inner = np.flatnonzero(text[2:] == text[:-2])
    count, _ = _repeats(mix(three[inner]))
    again = inner[count > 1]
    repeated = np.zeros(len(word), bool)
    for shift in range(3):
        repeated[again + shift] = True

    line_end = np.flatnonzero(data == 10)
    line_start = np.append(0, line_end[:-1] + 1)[: len(line_end)]
    upto = np.append(0, np.cumsum(filled))
    full = upto[line_end] > upto[line_start]
    line_start, line_end = line_start[full], line_end[full]
    line_text = joined.owner(line_end)
    size = (line_end - line_start).astype(np.uint64)
    _, first = _repeats(mix(hasher.spans(line_start, line_end) + size * _ODD) + mix(line_text.astype(np.uint64)))
    return {
        "n_words": joined.per_text(text),
        "word_chars": inside(filled & ((data & 0xC0) != 0x80)),
        "n_symbols": inside(_SYMBOLS[data]),
        "n_dup_lines": joined.per_text(line_text[~first]),
        "n_repeat_words": joined.per_text(text[repeated]),
        "n_capitals": inside(_CAPITALS[data]),
        "n_marks": inside(_MARKS[data]),
    }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            found = count_words(as_bytes(piece.column(1)))
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), *(pa.array(found[c], pa.int64()) for c in COUNTS)], ["row", *COUNTS])


def quality_limits(
    measured: DataFrame, groups: tuple[str, str] = ("lang", "source"), min_docs: int = 200, tail: float = 0.1, reach: float = 6.0
) -> DataFrame:
    """Allowed range of every statistic for each language and source.

    ``measured`` has the two group columns and the statistics. The sketches give the median
    and both tails of a group's documents (``tail`` of them lie beyond each). A range goes
    ``reach`` times the way from the median to a tail past that tail. With fewer than
    ``min_docs`` documents, a group's quantiles count in proportion to their number and its
    language's make up the rest; a small language leans on the corpus in the same way.
    Without documents there are no ranges.
    """
    lang, source = groups
    by_source = measured.groupBy(lang, source).agg(
        F.count("*").alias("docs"), *[F.kll_sketch_agg_double(F.col(n)).alias(n) for n in STATISTICS])
    by_source = stage(by_source, "quality-sketches")
    spread = ", ".join(f"{n} struct<low:double,high:double>" for n in STATISTICS)
    if by_source.isEmpty():
        kinds = [measured.schema[g].dataType.simpleString() for g in groups]
        return measured.sparkSession.createDataFrame([], f"of_lang {kinds[0]}, of_source {kinds[1]}, limits struct<{spread}>")
    merged = [F.sum("docs").alias("docs"), *[F.kll_merge_agg_double(F.col(n)).alias(n) for n in STATISTICS]]
    by_lang = by_source.groupBy(lang).agg(*merged)
    every = by_source.agg(*merged).first()
    wide = by_lang.select(F.col(lang).alias("l"), F.struct("docs", *STATISTICS).alias("wider"))
    both = by_source.join(wide, F.col(lang).eqNullSafe(F.col("l")))
    own, wider = (F.least(F.lit(1.0), F.col(docs) / min_docs) for docs in ("docs", "wider.docs"))

    def quantile(name: str, q: float) -> Column:
        group, language, corpus = (
            F.kll_sketch_get_quantile_double(sketch, F.lit(q))
            for sketch in (F.col(name), F.col(f"wider.{name}"), F.lit(every[name])))
        return own * group + (1 - own) * (wider * language + (1 - wider) * corpus)

    out = []
    for name in STATISTICS:
        low, middle, high = (quantile(name, q) for q in (tail, 0.5, 1 - tail))
        out.append(F.struct(
            (low - reach * (middle - low)).alias("low"), (high + reach * (high - middle)).alias("high")).alias(name))
    return both.select(F.col(lang).alias("of_lang"), F.col(source).alias("of_source"), F.struct(*out).alias("limits"))


def judge_quality(
    docs: DataFrame,
    keep: list[str],
    text: str = "text",
    groups: tuple[str, str] = ("lang", "source"),
    min_words: int = 50,
    few: int = 20,
) -> DataFrame:
    """Statistics and verdict for every document.

    Returns ``row`` (a struct of the columns named in ``keep``), the counts,
    ``base_failed`` and ``kept``. A document fails the base rule with fewer than
    ``min_words`` words, or when over half of its words stand in three-word windows
    that occur twice or more in it. Others are kept if every statistic is within the
    limits of their language and source; what is counted may be off by ``few``, so that a
    single odd line doesn't decide over a short text. A null text has no words; a null
    language or source is a group of its own.
    """
    names = [*keep, *(g for g in groups if g not in keep)]
    rows = docs.select(F.struct(*names).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = StructType([rows.schema["row"], *(StructField(c, LongType()) for c in COUNTS)])
    counted = rows.mapInArrow(_count, schema)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", base_failed)
    # Only texts that pass the base rule say what is usual, so that junk doesn't widen the limits.
    lean = docs.select(F.struct(*groups).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    usual = lean.mapInArrow(_count, StructType([lean.schema["row"], *schema.fields[1:]])).filter(~base_failed)
    measured = usual.select(
        F.col("row")[groups[0]].alias("lang"), F.col("row")[groups[1]].alias("source"),
        *[(F.col(count) / F.greatest(F.col(of), F.lit(1))).alias(n) for n, (count, of) in STATISTICS.items()])
    limits = stage(quality_limits(measured), "quality-limits")
    judged = counted.join(
        limits,
        F.col("row")[groups[0]].eqNullSafe(F.col("of_lang")) & F.col("row")[groups[1]].eqNullSafe(F.col("of_source")),
        "left",
    )
    inside = F.lit(True)
    for name, (count, of) in STATISTICS.items():
        low, high = (F.col(of) * F.col(f"limits.{name}.{end}") for end in ("low", "high"))
        inside &= F.col(count).between(low - few, high + few)
    verdict = ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    return judged.select(F.struct(*[F.col("row")[k].alias(k) for k in keep]).alias("row"), *COUNTS, "base_failed", verdict.alias("kept"))
