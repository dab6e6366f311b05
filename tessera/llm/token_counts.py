"""Token counts of a byte-level BPE vocabulary, merged in numpy for many words at once.

Texts are split into pre-tokens, and only those that a task hasn't met are encoded.
They are held together as one ragged array of symbols. In each round every word
applies its own lowest-ranked pair wherever it occurs, all words at the same time;
a word without a known pair is done, and its symbols are its tokens.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.text import pieces

#: White space as Unicode has it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Pre-tokens whose counts a Python worker remembers from task to task.
REMEMBERED = 1_000_000
_known: dict[str, dict[str, int]] = {}
_NONE = np.iinfo(np.int64).max


class Vocabulary(NamedTuple):
    """What counting needs of a tokenizer file."""

    byte_symbols: np.ndarray  #: symbol of each byte
    pairs: np.ndarray  #: known pairs of symbols, as one number each, sorted
    ranks: np.ndarray  #: their ranks
    merged: np.ndarray  #: the symbols that they become
    size: int
    whole: list[str]  #: strings that are one token wherever they stand
    mark: str  #: a digest of the file


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file that holds a byte-level BPE model."""
    with open(path, "rb") as file:
        content = file.read()
    spec = json.loads(content)
    before, model = spec["pre_tokenizer"] or {}, spec["model"]
    if (before.get("type"), before.get("add_prefix_space"), before.get("use_regex", True)) != ("ByteLevel", False, True) \
            or spec["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges"):
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    ids = dict(model["vocab"])
    # Printable bytes stand for themselves in such files, the others for 256, 257, ...
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    letters = [chr(b if b in printable else next(rest)) for b in range(256)]
    size = len(ids)
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    merged = np.array([ids[a + b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    return Vocabulary(np.array([ids[c] for c in letters], np.int64), pairs[order], order.astype(np.int64),
                      merged[order], size, [t["content"] for t in spec["added_tokens"]], hashlib.sha256(content).hexdigest())


def count_symbols(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """Tokens of each word."""
    pairs, ranks, merged, size = vocabulary[1:5]
    symbol = vocabulary.byte_symbols[np.frombuffer(b"".join(words), np.uint8)]
    length = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), length)
    out = length.copy()

    def look_up(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pairs that start at ``at``."""
        pair = symbol[at] * size + symbol[at + 1]
        place = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
        known = (pairs[place] == pair) & (word[at] == word[at + 1])
        return np.where(known, ranks[place], _NONE), merged[place]

    rank, becomes = np.full(len(symbol), _NONE), np.zeros(len(symbol), np.int64)
    every = np.arange(len(symbol) - 1)
    rank[every], becomes[every] = look_up(every)
    while len(symbol):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        count = np.diff(np.append(first, len(word)))
        lowest = np.repeat(np.minimum.reduceat(rank, first), count)
        done = lowest == _NONE
        out[word[first]] = count
        hit = (rank == lowest) & ~done
        # In a run like "aaa" the pair overlaps itself: take every other place from the left.
        place = np.flatnonzero(hit)
        run = np.cumsum(np.diff(place, prepend=-2) != 1) - 1
        starts = place[np.flatnonzero(np.diff(run, prepend=-1))] if len(place) else place
        place = place[(place - starts[run]) % 2 == 0] if len(place) else place
        symbol[place] = becomes[place]
        stay = ~done
        stay[place + 1] = False
        changed = np.zeros(len(symbol), bool)
        changed[place] = True
        symbol, word, rank, becomes, changed = (x[stay] for x in (symbol, word, rank, becomes, changed))
        again = np.flatnonzero(changed)
        again = np.unique(np.concatenate([again, again[again > 0] - 1]))
        ends = again[again == len(symbol) - 1]
        rank[ends] = _NONE
        again = again[again < len(symbol) - 1]
        rank[again], becomes[again] = look_up(again)
    return out


def _count(shared, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        split = regex.compile(SPLIT)
        whole = regex.compile("|".join(map(regex.escape, sorted(vocabulary.whole, key=len, reverse=True))) or r"(?!)")
        known = _known.setdefault(vocabulary.mark, {})
        for batch in batches:
            for piece in pieces(batch, column):
                tokens, extra = [], []
                for text in piece.column(1).to_pylist():
                    parts = whole.split(text)
                    extra.append(len(parts) - 1)
                    tokens.append(split.findall(text) if len(parts) == 1 else [t for p in parts for t in split.findall(p)])
                new = list(set().union(*tokens) - known.keys())
                if len(known) + len(new) > REMEMBERED:
                    known.clear()
                    new = list(set().union(*tokens))
                known.update(zip(new, count_symbols([t.encode() for t in new], vocabulary).tolist()))
                counts = [sum(map(known.__getitem__, t)) + e for t, e in zip(tokens, extra)]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(counts, pa.int64())], ["row", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text") -> DataFrame:
    """Count the tokens of every text.

    ``tokenizer`` is the path of a byte-level BPE file on the driver. Returns ``row`` (a
    struct of the columns named in ``keep``) and ``n_tokens``, the length of what the
    tokenizer's own library encodes without adding tokens: special strings inside a text
    are one token each. A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(_count(shared, "text"), StructType([rows.schema["row"], StructField("n_tokens", LongType())]))
