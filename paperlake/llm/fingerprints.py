"""Document fingerprints whose size follows the text, for texts of very different length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperlake.llm.words import hash_spans, split_words, window_hashes, window_starts


def _sketches(texts: pa.Array, size: int, fraction: float) -> pa.Array:
    limit, lists = int(fraction * 2**31), []
    for words in split_words(texts, lower=True):
        starts, text = window_starts(words.offsets, size)
        hashes = window_hashes(words.hashes, starts, size)
        count = np.diff(words.offsets)
        short = np.flatnonzero((count > 0) & (count < size))
        whole = hash_spans(words.hashes, words.offsets[short], words.offsets[short + 1])
        text, hashes = np.append(text, short).astype(np.uint64), np.append(hashes, whole)
        keyed = np.unique(text << np.uint64(32) | hashes >> np.uint64(33))
        text, value = keyed >> np.uint64(32), keyed & np.uint64(2**32 - 1)
        kept = value < limit
        kept[np.flatnonzero(np.diff(text, prepend=np.uint64(2**32 - 1)))] = True  # the lowest of each text
        ends = np.searchsorted(text[kept], np.arange(words.rows + 1, dtype=np.uint64)).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(value[kept].astype(np.int32))))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))


def sketch(text: str | Column, size: int = 5, fraction: float = 0.25) -> Column:
    """The ``size``-word shingles of a text whose 31-bit hash lies in the lowest ``fraction`` of all, in order.

    Since the limit is the same for all texts, a longer text keeps more
    hashes, and what two sketches share tells how much of the short text the
    long one holds. A text with words that keeps none keeps its lowest hash
    instead. A text of fewer words is one shingle; words are compared with A-Z
    in lower case. Null, empty and blank texts have the empty sketch.
    """

    @F.arrow_udf("array<int>")
    def hashes(texts: pa.Array) -> pa.Array:
        return _sketches(texts, size, fraction)

    return hashes(text)


def merged(a: str | Column, b: str | Column, fraction: float = 0.25) -> Column:
    """The sketch of all shingles of two texts, from their sketches."""
    both = F.array_sort(F.array_union(a, b))
    below = F.filter(both, lambda h: h < int(fraction * 2**31))
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def fingerprint(hashes: str | Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    all_of = F.size(F.array_union(a, b))
    return F.when(all_of > 0, F.size(F.array_intersect(a, b)) / all_of).otherwise(F.lit(1.0))


def containment(a: str | Column, b: str | Column) -> Column:
    """Estimated part of the first text's shingles that the second one holds; 1 if the first is empty."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a)).otherwise(F.lit(1.0))
