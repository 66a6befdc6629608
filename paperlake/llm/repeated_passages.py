"""Removal of passages that an earlier document already holds."""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.repeat_sketch import build_repeat_sketch, may_repeat, sketch_bits
from paperlake.llm.words import covered, split_words, window_hashes, window_starts

NO_ID = 2**63 - 1
RESULT = "row_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def _window_hashes(texts: pa.Array, size: int):
    for words in split_words(texts):
        yield window_hashes(words.hashes, window_starts(words.offsets, size)[0], size)


def remove_repeated_passages(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, keep_text: bool = True
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that a document with a smaller id also holds.

    A count-min sketch over all windows finds those that may occur twice. Only
    these are grouped exactly, on 96 hash bits, for the smallest id of each.
    That one row per window goes back to its first document, which keeps the
    window; any other document drops it. A window shared by very many documents
    is therefore only ever a partial minimum, never a group of rows.

    Returns the id, ``n_words``, ``n_removed``, ``kept_text`` (words joined by
    one space; null if ``keep_text`` is false) and ``kept_sha256``, one row for
    each input row. A null or wordless text has no words and keeps the empty
    text. Rows that share an id count as one document; a null id comes after
    all others. Texts shorter than a window are kept. Other columns are ignored.
    """
    docs = df.select(F.col(id_col).cast("long").alias("row_id"), F.col(text_col).cast("string").alias("row_text"))
    docs = docs.withColumn("row_id", F.coalesce("row_id", F.lit(NO_ID)))
    sketch = build_repeat_sketch(docs, "row_text", partial(_window_hashes, size=window), sketch_bits(docs, "row_text"))

    def flagged(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in split_words(batch.column(1)):
                starts, text = window_starts(words.offsets, window)
                hashes = window_hashes(words.hashes, starts, window)
                at = np.flatnonzero(may_repeat(sketch.value, hashes))
                check = window_hashes(words.hashes, starts[at], window, seed=1)
                yield pa.RecordBatch.from_arrays(
                    [hashes[at].view(np.int64), (check >> np.uint64(32)).astype(np.uint32).view(np.int32), ids[words.first_row + text[at]]],
                    ["window", "check", "row_id"],
                )

    first = (
        docs.mapInArrow(flagged, "window long, check int, row_id long")
        .groupBy("window", "check")
        .agg(F.min("row_id").alias("row_id"))
        .groupBy("row_id")
        .agg(F.collect_list("window").alias("own_windows"))
    )

    def rewrite(batches):
        for batch in batches:
            own = batch.column(2)
            for words in split_words(batch.column(1)):
                starts, text = window_starts(words.offsets, window)
                hashes = window_hashes(words.hashes, starts, window)
                drop = may_repeat(sketch.value, hashes)
                cuts = np.searchsorted(text, np.arange(words.rows + 1))
                for i in range(words.rows):
                    a, b = cuts[i], cuts[i + 1]
                    if drop[a:b].any() and own[words.first_row + i].is_valid:
                        drop[a:b] &= ~np.isin(hashes[a:b].view(np.int64), own[words.first_row + i].values.to_numpy())
                removed = covered(len(words.hashes), starts[drop], window)
                yield _kept(batch.column(0).slice(words.first_row, words.rows), words, removed, keep_text)

    result = docs.join(first, "row_id", "left").select("row_id", "row_text", "own_windows").mapInArrow(rewrite, RESULT)
    return result.select(
        F.when(F.col("row_id") != NO_ID, F.col("row_id")).alias(id_col), "n_words", "n_removed", "kept_text", "kept_sha256"
    )


def _kept(ids: pa.Array, words, removed: np.ndarray, keep_text: bool) -> pa.RecordBatch:
    counts, gone, texts, digests = np.diff(words.offsets), [], [], []
    for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        left = words.data[words.start[a] : words.end[b - 1]].tobytes().split() if b > a else []
        if cut := int(removed[a:b].sum()):
            left = [w for w, r in zip(left, removed[a:b].tolist(), strict=True) if not r]
        text = b" ".join(left)
        gone.append(cut)
        texts.append(text if keep_text else None)
        digests.append(hashlib.sha256(text).hexdigest())
    arrays = [ids, pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests)]
    return pa.RecordBatch.from_arrays(arrays, ["row_id", "n_words", "n_removed", "kept_text", "kept_sha256"])
