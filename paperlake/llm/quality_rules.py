"""Quality rules: text statistics, and lines that too many documents of a host share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm.words import covered, hash_bytes, hash_spans, mix, split_words, window_hashes, window_starts
from paperlake.session import shared_dir_for

MEASURES = (
    "doc_id long, host string, row_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, lines array<long>, line_words array<long>, text_hash long"
)
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_NOT_FIRST_BYTE = np.arange(256) & 0xC0 == 0x80
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _lines(words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with a word: text, first byte, end, first word, last word + 1."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate([words.bounds[:-1], breaks + 1]))
    start = start[start < len(words.data)]
    end = np.minimum(np.append(start[1:], len(words.data)), np.append(breaks, len(words.data))[np.searchsorted(breaks, start)])
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    text = np.searchsorted(words.bounds, start, "right") - 1
    some = last > first
    return text[some], start[some], end[some], first[some], last[some]


def measure_texts(batches):
    """One row of MEASURES for each (doc_id, host, row_hash, text) row."""
    for batch in batches:
        for words in split_words(batch.column(3)):
            n, rows = len(words.hashes), words.rows
            own = mix(np.arange(1, rows + 1).astype(np.uint64))  # keeps equal content of two texts apart
            text, start, end, first, last = _lines(words)
            exact = np.unique(hash_bytes(words.data, start, end) ^ own[text], return_index=True)[1]
            at, of = window_starts(words.offsets, 5)
            duplicates = np.bincount(text, minlength=rows) - np.bincount(text[exact], minlength=rows)
            _, back, times = np.unique(window_hashes(words.hashes, at, 5) ^ own[of], return_inverse=True, return_counts=True)
            repeated = covered(n, at[times[back] > 1], 5)
            lowered = hash_bytes(words.data, words.start, words.end, lower=True)
            line = hash_spans(lowered, first, last)
            order = np.lexsort((line, text))
            text, line, size = text[order], line[order], (last - first)[order]
            fresh = np.ones(len(line), bool)
            fresh[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
            heads = np.flatnonzero(fresh)
            size = np.add.reduceat(size, heads) if len(heads) else size
            text, line = text[heads], line[heads].view(np.int64)
            cuts = np.searchsorted(text, np.arange(rows + 1))
            whole = pa.array(hash_bytes(words.data, words.bounds[:-1], words.bounds[1:]).view(np.int64))
            points = _per_text(~_NOT_FIRST_BYTE[words.data] & ~_WHITE[words.data], words.bounds)
            numbers = [
                np.diff(words.offsets),
                points,
                _per_text(_SYMBOL[words.data], words.bounds),
                duplicates,
                _per_text(repeated, words.offsets),
            ]
            lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, pa.int64())) for x in (line, size)]
            part = [x.slice(words.first_row, rows) for x in batch.columns[:3]]
            names = [field.split()[0] for field in MEASURES.split(", ")]
            yield pa.RecordBatch.from_arrays([*part, *(pa.array(x, pa.int64()) for x in numbers), *lists, whole], names)


def _row_hash(host: str) -> Column:
    return F.xxhash64("doc_id", host, "text")


def judge_documents(
    df: DataFrame, host: str = "source", min_documents: int = 20, max_share: float = 0.02, min_left: float = 0.3
) -> DataFrame:
    """Measure each document of ``df`` (doc_id, text, host) and judge what its host's common lines leave of it.

    Lines are compared by their lower-cased words. A line is common when it
    stands in more than ``min_documents`` distinct documents of its host and in
    more than ``max_share`` of them. Exact copies of a text count once.
    ``common`` holds the line hashes to remove; ``n_common_words`` their
    words; ``kept`` is false if fewer than ``min_left`` of the words remain, or
    if ``base_failed``: fewer than 10 words, or over a fifth of the words in
    5-word sequences that the text repeats.

    One row per input row, extra columns ignored. A null text counts as empty;
    documents with a null host form a host of their own.
    """
    shared_dir_for(df.sparkSession)
    measures = df.select(F.col("doc_id").cast("long"), F.coalesce(F.concat(F.lit("="), host), F.lit("")).alias("host"), _row_hash(host), "text")
    measures = measures.mapInArrow(measure_texts, MEASURES).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    held = measures.select("row", "host", "text_hash", F.explode(F.arrays_zip("lines", "line_words")).alias("held"))
    held = held.select("*", F.col("held.lines").alias("line"), F.col("held.line_words").alias("words"))
    spread = held.select("host", "line", "text_hash").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    hosts = measures.select("host", "text_hash").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    common = spread.where(F.col("documents") > min_documents).join(hosts, "host")
    common = common.where(F.col("documents") > F.col("host_documents") * max_share).select("host", "line").checkpoint()
    found = held.select("row", "host", "line", "words").join(common, ["host", "line"])
    found = found.groupBy("row").agg(F.collect_list("line").alias("common"), F.sum("words").alias("n_common_words"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measures.join(found, "row", "left").withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
    left = F.col("n_words") - F.col("n_common_words") >= F.col("n_words") * min_left
    judged = judged.withColumn("base_failed", failed).withColumn("kept", ~failed & left)
    return judged.drop("row", "lines", "line_words", "text_hash")


def _without_lines(batches):
    for batch in batches:
        common, texts = batch.column(1), []
        for words in split_words(batch.column(0)):
            _, start, end, first, last = _lines(words)
            line = hash_spans(hash_bytes(words.data, words.start, words.end, lower=True), first, last).view(np.int64)
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                gone = common[words.first_row + i]
                text = words.data[a:b]
                if gone.is_valid and len(gone.values):
                    keep = np.ones(b - a, bool)
                    mine = slice(*np.searchsorted(start, [a, b]))
                    cut = np.isin(line[mine], gone.values.to_numpy())
                    for s, e in zip(start[mine][cut], end[mine][cut], strict=True):
                        keep[s - a : e - a + 1] = False
                    text = text[keep]
                texts.append(text.tobytes())
        rest = [batch.column(i) for i in range(2, batch.num_columns)]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), *rest], ["text", *batch.schema.names[2:]])


def clean_documents(df: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, without their host's common lines, with the columns of ``df``.

    Equal rows get equal verdicts, so rows are found again by their hash.
    """
    verdicts = judge_documents(df, host, **limits).where("kept").dropDuplicates(["row_hash"]).select("row_hash", "common")
    rows = df.select("text", F.struct(*(F.col(c) for c in df.columns if c != "text")).alias("rest"), _row_hash(host).alias("row_hash"))
    kept = rows.join(verdicts, "row_hash").select("text", "common", "rest")
    cleaned = kept.mapInArrow(_without_lines, kept.drop("common").schema)
    return cleaned.select(*("text" if c == "text" else f"rest.`{c}`" for c in df.columns))
