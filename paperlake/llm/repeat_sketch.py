"""A bounded count-min sketch that tells which hashes may occur more than once.

Each task counts its hashes in cells of its own; the partial sketches are
merged slice by slice on the cluster. Only the merged "two or more" bits go
to the Spark driver and from there to every task: at most
``ROWS * 2**MAX_BITS / 8`` bytes (64 MB), whatever the corpus size. Counts are
never underestimated, so a hash called unique is unique. In a corpus with
many more hashes than cells most are called repeated, which costs the exact
pass behind the sketch time but never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 2
MAX_BITS = 28
SLICE_BITS = 22
FLUSH = 1 << 22  # hashes that a task gathers before it writes out its cells
TASKS_A_WAY = 1000  # partial sketches of more tasks than this are merged in two steps


def _pack(cells: np.ndarray) -> bytes:
    """Increasing numbers as their distances in bytes, 255 standing for itself and more to come."""
    gaps = np.diff(cells.astype(np.int64), prepend=0)
    steps = np.full(int((gaps // 255 + 1).sum()), 255, np.uint8)
    steps[np.cumsum(gaps // 255 + 1) - 1] = gaps % 255
    return len(steps).to_bytes(8, "little") + pa.compress(steps.tobytes(), "zstd", asbytes=True)


def _unpack(blob: bytes) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), "zstd", asbytes=True), np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def sketch_bits(df: DataFrame, text: str) -> int:
    """Cells per sketch row, as a power of two: about two per word, up to MAX_BITS."""
    chars = df.agg(F.sum(F.length(text))).first()[0] or 0
    return bits_for(int(chars) // 6)


def bits_for(hashes: int) -> int:
    return min(MAX_BITS, max(16, hashes.bit_length() + 1))


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((hashes >> np.uint64(32 * row)) & np.uint64(2**bits - 1)).astype(np.uint32)


def build_repeat_sketch(df: DataFrame, text: str, hashes_of: Callable[[pa.Array], Iterator[np.ndarray]], bits: int) -> Broadcast:
    """Sketch all hashes that ``hashes_of`` makes of the text column.

    Returns one packed bit array per sketch row, broadcast to the tasks.
    """
    spark, width = df.sparkSession, min(bits, SLICE_BITS)
    ways = df.rdd.getNumPartitions() // TASKS_A_WAY + 1

    def count(batches):
        held, n = [], 0
        for batch in batches:
            for hashes in hashes_of(batch.column(0)):
                held.append(hashes)
                n += len(hashes)
                if n >= FLUSH:
                    yield from write(held)
                    held, n = [], 0
        if n:
            yield from write(held)

    def write(held):
        hashes = np.concatenate(held)
        for row in range(ROWS):
            cells = np.sort(_cells(hashes, row, bits))
            cuts = np.searchsorted(cells, np.arange(0, 2**bits + 1, 2**width))
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if b > a:
                    part = cells[a:b] & np.uint32(2**width - 1)
                    fresh = np.diff(part, prepend=part[0] ^ 1) != 0
                    yield _batch(row * 2 ** (bits - width) + k, int(hashes[0] % ways), part[fresh], np.unique(part[~fresh]))

    def merge(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, once, twice in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
                count = counts.setdefault(k, np.zeros(2**width, np.uint8))
                once = _unpack(once)
                count[once] = np.minimum(count[once] + 1, 2)
                count[_unpack(twice)] = 2
        for k, count in counts.items():
            yield _batch(k, 0, np.flatnonzero(count), np.flatnonzero(count > 1))

    schema = "slice int, way int, once binary, twice binary"
    parts = df.select(text).mapInArrow(count, schema)
    if ways > 1:
        parts = parts.repartition("slice", "way").mapInArrow(merge, schema)
    merged = parts.repartition("slice").mapInArrow(merge, schema).select("slice", "twice")
    table = np.zeros((ROWS * 2 ** (bits - width), 2**width // 8), np.uint8)
    for k, blob in merged.coalesce(len(table)).toLocalIterator():  # a job for each partition, so no more than slices
        flags = np.zeros(2**width, bool)
        flags[_unpack(bytes(blob))] = True
        table[k] = np.packbits(flags)
    return spark.sparkContext.broadcast(table.reshape(ROWS, -1))


def _batch(k: int, way: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    blobs = [pa.array([_pack(x)], pa.binary()) for x in (once, twice)]
    return pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([way], pa.int32()), *blobs], ["slice", "way", "once", "twice"])


def may_repeat(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been counted twice or more."""
    bits = (table.shape[1] * 8).bit_length() - 1
    out = np.ones(len(hashes), bool)
    for row in range(ROWS):
        cells = _cells(hashes, row, bits)
        out &= (table[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
    return out
