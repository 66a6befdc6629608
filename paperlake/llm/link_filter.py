"""Tells which sets of hashes can be similar to another one, in a corpus of any size.

A set that is similar enough to another shares all but a few of its hashes with
it. Only hashes in a fixed part of the hash range are looked at: a set with more
than those few in there that no other set holds is ruled out. Tasks send these
hashes in blocks of sorted numbers, dealt by hash range, so that each range is
compared in one task of bounded size, and get back how many of a set's hashes no
other has. What is sent grows with the corpus and no faster. A set that can be
similar is never ruled out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.words import mix

KEY_BITS = 40  # equal keys of different hashes keep a set that could go, never the reverse
FLUSH = 1 << 22  # hashes that a task gathers before it sends a block
SLICE = 1 << 22  # hashes that one task compares, about
CELL_BITS = 26


def pack(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first, so that equal high bytes take no room."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(blob: bytes) -> np.ndarray:
    n = int.from_bytes(blob[:8], "little")
    planes = np.frombuffer(pa.decompress(blob[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _held_once(keys: np.ndarray) -> np.ndarray:
    """Which of some sorted keys stand there once."""
    edge = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    return (edge[:-1] & edge[1:])[: len(keys)]


def build_link_filter(
    df: DataFrame, text: str, sets_of: Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]], percent: int, hashes: int
) -> Broadcast:
    """Flags, by set name, for the sets that may have a Jaccard similarity of ``percent`` with another row's.

    ``sets_of`` makes, for each chunk of the text column, the hashes of its sets,
    the set that each belongs to, and one name per set; equal sets have equal
    names. ``hashes`` is about how many there are in all. The flags take 8 MB;
    with many millions of flagged sets some others are flagged, too.
    """
    part = min(1.0, 2 * (100 - percent) / 100)
    slices = int(hashes * part) // SLICE + 1
    keys_in_part = np.uint64(int(part * 2**KEY_BITS))
    cuts = np.array([int(keys_in_part) * k // slices for k in range(slices + 1)], np.uint64)

    def send(batches):
        held, sets, n, block = [], [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for hashes, owner, names in sets_of(batch.column(0)):
                keys = mix(hashes) >> np.uint64(64 - KEY_BITS)
                size = np.bincount(owner, minlength=len(names))
                some = keys < keys_in_part
                held.append((keys[some], owner[some] + sum(len(s[0]) for s in sets)))
                sets.append((names, size - -(-percent * size // 100), size > 0))
                n += int(np.count_nonzero(some))
                if n >= FLUSH:
                    yield from blobs(held, sets, block)
                    held, sets, n, block = [], [], 0, block + 1
        if sets:
            yield from blobs(held, sets, block)

    def blobs(held, sets, block):
        keys, owner = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owner[order]
        owner = np.where(_held_once(keys), owner + 1, 0)  # 0: held by several sets of this block
        first = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
        keys, owner = keys[first], owner[first]
        names, spare, some = (np.concatenate(x) for x in zip(*sets, strict=True))
        own = np.where(some, spare, -1) + 1  # 0: an empty set
        at = np.searchsorted(keys, cuts)
        for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
            facts = [pack(names), pack(own)] if k == block % slices else [None, None]
            if b > a or facts[0]:
                gaps = np.diff(keys[a:b], prepend=np.uint64(0))
                yield pa.RecordBatch.from_pydict(
                    {"slice": [k], "block": [block], "gaps": [pack(gaps)], "owner": [pack(owner[a:b])], "names": facts[:1], "spare": facts[1:]},
                    pa.schema([("slice", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for c in ("gaps", "owner", "names", "spare"))]),
                )

    def compare(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(x), dtype=np.uint64) for x in table["gaps"].to_pylist()]
        owners = [unpack(x).astype(np.int64) for x in table["owner"].to_pylist()]
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        once = np.empty(len(every), bool)
        once[order] = _held_once(every[order])
        ends = np.cumsum([len(x) for x in keys])
        alone = [pack(np.sort(o[once[e - len(o) : e] & (o > 0)] - 1)) for o, e in zip(owners, ends, strict=True)]
        return pa.table({"block": table["block"], "alone": pa.array(alone, pa.binary()), "names": table["names"], "spare": table["spare"]})

    def judge(table: pa.Table) -> pa.Table:
        facts = table.filter(table["names"].is_valid())
        names, spare = unpack(facts["names"][0].as_py()), unpack(facts["spare"][0].as_py()).astype(np.int64)
        alone = np.zeros(len(names), np.int64)
        for blob in table["alone"].to_pylist():
            alone += np.bincount(unpack(blob).astype(np.int64), minlength=len(names))
        return pa.table({"cell": pa.array(np.unique(_cell(names[alone < spare])), pa.int64())})

    sent = df.select(text).mapInArrow(send, "slice int, block long, gaps binary, owner binary, names binary, spare binary")
    compared = sent.groupBy("slice").applyInArrow(compare, "block long, alone binary, names binary, spare binary")
    cells = compared.groupBy("block").applyInArrow(judge, "cell long")
    return flag_hashes(cells, "cell")


def flag_hashes(df: DataFrame, column: str) -> Broadcast:
    """Flags, by hash, for the hashes in a column; they take 8 MB, and among many millions some others are flagged, too."""
    cells = df.select(F.col(column).bitwiseAND(F.lit(2**CELL_BITS - 1)).alias("cell"))
    word = F.shiftright("cell", 6).cast("int").alias("word")
    flags = np.zeros(2 ** (CELL_BITS - 6), np.int64)
    for batch in cells.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))"))).toArrow().to_batches():
        flags[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return df.sparkSession.sparkContext.broadcast(flags.view(np.uint64))


def _cell(names: np.ndarray) -> np.ndarray:
    return (names & np.uint64(2**CELL_BITS - 1)).astype(np.int64)


def is_flagged(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have a flag."""
    cells = _cell(hashes)
    return (flags[cells >> 6] >> (cells & 63).astype(np.uint64)) & np.uint64(1) == 1


def may_link(flags: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether each named set may be similar to another."""
    return is_flagged(flags, names)
