"""Hard negatives for contrastive training: rows of another label almost as near as the positives."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.vectors import as_matrix, usable_vectors
from paperlake.session import new_work_root

BLOCK_ROWS = 4096
AT_ONCE = 8192  # anchors that one scan of the blocks serves
STEP = 16  # dimensions read between two looks at the bounds


@dataclass
class Block:
    """Some rows in order of label, dimension by dimension, with each dimension's range."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def of_label(self, label: int) -> tuple[int, int]:
        return int(np.searchsorted(self.labels, label, "left")), int(np.searchsorted(self.labels, label, "right"))


@dataclass
class Anchors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _pack(table: pa.Table) -> pa.Table:
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    order = np.lexsort((ids, labels))
    columns = as_matrix(table["x"].combine_chunks())[order].T
    cells = [np.ascontiguousarray(part).tobytes() for part in (ids[order], labels[order], columns)]
    return pa.table({name: pa.array([cell], pa.binary()) for name, cell in zip(("ids", "labels", "columns"), cells, strict=True)})


def _blocks(batches, largest_anchor: int):
    """Blocks as stored, their entries as doubles where these hold every product sum exactly."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, labels, columns = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels", "columns"))
            columns = columns.reshape(-1, len(ids))
            if len(columns) * int(np.abs(columns).max()) * largest_anchor < 2**53:
                columns = columns.astype(np.float64)
            yield Block(ids, labels, columns, columns.min(axis=1), columns.max(axis=1))


def vertical_scan(block: Block, anchor: np.ndarray, start: int, stop: int, may_count) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``start:stop`` of a block that may count for an anchor, with their exact inner products.

    The anchor's dimensions are read in order of falling magnitude. After every
    few, the least and most that the dimensions still to come can add bound
    each row's score; ``may_count(least, most)`` says which rows stay.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack([anchor * block.low, anchor * block.high]), axis=0)[:, order]
    left = ends.sum(axis=1)[:, None] - np.cumsum(ends, axis=1)
    rows, score = np.arange(start, stop), np.zeros(stop - start, block.columns.dtype)
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        values = block.columns[read, start:stop] if len(rows) == stop - start else block.columns[read[:, None], rows]
        score = score + anchor[read] @ values
        least, most = left[:, min(at + STEP, len(order)) - 1]
        stay = may_count(score + least, score + most)
        if not stay.all():
            rows, score = rows[stay], score[stay]
            if not len(rows):
                break
    return rows, score


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, -scores))[:n]
    return ids[best], scores[best]


def _merged(old, ids: np.ndarray, scores: np.ndarray, n: int):
    return _first(ids, scores, n) if old is None else _first(np.append(old[0], ids), np.append(old[1], scores), n)


def _nearest_of_label(blocks: DataFrame, anchors: Anchors, n: int) -> DataFrame:
    """Each anchor's first ``n`` other rows of its label: anchor_id, positive_id, positive_score."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches):
        given, best = shared.value, {}
        for block in _blocks(batches, int(np.abs(given.vectors).max())):
            vectors = given.vectors.astype(block.columns.dtype)
            for k, label in enumerate(given.labels):
                start, stop = block.of_label(label)
                enough = n + 1  # the anchor itself may be one of them
                floor = best[k][1][-1] if k in best and len(best[k][1]) == enough else None

                def may_count(least, most):
                    limit = np.partition(least, -enough)[-enough] if len(least) > enough else least.min()
                    return most >= (limit if floor is None else max(limit, floor))

                if stop > start:
                    rows, scores = vertical_scan(block, vectors[k], start, stop, may_count)
                    best[k] = _merged(best.get(k), block.ids[rows], scores, enough)
        for k, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), given.ids[k])), pa.array(ids), pa.array(scores.astype(np.int64))], names)

    names = ["anchor_id", "positive_id", "positive_score"]
    found = blocks.mapInArrow(scan, "anchor_id long, positive_id long, positive_score long").where("anchor_id != positive_id")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n).drop("place")


def _inside_windows(blocks: DataFrame, anchors: Anchors, windows: dict[int, list[tuple[int, int, int, int]]], n: int) -> DataFrame:
    """The first ``n`` rows of another label in each window (positive id and score, least, most) of each anchor."""
    shared = blocks.sparkSession.sparkContext.broadcast((anchors, windows))

    def scan(batches):
        (given, wanted), best = shared.value, {}
        for block in _blocks(batches, int(np.abs(given.vectors).max())):
            vectors = given.vectors.astype(block.columns.dtype)
            for k, anchor_id in enumerate(given.ids):
                if anchor_id not in wanted:
                    continue
                limits = {}
                for positive, _, low, high in wanted[anchor_id]:
                    held = best.get((k, positive))
                    limits[high] = min(limits.get(high, high), max(low, held[1][-1]) if held is not None and len(held[1]) == n else low)

                def may_count(least, most):
                    stay = np.zeros(len(least), bool)
                    for high, low in limits.items():
                        stay |= (most >= low) & (least <= high)
                    return stay

                start, stop = block.of_label(given.labels[k])
                parts = [vertical_scan(block, vectors[k], a, b, may_count) for a, b in ((0, start), (stop, len(block.ids))) if b > a]
                if parts:
                    ids, scores = block.ids[np.concatenate([r for r, _ in parts])], np.concatenate([s for _, s in parts])
                    for positive, _, low, high in wanted[anchor_id]:
                        inside = (scores >= low) & (scores <= high)
                        if inside.any():
                            best[k, positive] = _merged(best.get((k, positive)), ids[inside], scores[inside], n)
        scores_of = {(a, p): s for a, parts in wanted.items() for p, s, *_ in parts}
        for (k, positive), (ids, scores) in best.items():
            same = [pa.array(np.full(len(ids), v)) for v in (given.ids[k], positive, scores_of[given.ids[k], positive])]
            yield pa.RecordBatch.from_arrays([*same, pa.array(ids), pa.array(scores.astype(np.int64))], names)

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = blocks.mapInArrow(scan, ", ".join(f"{name} long" for name in names))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """Find for each anchor and positive the nearest rows of another label that are not too near.

    Entries are taken as whole numbers, floor(``scale`` * entry), so that scores
    (inner products) and their order are exact; equal scores go by smaller id.
    An anchor's positives are its first rows of the same label. A negative's
    score lies between ``low`` and ``high`` percent of the positive's: above
    that it may be an unlabelled positive, below it teaches little.

    Rows are stored once in blocks, dimension by dimension. A scan reads an
    anchor's dimensions from its largest on and drops rows as soon as bounds on
    the rest rule them out. A bounded number of anchors is sent to all tasks at
    a time; every anchor meets every block, and only a few rows per anchor and
    task come back.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without id, label or usable
    vector take no part. Of rows that share an id, the one with the smallest
    label, then vector, counts. Pairs without negatives have no row.
    """
    spark, root = df.sparkSession, new_work_root(df.sparkSession, "negatives")
    named = df.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("x"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    whole = F.transform("x", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = usable_vectors(named.where("vec_id is not null and label is not null"), "x").withColumn("x", whole)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row"), F.max("anchor").alias("anchor"))
    rows.select("vec_id", "row.*", "anchor").write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    n, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()

    block = F.pmod(F.xxhash64("vec_id"), F.lit(-(-n // BLOCK_ROWS) or 1)).alias("block")
    rows.select("vec_id", "label", "x", block).groupBy("block").applyInArrow(_pack, "ids binary, labels binary, columns binary").write.parquet(f"{root}/blocks")
    blocks = spark.read.parquet(f"{root}/blocks")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    turns = -(-n_anchors // AT_ONCE)
    for turn in range(turns):
        own = rows.where("anchor").where(F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(turns)) == turn).select("vec_id", "label", "x").toArrow()
        if not own.num_rows:
            continue
        anchors = Anchors(own["vec_id"].to_numpy(), own["label"].to_numpy(), as_matrix(own["x"].combine_chunks()))
        windows: dict[int, list[tuple[int, int, int, int]]] = {}
        for anchor_id, positive_id, score in _nearest_of_label(blocks, anchors, positives).collect():
            window = (positive_id, score, -(-low * score // 100), high * score // 100)
            if window[2] <= window[3]:
                windows.setdefault(anchor_id, []).append(window)
        found = _inside_windows(blocks, anchors, windows, negatives)
        found.select([name.split()[0] for name in schema.split(", ")]).write.parquet(f"{root}/found/turn={turn}")
    if not turns:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/found")
