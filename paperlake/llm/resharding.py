"""Resharding of a corpus to equal shards while moving as few bytes as possible."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm.running_sums import BUCKET_BITS, random_key, with_sum_before

ROW_OVERHEAD = 16
RANGE_BYTES = 1 << 25  # rows of a shard that are sorted, numbered and written together
LARGE = 100  # a document over this part of a shard stays where it is, if it can


def stored_size(text: str) -> Column:
    """Bytes that a document takes: its text in UTF-8 and 16 more; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def shard_of_source(source: str, shards: int) -> Column:
    """The shard of a layout that keeps each source in one shard."""
    return F.pmod(F.crc32(F.coalesce(source, F.lit(""))), F.lit(shards)).cast("int")


def plan_transfers(old_sizes: Sequence[int], capacities: Sequence[int]) -> list[list[tuple[int, int]]]:
    """Solve the flow of bytes from old shards to new ones at the least cost.

    Bytes that stay cost nothing and moved ones cost 1 each. In this network
    the cheapest augmenting paths are first the arcs from a shard to itself,
    then those from what is left over to what is still free; no cheaper
    residual path remains, so the flow is a minimum-cost flow. Per old shard:
    (new shard, bytes), the staying bytes first.
    """
    n, free = max(len(old_sizes), len(capacities)), list(capacities)
    flows: list[list[tuple[int, int]]] = [[] for _ in range(n)]
    over = [0] * n
    for shard, size in enumerate(old_sizes):
        stay = min(size, free[shard]) if shard < len(free) else 0
        if stay:
            flows[shard].append((shard, stay))
            free[shard] -= stay
        over[shard] = size - stay
    to = 0
    for shard, left in enumerate(over):
        while left:
            while not free[to]:
                to += 1
            moved = min(left, free[to])
            flows[shard].append((to, moved))
            free[to] -= moved
            left -= moved
    return flows


def reshard(df: DataFrame, old_shards: int, new_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` for a layout of ``new_shards`` equal shards.

    ``df`` has ``doc_id``, ``size`` (bytes) and ``old_shard``, the present shard
    from 0 to ``old_shards`` - 1. The flow between shards is solved over shard
    sizes alone. In each old shard the documents have a hash order, which is
    cut where its flows end; documents over a hundredth of a shard come first,
    so that cuts fall between small ones. The cuts are a few keys per shard, so
    that rows are placed where they are read and only move to get their slot.
    Shards differ by about a small document for each flow that enters them,
    however uneven the old ones were. ``slot`` numbers the rows of a shard from
    0 in hash order; rows stand together by shard, in hash ranges of about 32 MB.

    A null size counts as 0, a null old shard as shard 0. Equal ids stay
    together. Input columns named ``shard`` or ``slot`` are replaced. An empty
    table stays empty.
    """
    size, old = F.coalesce("size", F.lit(0)), F.coalesce("old_shard", F.lit(0)).cast("int")
    df = df.drop("shard", "slot").withColumns({"size": size, "old_shard": old})
    sizes = [0] * old_shards
    for row in df.groupBy("old_shard").agg(F.sum("size").alias("bytes")).collect():
        sizes[row.old_shard] = row.bytes
    total = sum(sizes)
    flows = plan_transfers(sizes, [total // new_shards + (i < total % new_shards) for i in range(new_shards)])

    large = F.col("size") * LARGE * new_shards > F.lit(total)
    key = random_key(29, "doc_id")
    flow_key = F.when(large, F.shiftright(key, 12)).otherwise(key)
    narrow = df.select("old_shard", "size", "doc_id", flow_key.alias("flow_key"))
    before = with_sum_before(narrow, "old_shard", "flow_key", "size", "bytes_before", "doc_id", "size")
    ends = df.sparkSession.createDataFrame(
        [(shard, list(accumulate(n for _, n in parts))[:-1]) for shard, parts in enumerate(flows[:old_shards])], "old_shard int, ends array<long>"
    )
    part = F.size(F.filter("ends", lambda end: end <= F.col("bytes_before") + F.col("size") / 2)).alias("part")
    cuts = before.join(F.broadcast(ends), "old_shard").groupBy("old_shard", part).agg(F.min("flow_key").alias("first_key"))
    plan: dict[int, list[tuple[int, int]]] = {shard: [] for shard in range(old_shards)}
    for row in cuts.orderBy("old_shard", "part").collect():
        parts = flows[row.old_shard]
        plan[row.old_shard].append((row.first_key, parts[row.part][0] if parts else 0))
    table = df.sparkSession.createDataFrame(
        [(shard, [k for k, _ in parts], [to for _, to in parts]) for shard, parts in plan.items()],
        "old_shard int, first_keys array<long>, shards array<int>",
    )
    place = F.size(F.filter("first_keys", lambda first: first <= F.col("flow_key"))) - 1
    keyed = df.withColumns({"shard_key": key, "flow_key": flow_key, "one": F.lit(1)}).join(F.broadcast(table), "old_shard")
    placed = keyed.withColumn("shard", F.get("shards", F.greatest(place, F.lit(0)))).drop("first_keys", "shards", "flow_key")
    bits = min(BUCKET_BITS, (total // new_shards // RANGE_BYTES).bit_length())
    return with_sum_before(placed, "shard", "shard_key", "one", "slot", "doc_id", "size", bits=bits).drop("shard_key", "one")


def rewrite_shards(placed: DataFrame, folders: dict[int, str], target: str, rows_per_file: int = 1_000_000) -> dict[int, str]:
    """Write the shards that gained or lost rows; returns the folder of every shard that holds rows.

    ``placed`` is a result of :func:`reshard`; rows are written as they stand
    there, so that their texts move between tasks once. ``folders`` names the present folder of each old shard. Shards
    whose rows all stayed keep that folder, and no file of theirs is read or
    written. The others go to ``target``, a new folder, in files of up to
    ``rows_per_file`` rows; a large shard is written by many tasks, each with
    hash ranges of it in the order of their slots. Old folders are left to the caller, who can remove them
    once readers have moved on. An empty table writes nothing.
    """
    flows = placed.select("old_shard", "shard").distinct().collect()
    changed = {shard for row in flows if row.shard != row.old_shard for shard in row}
    held = {row.shard for row in flows}
    written = sorted(shard for shard in held if shard in changed or shard not in folders)
    if written:
        rows = placed.where(F.col("shard").isin(written)).drop("old_shard").sortWithinPartitions("shard", "slot")
        rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(target)
    return {shard: f"{target}/shard={shard}" if shard in written else folders[shard] for shard in sorted(held)}
