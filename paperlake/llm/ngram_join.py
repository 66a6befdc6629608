"""Join of documents on the Jaccard similarity of their word n-grams, by prefix trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.components import connected_components, spanning_edges
from paperlake.llm.link_filter import build_link_filter, flag_hashes, is_flagged, may_link, pack, unpack
from paperlake.llm.token_trie import TokenTrie
from paperlake.llm.words import hash_spans, mix, split_words, window_hashes, window_starts
from paperlake.session import new_work_root

ORDER_CELLS = 1 << 24  # counts of shingles, a byte each
ORDER_PARTS = 64
BLOCK = 256  # sets that one task holds as a prefix tree
KEPT = ["group", "block", "blocks", "row", "doc_id", "seeks", "n_shingles", "shingles"]


def _sets(texts: pa.Array, size: int):
    """Distinct n-grams of each text: (words, hashes, text of each hash), sorted by text."""
    for words in split_words(texts, lower=True):
        starts, text = window_starts(words.offsets, size)
        hashes = window_hashes(words.hashes, starts, size)
        count = np.diff(words.offsets)
        short = np.flatnonzero((count > 0) & (count < size))
        if len(short):
            whole = hash_spans(words.hashes, words.offsets[short], words.offsets[short + 1])
            text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
        own = mix(np.arange(1, words.rows + 1).astype(np.uint64))
        at = np.sort(np.unique(hashes ^ own[text], return_index=True)[1])
        if len(short):
            at = at[np.argsort(text[at], kind="stable")]
        yield words, hashes[at], text[at]


def _set_sums(hashes: np.ndarray, text: np.ndarray, rows: int) -> list[np.ndarray]:
    """Two sums over the mixed hashes of each text's set; equal sets have equal ones."""
    cuts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=rows))])
    start = np.zeros(1, np.uint64)  # of the same type, or sums are rounded and differ between equal sets
    return [np.diff(np.concatenate([start, np.cumsum(mix(hashes ^ np.uint64(k)), dtype=np.uint64)])[cuts]) for k in (1, 2)]


def _named_sets(texts: pa.Array, size: int):
    for words, hashes, text in _sets(texts, size):
        yield hashes, text, _set_sums(hashes, text, words.rows)[0]


def ngram_components(df: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` on ``size``-word shingles.

    Words are compared with A-Z in lower case. A text of fewer words is one
    shingle; one without words has an empty set and links with nothing.

    1. Equal sets are one class, and only the document with the class's smallest
       id goes on, so that copies cost no more than their ids.
    2. Shingles of a part of the hash range are compared across classes. One
       with too many that no other holds can't link and is done.
    3. Shingles are put in one global order, by estimated document frequency;
       two sets that link share one of the rarest of each. The smallest id that
       has such a shingle names its group; sets with the same rare shingles so
       meet once, not once per shingle.
    4. Groups are cut into blocks, each a prefix tree that also holds the
       group's centre, its set with the commonest shingles. Sets of a block
       that link with the centre are of one class, and the others search the
       tree. In groups of several blocks, those that no chain of links has
       connected with the centre then search all blocks.

    Sets are written once; grouping moves ids only, and the sets go to their
    blocks. Tables that grow with the corpus are merged, never broadcast. No
    step holds a whole group in one task, and members of a class found so far
    are never paired with each other. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable, for each
    input row. Rows with one id are one document; rows without id form no links.
    """
    spark, root = df.sparkSession, new_work_root(df.sparkSession, "ngrams")
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    alike = ["n_shingles", "sum1", "sum2"]

    def name_sets(batches, with_shingles=False):
        for batch in batches:
            for words, hashes, text in _sets(batch.column(1), size):
                n = np.bincount(text, minlength=words.rows)
                sums = [pa.array(x.view(np.int64)) for x in _set_sums(hashes, text, words.rows)]
                columns = [batch.column(0).slice(words.first_row, words.rows), pa.array(n), *sums]
                if with_shingles:
                    ends = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *alike, "shingles"][: len(columns)])

    named = "doc_id long, n_shingles long, sum1 long, sum2 long"
    docs.mapInArrow(name_sets, named).write.parquet(f"{root}/names")
    names = spark.read.parquet(f"{root}/names")
    can_link = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    names.where(can_link).groupBy(*alike).agg(F.min("doc_id").alias("class")).write.parquet(f"{root}/classes")
    classes = spark.read.parquet(f"{root}/classes")
    names.where(can_link).join(classes.hint("merge"), alike).select("doc_id", "n_shingles", "class").write.parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members")

    # Texts stay where they are: tasks skip those of documents that aren't flagged.
    keyed = docs.where("doc_id is not null").select(F.xxhash64("doc_id").alias("key"), "doc_id", "text")
    firsts = flag_hashes(classes.select(F.xxhash64("class").alias("key")), "key")

    def first_sets(rows: pa.StructArray):
        return _named_sets(rows.field("text").filter(_flagged(firsts, rows.field("key"))), size)

    shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    similar = build_link_filter(keyed.select(F.struct("key", "text").alias("row")), "row", first_sets, percent, shingles)

    def near_classes(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_link(similar.value, batch.column(1).to_numpy().view(np.uint64))))

    near = flag_hashes(classes.select(F.xxhash64("class").alias("key"), "sum1").mapInArrow(near_classes, "key long, sum1 long"), "key")

    def near_sets(batches):
        yield from name_sets((batch.filter(_flagged(near, batch.column(0))).select(["doc_id", "text"]) for batch in batches), with_shingles=True)

    listed = keyed.mapInArrow(near_sets, f"{named}, shingles array<long>").where("n_shingles > 0")
    listed.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{root}/sets")
    sets = spark.read.parquet(f"{root}/sets")
    one_of_each = sets.groupBy(*alike).agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    links = _links(sets.select("row", "doc_id", "n_shingles", "shingles"), one_of_each, percent, root)
    # Only classes are nodes of the graph; an id whose rows are in several classes links these.
    ids = members.groupBy("doc_id").agg(F.min("class").alias("a"), F.max("class").alias("last")).where("a != last")
    shared = members.join(ids.hint("merge"), "doc_id").select("a", F.col("class").alias("b"))
    found = connected_components(links.union(shared)).withColumnRenamed("node", "class")
    linked = members.join(found.hint("merge"), "class", "left").select("doc_id", "n_shingles", F.coalesce("component", "class").alias("component_id"))
    return linked.union(names.where(~can_link).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _flagged(flags: Broadcast, hashes: pa.Array) -> pa.Array:
    return pa.array(is_flagged(flags.value, hashes.to_numpy().view(np.uint64)))


def _reached(start: int, pairs: list[tuple[int, int]], seeks: np.ndarray) -> np.ndarray:
    """Which sets some pairs connect with ``start``, as those that don't seek are."""
    reached, more = ~seeks, True
    reached[start] = True
    while more:
        new = {k for pair in pairs if reached[pair[0]] != reached[pair[1]] for k in pair}
        reached[list(new)] = True
        more = bool(new)
    return reached


def _frequency_levels(sets: DataFrame) -> np.ndarray:
    """For each remainder of a shingle by ``ORDER_CELLS``, four times the binary logarithm of how often it occurs."""
    width = ORDER_CELLS // ORDER_PARTS

    def count(batches):
        for batch in batches:
            cells, times = np.unique(batch.column(0).flatten().to_numpy() % ORDER_CELLS, return_counts=True)
            cuts = np.searchsorted(cells, np.arange(ORDER_PARTS + 1) * width)
            for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if b > a:
                    gaps = np.diff(cells[a:b], prepend=part * width)
                    yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "gaps": [pack(gaps)], "times": [pack(times[a:b])]})

    def add(table: pa.Table) -> pa.Table:
        sums = np.zeros(width)
        for gaps, times in zip(table["gaps"].to_pylist(), table["times"].to_pylist(), strict=True):
            sums[np.cumsum(unpack(gaps)).astype(np.int64)] += unpack(times)
        levels = np.minimum(np.rint(4 * np.log2(np.maximum(sums, 1))), 127).astype(np.int8)
        return pa.table({"part": table["part"][:1], "levels": [levels.tobytes()]})

    counted = sets.select("shingles").mapInArrow(count, "part int, gaps binary, times binary")
    levels = np.zeros((ORDER_PARTS, width), np.int8)
    for part, held in counted.groupBy("part").applyInArrow(add, "part int, levels binary").collect():
        levels[part] = np.frombuffer(held, np.int8)
    return levels.ravel()


def _links(sets: DataFrame, firsts: DataFrame, percent: int, root: str) -> DataFrame:
    """Edges (a, b) between the ids of the rows that ``firsts`` names, enough to connect all that are connected."""
    spark = sets.sparkSession
    frequency = spark.sparkContext.broadcast(_frequency_levels(sets))

    def order(batches):
        for batch in batches:
            rare, common = [], []
            for n, row in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                tokens = row.values.to_numpy()
                often = frequency.value[tokens % ORDER_CELLS]
                ranked = tokens[np.lexsort((tokens, often))]
                needed = -(-percent * n // 100)
                rare.append(ranked[: max(0, len(tokens) - needed + 1)])
                common.append(float(often.mean()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rare, pa.list_(pa.int64())), pa.array(common)], ["row", "rare", "common"])

    ordered = sets.select("row", "n_shingles", "shingles").mapInArrow(order, "row long, rare array<long>, common double")
    ordered.join(firsts.hint("merge"), "row", "left_semi").write.parquet(f"{root}/rare")
    ordered = spark.read.parquet(f"{root}/rare")
    held = ordered.select(F.explode("rare").alias("token"), "row")
    lowest = held.groupBy("token").agg(F.min("row").alias("group"), F.max("row").alias("highest"))
    groups = held.join(lowest.where("group != highest").select("token", "group").hint("merge"), "token").select("row", "group").distinct()
    groups.join(ordered.select("row", "common").hint("merge"), "row").write.parquet(f"{root}/groups")
    groups = spark.read.parquet(f"{root}/groups")

    facts = groups.groupBy("group").agg(
        F.max_by("row", F.struct("common", "row")).alias("centre"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")
    )
    places = groups.drop("common").join(facts.hint("merge"), "group").withColumn("is_centre", F.col("row") == F.col("centre")).drop("centre")
    own_block = F.pmod(F.xxhash64("row"), "blocks").cast("int")
    in_blocks = places.withColumn("block", F.explode(F.when(F.col("is_centre"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own_block))))

    def tree_of(table: pa.Table) -> tuple[list[np.ndarray], list[int], np.ndarray]:
        """The table's sets as increasing places in the global order, commonest shingles first; sizes; scratch flags."""
        flat = table["shingles"].combine_chunks()
        values, back = np.unique(flat.flatten().to_numpy(), return_inverse=True)
        place = np.empty(len(values), np.uint32)
        place[np.lexsort((values, -frequency.value[values % ORDER_CELLS]))] = np.arange(len(values))
        cuts = np.concatenate([[0], np.cumsum([len(x) for x in flat])])
        return [np.sort(place[back[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], table["n_shingles"].to_pylist(), np.zeros(len(values), bool)

    def edges(found: list[tuple[int, int]]) -> pa.Table:
        return pa.table({name: pa.array([edge[k] for edge in spanning_edges(found)], pa.int64()) for k, name in enumerate("ab")})

    def search_block(table: pa.Table) -> pa.Table:
        """Links within a block and, where its group has other blocks, the sets with what those have to know."""
        ids, centre = table["doc_id"].to_pylist(), table["is_centre"].to_pylist().index(True)
        tokens, sizes, held = tree_of(table)
        near_centre = set(TokenTrie(tokens, sizes, [False] * len(ids)).links(tokens[centre], sizes[centre], percent, held)) | {centre}
        found = [(ids[i], ids[centre]) for i in near_centre]
        seeks = np.array([i not in near_centre for i in range(len(ids))])
        if seeks.any():
            trie = TokenTrie(tokens, sizes, (~seeks).tolist())
            pairs = [(i, j) for i in np.flatnonzero(seeks) for j in trie.links(tokens[i], sizes[i], percent, held)]
            found += [(ids[i], ids[j]) for i, j in pairs]
            seeks = ~_reached(centre, pairs, seeks)
        passed_on = np.full(len(ids), table["blocks"][0].as_py() > 1)
        passed_on[centre] &= table["block"][0].as_py() == 0  # every block holds the centre
        passed = table.append_column("seeks", pa.array(seeks)).select(KEPT).filter(pa.array(passed_on))
        return pa.concat_tables([edges(found), passed], promote_options="default").select(["a", "b", *KEPT])

    placed = sets.join(in_blocks.hint("merge"), "row").select("group", "block", "blocks", "row", "doc_id", "is_centre", "n_shingles", "shingles")
    kept_columns = "group long, block int, blocks int, row long, doc_id long, seeks boolean, n_shingles long, shingles array<long>"
    placed.groupBy("group", "block").applyInArrow(search_block, f"a long, b long, {kept_columns}").write.parquet(f"{root}/links")
    found = spark.read.parquet(f"{root}/links")
    links, kept = found.where("a is not null").select("a", "b"), found.where("a is null").select(KEPT)
    seeking = kept.where("seeks")
    if seeking.isEmpty():
        return links

    # The sets left over search every block of their group, as many at a time as a block holds.
    turns = seeking.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("turns"), F.max("blocks").alias("blocks"))
    asked = turns.select("group", "turns", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    own_turn = F.pmod(F.xxhash64("row"), "turns").cast("int")
    stored = F.transform(F.sequence(F.lit(0), F.col("turns") - 1), lambda turn: F.struct(F.col("block"), turn.alias("turn"), F.lit(False).alias("now")))
    asking = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: F.struct(block.alias("block"), own_turn.alias("turn"), F.lit(True).alias("now")))
    visits = F.explode(F.when(F.col("seeks"), F.concat(stored, asking)).otherwise(stored)).alias("visit")
    parts = kept.join(asked.hint("merge"), ["group", "block"]).select("group", "doc_id", "seeks", "n_shingles", "shingles", visits)

    def search_other_blocks(table: pa.Table) -> pa.Table:
        ids, now, seeks = table["doc_id"].to_pylist(), table["now"].to_numpy(), table["seeks"].to_pylist()
        tokens, sizes, held = tree_of(table)
        stays, found = np.flatnonzero(~now), []
        if len(stays):
            trie = TokenTrie([tokens[i] for i in stays], [sizes[i] for i in stays], [not seeks[i] for i in stays])
            for i in np.flatnonzero(now):
                found += [(ids[i], ids[stays[j]]) for j in trie.links(tokens[i], sizes[i], percent, held)]
        return edges(found)

    more = parts.select("*", "visit.*").drop("visit").groupBy("group", "block", "turn").applyInArrow(search_other_blocks, "a long, b long")
    return links.union(more)
