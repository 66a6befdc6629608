"""Benchmark decontamination on templates, which also finds questions with other numbers or names."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.words import Words, hash_bytes, split_words, window_hashes, window_starts

UNITS = (
    "mm cm m km in ft mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days weeks months years "
    "percent % $ dollars euros cents meters metres miles feet inches grams kilograms pounds litres liters degrees"
).split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (11, 12, 13))
BLOCK_CHARS = 16_000_000
_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b".,;:!?()[]\"'", np.uint8))
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?:\"|", np.uint8))


def canonical_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with numbers, names and units replaced by placeholders, and the hashes of what was said.

    Returns three templates and the hashes of what was said. In the first, a
    capitalised word is a name unless it opens a sentence; in the second, also
    if it does; in the third, no word is.

    Case and punctuation around a word don't count. A word with a digit is a
    number; a unit after a number is a unit; a word with one capital A-Z, at its
    start, is capitalised. A text in one case thus has no names: it matches
    with the item's own names, and in windows without names.
    """
    data, start, end = words.data, words.start.copy(), words.end.copy()
    for _ in range(3):
        start += (end - start > 1) & _PUNCTUATION[data[start]]
        end -= (end - start > 1) & _PUNCTUATION[data[end - 1]]
    said = hash_bytes(data, start, end, lower=True)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    number = digits[end] > digits[start]
    capital = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    opens = np.ones(len(said), bool)
    if len(said) > 1:
        lines = np.concatenate([[0], np.cumsum(data == 10)])
        opens[1:] = _STOP[data[words.end[:-1] - 1]] | (lines[words.start[1:]] > lines[words.end[:-1]])
    opens[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    capitalised = ~number & (data[start] >= 65) & (data[start] <= 90) & (capital[end] - capital[start] == 1)
    units = " ".join(UNITS).encode()
    cuts = np.cumsum([0, *(len(u) + 1 for u in UNITS)])
    known = hash_bytes(np.frombuffer(units, np.uint8), cuts[:-1], cuts[1:] - 1)
    unit = np.isin(said, known) & np.concatenate([[False], number[:-1]]) & ~number
    plain = np.where(number, NUMBER, np.where(unit, UNIT, said))
    return np.where(capitalised & ~opens, NAME, plain), np.where(capitalised, NAME, plain), plain, said


def _variants(templates, starts: np.ndarray, length: int):
    """Window hashes of each template after the first, with the windows (places in ``starts``) where they differ from it.

    Windows in which names outnumber the other words tell too little to count
    the words that open sentences as names, too.
    """
    first, every, plain = templates
    names = np.concatenate([[0], np.cumsum(every == NAME)])
    for template in (every, plain):
        differs = np.concatenate([[0], np.cumsum(template != first)])
        at = differs[starts + length] > differs[starts]
        if template is every:
            at &= 2 * (names[starts + length] - names[starts]) <= length
        at = np.flatnonzero(at)
        yield at, window_hashes(template, starts[at], length)


def find_benchmark_items(
    df: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Pairs of documents and benchmark items whose templates match.

    Texts are turned into templates (:func:`canonical_words`). Windows of
    ``window`` template words are joined by hash with those of the items; items
    with fewer words are one window of their own length. An item is found when
    a document holds ``min_share`` of its distinct windows and its slots are
    consistent: each number, name or unit of the item always stands for one
    value in the document, as in a question with exchanged values. A window
    matches if any template of it is one of the item's, so names count wherever
    they stand, and copies in lower case or inside a sentence are found.

    The benchmark is read in blocks of bounded size, each broadcast in turn.
    Returns doc_id, item_id, share (of windows found) and ``changed`` (slots
    with another value). Null or wordless texts on either side match nothing;
    rows that share an id are compared row by row, and the best pair stays.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars) // BLOCK_CHARS + 1
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = df.sparkSession.sparkContext.broadcast(_index(part.toArrow().combine_chunks(), window))
        pairs = docs.mapInArrow(_matcher(index, min_share), "doc_id long, item_id long, share double, changed long")
        found = pairs if found is None else found.union(pairs)
    best = F.max(F.struct("share", (-F.col("changed")).alias("kept")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.share", (-F.col("best.kept")).alias("changed"))


def _index(items: pa.Table, window: int) -> dict:
    """Windows of all items by length: sorted hashes, and the item and place of each."""
    ids = items["item_id"].to_pylist()
    text = items["text"].combine_chunks() if items.num_rows else pa.array([], pa.string())
    hashes, places = defaultdict(list), defaultdict(list)
    slots, opening, values, counts, same = [], [], [], [], []
    for words in split_words(text if isinstance(text, pa.Array) else text.chunk(0)):
        *templates, said = canonical_words(words)
        template, every, _ = templates
        for i in range(words.rows):
            a, b = words.offsets[i : i + 2]
            length = min(window, b - a)
            starts = np.arange(a, b - length + 1) if length else np.zeros(0, np.int64)
            found = window_hashes(template, starts, length) if length else np.zeros(0, np.uint64)
            item = words.first_row + i
            hashes[length].append(found)
            places[length] += [(item, s - a) for s in starts]
            for at, other in _variants(templates, starts, length) if length else ():
                hashes[length].append(other)
                places[length] += [(item, s - a) for s in starts[at]]
            values.append(said[a:b])
            slots.append(np.isin(every[a:b], [NUMBER, NAME, UNIT]))
            opening.append(every[a:b] != template[a:b])
            same.append(found)
            counts.append(len(np.unique(found)))
    tables = {}
    for length, found in hashes.items():
        if length:
            found, place = np.concatenate(found), np.array(places[length], np.int64).reshape(-1, 2)
            order = np.argsort(found, kind="stable")
            tables[int(length)] = (found[order], place[order])
    return {"ids": ids, "tables": tables, "slots": slots, "opening": opening, "values": values, "counts": counts, "same": same}


def _matcher(index, min_share: float):
    def match(batches):
        known = index.value
        for batch in batches:
            docs, out = batch.column(0).to_pylist(), []
            for words in split_words(batch.column(1)):
                *templates, said = canonical_words(words)
                hits = defaultdict(set)
                for length, (hashes, places) in known["tables"].items():
                    starts, text = window_starts(words.offsets, length)
                    everywhere = np.arange(len(starts)), window_hashes(templates[0], starts, length)
                    for at, mine in (everywhere, *_variants(templates, starts, length)):
                        low, high = np.searchsorted(hashes, mine, "left"), np.searchsorted(hashes, mine, "right")
                        for k in np.flatnonzero(high > low):
                            for item, place in places[low[k] : high[k]].tolist():
                                hits[int(text[at[k]]), item].add((int(starts[at[k]]), place, length))
                for (text, item), found in hits.items():
                    pair = _compare(found, said, known, item, min_share)
                    if pair is not None:
                        out.append((docs[words.first_row + text], known["ids"][item], *pair))
            columns = zip(*out, strict=True) if out else ([], [], [], [])
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "share", "changed"])

    return match


def _compare(found, said, known, item: int, min_share: float) -> tuple[float, int] | None:
    """Share of the item's distinct windows and changed slots; None if too few are found or slots are inconsistent.

    If they are, windows count only where the words that open the item's
    sentences are its own: such a word need not be a name.
    """
    slots, opening, values, same = (known[x][item] for x in ("slots", "opening", "values", "same"))

    def as_opened(start: int, place: int, length: int) -> bool:
        return not np.any(opening[place : place + length] & (said[start : start + length] != values[place : place + length]))

    for strict in (False, True):
        if strict:
            found = {hit for hit in found if as_opened(*hit)}
        share = len({int(same[place]) for _, place, _ in found}) / known["counts"][item]
        if share < min_share:
            return None
        changed = _changed_slots(found, said, slots & ~opening if strict else slots, values)
        if changed is not None:
            return share, changed
    return None


def _changed_slots(found, said, slots, values) -> int | None:
    """How many slot values of an item a document changes; None if one value stands for two.

    Each alignment of document and item is one telling of the question and is
    checked alone; the one that covers most windows counts.
    """
    tellings = defaultdict(set)
    for start, place, length in found:
        tellings[start - place].update(range(place, place + length))
    shift, places = max(tellings.items(), key=lambda x: (len(x[1]), -x[0]))
    stands_for: dict[int, int] = {}
    for k in sorted(places):
        if slots[k] and stands_for.setdefault(int(values[k]), int(said[shift + k])) != int(said[shift + k]):
            return None
    return sum(a != b for a, b in stands_for.items())
