"""Repeated passages and linked documents against brute force."""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from paperlake.llm import link_filter, ngram_join
from paperlake.llm.components import connected_components, spanning_edges
from paperlake.llm.ngram_join import ngram_components
from paperlake.llm.repeated_passages import remove_repeated_passages
from paperlake.llm.token_trie import TokenTrie
from tests.llm.corpora import SCHEMA, odd_corpus


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(spark, seed):
    rows = odd_corpus(seed)
    words = {r[0]: (r[1] or "").encode().split() for r in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    want = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = (len(w), len(gone), kept.decode(), hashlib.sha256(kept).hexdigest())
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert len(got) == len(rows) and any(v[1] for v in want.values())


def test_passages_of_rows_without_id_or_with_one_id(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(5, text), (5, text), (None, text), (7, text)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 99, r.n_removed) for r in got) == [(5, 0), (5, 0), (7, 20), (99, 20)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def brute_components(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                both = len(a & b)
                if both and 100 * both >= percent * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 256), (5, 80, 256), (5, 80, 3)])
def test_links_match_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = odd_corpus(3)
    if block == 3:  # one family of texts, each edited further than the one before, fills many blocks
        words = [f"v{i}" for i in range(80)]
        for i in range(90):
            words[(7 * i) % 80] = f"e{i}"
            rows.append((1000 + (i * 37) % 90, " ".join(words), None, None, None))
    got = ngram_components(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows, size, percent)


def test_filter_rules_out_unlike_sets_whatever_the_number_of_hashes(spark, monkeypatch):
    monkeypatch.setattr(link_filter, "SLICE", 500)
    monkeypatch.setattr(link_filter, "FLUSH", 2000)
    word = lambda i, k: f"w{i}x{k}"
    texts = [" ".join(word(i, k) for k in range(200)) for i in range(300)]
    texts += [texts[i] + " and more" for i in range(0, 30, 3)] + ["short text", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    sets = partial(ngram_join._named_sets, size=4)
    flags = link_filter.build_link_filter(docs, "text", sets, 85, hashes=60_000).value
    (_, _, names), *_ = sets(pa.array(texts))
    found = set(np.flatnonzero(link_filter.may_link(flags, names)))
    # The short text has one hash, which may lie outside the part that is compared.
    assert found - {310} == {*range(0, 30, 3), *range(300, 310)}


def test_equal_texts_have_equal_set_sums_wherever_they_stand():
    texts = [" ".join(f"w{i}x{k}" for k in range(50)) for i in range(20)]
    (_, _, names), *_ = ngram_join._named_sets(pa.array(texts + texts), 5)
    assert names[:20].tolist() == names[20:].tolist() and len(set(names.tolist())) == 20


def test_rows_with_one_id_are_one_document(spark):
    # Made-up texts: document 5 has two, each with a near copy elsewhere, and one of them many times.
    a, b = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(5, a)] * 40 + [(5, b), (8, a + " more"), (9, b + " more"), (None, a), (3, "alone here")]
    got = ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (3, 3)] + [(5, 5)] * 41 + [(8, 5), (9, 5)]


def test_copies_take_no_room_for_their_shingles(spark, monkeypatch, tmp_path):
    texts = [" ".join(f"w{i}x{k}" for k in range(400)) for i in range(20)]
    texts += [t + " and more" for t in texts[:10]]

    def written(copies):
        folder = tmp_path / str(copies)
        monkeypatch.setattr(ngram_join, "new_work_root", lambda *_: str(folder))
        rows = [(1000 * c + i, t) for c in range(copies) for i, t in enumerate(texts)]
        got = ngram_components(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)).collect()
        assert {r.doc_id: r.component_id for r in got} == {i: i % 1000 % 20 for i, _ in rows}
        return sum(f.stat().st_size for f in folder.rglob("*.parquet"))

    assert written(20) < 2 * written(1)


def test_sets_that_a_chain_of_links_connects_are_reached():
    seeks = np.array([False, True, True, True, True, False])
    assert ngram_join._reached(0, [(1, 2), (2, 5), (3, 4), (3, 3)], seeks).tolist() == [True, True, True, False, False, True]


def test_links_of_an_empty_table(spark):
    assert ngram_components(spark.createDataFrame([], SCHEMA)).collect() == []


def test_trie_finds_what_comparing_all_finds():
    rng = np.random.RandomState(4)
    base = np.sort(rng.choice(80, 40, replace=False))
    sets = [np.unique(np.concatenate([rng.permutation(base)[: 40 - i % 9], rng.choice(80, i % 5)])).astype(np.uint32) for i in range(60)]
    sizes, joined = [len(s) + i % 3 for i, s in enumerate(sets)], [False] * 60
    trie = TokenTrie(sets, sizes, joined)
    for q, size in zip(sets, sizes, strict=True):
        want = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(q, s)) >= 80 * (size + sizes[i] - len(np.intersect1d(q, s)))]
        assert sorted(trie.links(q, size, 80, np.zeros(80, bool))) == want


def test_spanning_edges_connect_the_same_nodes():
    rng = np.random.RandomState(6)
    for n in (2, 10, 60):
        edges = [tuple(map(int, e)) for e in rng.randint(0, 40, (n, 2))]
        kept = spanning_edges(edges)

        def parts(some):
            label = {i: i for e in edges for i in e}
            for _ in label:
                for a, b in some:
                    label[a] = label[b] = min(label[a], label[b])
            return label

        assert parts(kept) == parts(edges) and len(kept) < len(parts(edges)) and set(kept) <= set(edges)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(50, 90)] + [(7000, 7000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys([*range(50, 90), 100], 50), 7000: 7000}
