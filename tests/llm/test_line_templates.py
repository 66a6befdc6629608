"""Lines made from recurring templates against a plain loop, on made-up pages."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from paperlake.llm.line_templates import drop_template_lines


def plain(rows, least, agree):
    """{id: (lines, dropped, kept text)} by counting words per leaf and place."""
    lines, words = {}, Counter()
    for i, text in rows:
        for at, line in enumerate((text or "").split("\n")):
            if tokens := [re.sub("[0-9]+", "0", w) for w in re.split(r"[\x20\x09-\x0D]+", line) if w]:
                leaf = (len(tokens), *tokens[:3])
                lines[i, at] = leaf, tokens
                words.update((leaf, k, w) for k, w in enumerate(tokens))
    leaves = Counter(leaf for leaf, _ in lines.values())
    documents, template_of = defaultdict(set), {}
    for (i, at), (leaf, tokens) in lines.items():
        fixed = tuple((k, w) for k, w in enumerate(tokens) if k >= 3 and words[leaf, k, w] >= least)
        if leaves[leaf] >= least and len(fixed) >= agree * (len(tokens) - 3):
            template_of[i, at] = leaf, fixed
            documents[leaf, fixed].add(i)
    want = {}
    for i, text in rows:
        every = (text or "").split("\n")
        gone = {at for at in range(len(every)) if (i, at) in template_of and len(documents[template_of[i, at]]) >= least}
        kept = None if text is None else "\n".join(line for at, line in enumerate(every) if at not in gone)
        want[i] = (sum((i, at) in lines for at in range(len(every))), len(gone), kept)
    return want


def result(spark, rows, **options):
    got = drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string"), **options).collect()
    assert len(got) == len(rows)
    return {r.doc_id: tuple(r)[1:] for r in got}


def test_matches_a_plain_loop(spark):
    rng = random.Random(5)
    words = ["a", "b", "c", "d7", "e"]
    rows = [(i, "\n".join(" ".join(rng.choices(words, (5, 4, 1, 1, 1), k=rng.randint(0, 6))) for _ in range(8))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \t\n\n "), (103, " ".join(["a"] * 50_000))]
    want = plain(rows, 6, 0.6)
    assert result(spark, rows, min_documents=6) == want
    assert 50 < sum(n for _, n, _ in want.values()) < 300


def test_a_leaf_holds_several_templates_and_own_lines_stay(spark):
    rows = [(i, f"Please sign in to leave a comment\nown{'abcdefghij'[i % 10]}{'abcdef'[i // 10]} text") for i in range(60)]
    rows += [(100 + i, "Please sign in to see your orders") for i in range(50)]
    endings = ["we won", "she left", "all slept", "rain fell", "it broke", "they met", "he sang", "war came", "love stayed", "time passed", "fire died", "snow melted"]
    rows += [(200 + i, f"In the end {x}") for i, x in enumerate(endings)]
    rows += [(300 + i, f"Posted on page {i} by {name} in the news section") for i, name in enumerate("abcdefghijklmn")]
    got = result(spark, rows)
    assert {got[i][2] for i in range(100, 150)} == {""} and all(got[i][1] == 1 for i in range(60))
    assert all(got[200 + i] == (1, 0, f"In the end {x}") for i, x in enumerate(endings))
    assert all(got[300 + i][1] == 1 for i in range(14))


def test_repeated_rows_count_once_and_an_empty_table_stays_empty(spark):
    rows = [(1, "one line that stands in many equal rows")] * 30
    assert set(drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("n_dropped").collect()) == {(0,)}
    assert drop_template_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
